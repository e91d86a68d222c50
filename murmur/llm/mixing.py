"""Mixing sources to target weights through a hypergeometric splitting tree.

Every document falls into one of ``BLOCKS`` blocks of its source by a hash, and
a source contributes whole passes over its blocks plus one partial pass that
ends where its target is met and leaves out documents too large for the gap.  A binary tree deals each
source's drawn blocks among the output shards: a node hands its left child a
hypergeometric share, so quotas add up exactly and a shard looks like a random
draw from the whole mix.  Blocks are permuted before they are dealt, and
documents are shuffled inside their shard only.

Everything is DataFrame expressions.  All per-source work runs on totals, at
most ``BLOCKS`` rows a source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.tables import WORD_PATTERN, stored, unused_names

DIGIT_BITS = 10
BLOCKS = 1 << DIGIT_BITS
DIGITS = 3
# Documents per source among which the last gap to its target is closed.
CLOSING = 64


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Target sizes for ``sources(source, source_size)``.

    Sources in code point order, null last, take the weights in turn and share
    the total size.  A target stops at ``most`` times its source's size; what is
    left over is shared again by weight among the rest.  The common level at
    which all unstopped sources end is found from running totals, in the order
    in which sources reach their stop.  Adds ``target``."""
    ranked = sources.withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("turn") % len(weights) + 1).cast("int"))
    ranked = ranked.withColumn("weight", weight).withColumn("stop", F.col("source_size") * F.lit(most))
    by_stop = Window.orderBy(F.col("stop") / F.col("weight"), "turn")
    ranked = ranked.select(
        "*",
        F.row_number().over(by_stop).alias("position"),
        (F.sum("source_size").over(Window.partitionBy()) - F.sum("stop").over(by_stop) + F.col("stop")).alias("open_size"),
        (F.sum("weight").over(Window.partitionBy()) - F.sum("weight").over(by_stop) + F.col("weight")).alias("open_weight"),
    ).withColumn("level", F.col("open_size") / F.col("open_weight"))
    reached = F.when(F.col("level") * F.col("weight") <= F.col("stop"), F.struct("position", "level"))
    level = F.min(reached).over(Window.partitionBy())["level"]
    return ranked.select("source", "source_size", F.least("stop", level * F.col("weight")).alias("target"))


def _hypergeometric(population: Column, marked: Column, drawn: Column, seed: int, *key: Column) -> Column:
    """How many of ``drawn`` items out of ``population`` are among the ``marked`` ones.

    The items are drawn one after the other, each with the chance that those
    before it leave; the numbers come from the seed, the key and the turn."""
    chance = lambda turn: F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key, turn), 11) / F.lit(float(1 << 53))
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), drawn - 1),
        F.lit(0).cast("long"),
        lambda got, turn: got + (chance(turn) * (population - turn) < marked - got).cast("long"),
    )


def shard_quotas(drawn: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal each source's ``blocks`` among ``2 ** levels`` shards; adds ``shard`` and ``quota``.

    Each source's quotas are one multivariate hypergeometric draw."""
    nodes = drawn.select(
        "source",
        F.lit(0).cast("long").alias("shard"),
        F.col("blocks").alias("quota"),
        F.sum("blocks").over(Window.partitionBy()).alias("room"),
    )
    for level in range(levels):
        half = F.expr("room div 2")
        left = _hypergeometric(F.col("room"), half, F.col("quota"), seed + level, F.col("source"), F.col("shard"))
        nodes = nodes.withColumn("left", left)
        child = lambda side, quota, room: F.struct(
            (F.col("shard") * 2 + side).alias("shard"), quota.alias("quota"), room.alias("room")
        )
        nodes = nodes.select(
            "source",
            F.inline(F.array(child(0, F.col("left"), half), child(1, F.col("quota") - F.col("left"), F.col("room") - half))),
        ).where("quota > 0")
    return nodes.select("source", "shard", "quota")


def _taken(ranges: Column, place: Column, size: Column) -> Column:
    return F.exists(ranges, lambda r: (place >= r["first"]) & (place < r["past"]) & (size <= r["most"]))


def _fill(sizes: DataFrame, open_: DataFrame) -> DataFrame:
    """Take each source's ``sizes`` in order of place, up to the first document larger than what is then missing.

    Places are numbers of ``DIGITS`` digits.  Each digit is settled from totals
    per digit value, the next one only among documents that share those before."""
    found = open_.select("source", F.lit(0).cast("long").alias("below"), F.col("missing").alias("left"))
    for digit in range(DIGITS):
        shift = DIGIT_BITS * (DIGITS - 1 - digit)
        place = F.shiftright(F.col("s.place"), shift)
        near = sizes.alias("s").join(
            found.select("source", "below").alias("o"),
            F.col("s.source").eqNullSafe(F.col("o.source")) & (F.shiftright(place, DIGIT_BITS) == F.col("o.below")),
        )
        cells = near.groupBy(F.col("s.source").alias("cell_source"), place.alias("cell")).agg(F.sum("size").alias("cell_size"))
        through = F.sum("cell_size").over(Window.partitionBy("cell_source").orderBy("cell"))
        cells = cells.withColumn("through", through)
        fits = F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("through") <= F.col("left"))
        full = found.join(cells, fits, "left").groupBy("source", "below", "left").agg(
            F.max("cell").alias("full"), F.max("through").alias("got")
        )
        found = stored(
            full.select(
                "source",
                F.coalesce(F.col("full") + 1, F.shiftleft(F.col("below"), DIGIT_BITS)).alias("below"),
                (F.col("left") - F.coalesce("got", F.lit(0))).alias("left"),
            ),
            "partial-pass",
        )
    found = found.withColumnRenamed("source", "found_source")
    part = F.struct(F.col("start").alias("first"), F.col("below").alias("past"), F.col("missing").alias("most"))
    filled = open_.join(found, F.col("source").eqNullSafe(F.col("found_source"))).select(
        *[c for c in open_.columns if c not in ("start", "missing", "ranges")],
        F.greatest("start", "below").alias("start"),
        F.col("left").alias("missing"),
        F.when(F.col("below") > F.col("start"), F.concat("ranges", F.array(part))).otherwise(F.col("ranges")).alias("ranges"),
    )
    return stored(filled, "partial-pass")


def _partial_pass(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds to each source ``ranges`` and ``closing``: documents inside one of the first, or
    at one of the other places, complete its partial pass.

    Where a document does not fit, it and all others too large for the gap are
    set aside, and the pass goes on behind it, until less than an ordinary
    document is missing or none is left that fits."""
    ordinary = sizes.where("size > 0").groupBy(F.col("source").alias("sized_source")).agg(
        F.percentile_approx("size", 0.5, 1000).alias("ordinary")
    )
    open_ = targets.join(ordinary, F.col("source").eqNullSafe(F.col("sized_source")), "left").select(
        "source",
        "source_size",
        "target",
        "passes",
        "ordinary",
        F.lit(0).cast("long").alias("start"),
        F.col("part").cast("double").alias("missing"),
        F.array().cast("array<struct<first:bigint,past:bigint,most:double>>").alias("ranges"),
    )
    open_ = stored(open_, "targets")
    while True:
        behind = F.col("s.source").eqNullSafe(F.col("o.source")) & (F.col("s.place") >= F.col("o.start"))
        fits = (F.col("s.size") > 0) & (F.col("s.size") <= F.col("o.missing")) & (F.col("o.missing") >= F.col("o.ordinary"))
        rest = sizes.alias("s").join(F.broadcast(open_).alias("o"), behind & fits).select("s.*")
        if rest.isEmpty():
            break
        left = open_
        open_ = _fill(rest, open_)
        if open_.agg(F.sum("missing")).first() == left.agg(F.sum("missing")).first():
            break  # only documents that share a place are left, too large together
    # Of the documents not taken, the largest that fit close the last gap.
    # If one that does not fit overshoots by less than what is still missing, it comes on top.
    fits = F.col("s.source").eqNullSafe(F.col("o.source")) & (
        F.col("s.size") < 2 * F.col("o.missing")
    ) & ~_taken(F.col("o.ranges"), F.col("s.place"), F.col("s.size"))
    near = sizes.where("size > 0").alias("s").join(F.broadcast(open_).alias("o"), fits).select("s.*", "o.missing")
    side = Window.partitionBy("source", F.col("size") <= F.col("missing")).orderBy("place", "size")
    near = near.withColumn("near", F.row_number().over(side) <= CLOSING).where("near").groupBy("source").agg(
        F.max("missing").alias("gap"),
        F.sort_array(F.collect_set(F.struct("size", "place")), asc=False).alias("near"),
    )
    over = lambda s: F.filter(
        "near", lambda d: (d["size"] > s["gap"]) & (d["size"] < 2 * s["gap"]) & ~F.array_contains(s["places"], d["place"])
    )
    chosen = F.aggregate(
        "near",
        F.struct(F.col("gap"), F.array().cast("array<long>").alias("places")),
        lambda s, d: F.when(
            d["size"] <= s["gap"],
            F.struct((s["gap"] - d["size"]).alias("gap"), F.concat(s["places"], F.array(d["place"])).alias("places")),
        ).otherwise(s),
        lambda s: F.concat(s["places"], F.transform(F.slice(F.array_sort(over(s)), 1, 1), lambda d: d["place"])),
    )
    closing = near.select(F.col("source").alias("closed_source"), chosen.alias("closing"))
    closed = open_.join(closing, F.col("source").eqNullSafe(F.col("closed_source")), "left").select(
        "source",
        "source_size",
        "target",
        "passes",
        "ranges",
        F.coalesce("closing", F.array()).alias("closing"),
    )
    return stored(closed, "targets")


def draw_mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    most: float = 3.0,
    shard_levels: int = 5,
    seed: int = 17,
) -> DataFrame:
    """Which documents the mix takes, how often, and into which shards.

    A document's size is its number of words (null text: 0).  Null is a source
    of its own.  The draw depends on ids, texts and the seed alone, so reruns
    agree; rows that repeat id and text are drawn alike.  Returns one row per row
    of ``docs``: (id, source, place, size, source_size, target, draws), ``draws``
    being a list of (pass, shard)."""
    text = F.col(text_column)
    sizes = stored(
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), text), 64 - DIGIT_BITS * DIGITS).alias("place"),
        ),
        "sizes",
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(totals, weights, most).withColumn("passes", F.floor(ratio))
    targets = targets.withColumn("part", F.col("target") - F.col("passes") * F.col("source_size"))
    drawn = _partial_pass(sizes, targets)

    deepest = DIGIT_BITS * (DIGITS - 1)
    partial = F.when((F.size("ranges") > 0) | (F.size("closing") > 0), 1).otherwise(0)
    counted = drawn.withColumn("blocks", (F.col("passes") + partial) * BLOCKS)
    quotas = stored(shard_quotas(counted.where("blocks > 0"), shard_levels, seed), "quotas")
    by_source = Window.partitionBy("source").orderBy("shard")
    ranges = quotas.withColumn("past", F.sum("quota").over(by_source))
    number = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("number")
    blocks = counted.where("blocks > 0").select("source", number)
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "number"), "number")
    dealt = blocks.withColumn("turn", F.row_number().over(order)).alias("b").join(
        ranges.alias("r"),
        F.col("b.source").eqNullSafe(F.col("r.source"))
        & (F.col("b.turn") <= F.col("r.past"))
        & (F.col("b.turn") > F.col("r.past") - F.col("r.quota")),
    )
    dealt = dealt.groupBy(F.col("b.source").alias("dealt_source"), (F.col("b.number") % BLOCKS).alias("dealt_block")).agg(
        F.sort_array(F.collect_list(F.struct(F.expr("b.number div 1024").alias("pass"), "shard"))).alias("dealt")
    )
    dealt = stored(dealt, "dealt-blocks")
    placed = sizes.join(
        F.broadcast(drawn.select(F.col("source").alias("drawn_source"), "source_size", "target", "passes", "ranges", "closing")),
        F.col("source").eqNullSafe(F.col("drawn_source")),
    ).join(
        dealt,
        F.col("source").eqNullSafe(F.col("dealt_source")) & (F.shiftright("place", deepest) == F.col("dealt_block")),
        "left",
    )
    passes = F.col("passes") + F.when(
        _taken(F.col("ranges"), F.col("place"), F.col("size")) | F.array_contains("closing", F.col("place")), 1
    ).otherwise(0)
    draws = F.filter(F.coalesce("dealt", F.array()), lambda d: d["pass"] < passes)
    return placed.select("id", "source", "place", "size", "source_size", "target", draws.alias("draws"))


def mixed_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 17, **options: object
) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as drawn, shard by shard and shuffled inside each shard."""
    place, repeats, draw = unused_names(docs, "mix_place", "mix_draws", "mix_draw")
    plan = draw_mix(docs, id_column, text_column, seed=seed, **options).where(F.size("draws") > 0)
    plan = plan.select(F.col("id").alias("drawn_id"), F.col("place").alias(place), F.col("draws").alias(repeats)).distinct()
    own = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column)), 64 - DIGIT_BITS * DIGITS)
    keyed = docs.withColumn(place, own)
    taken = keyed.join(plan, (keyed[place] == plan[place]) & keyed[id_column].eqNullSafe(plan["drawn_id"]))
    drawn = taken.select(*[keyed[c] for c in docs.columns], F.explode(repeats).alias(draw))
    shard = F.col(draw)["shard"]
    return (
        drawn.repartition(shard)
        .sortWithinPartitions(shard, F.xxhash64(F.lit(seed), F.col(draw)["pass"], F.col(id_column)))
        .select(*docs.columns)
    )
