"""Iterative graph operators as DataFrame joins.

All three loop on the driver over distributed steps; each round is a join
and an aggregation, and each round's table is checkpointed
(``DataFrame.checkpoint``, into the cluster's checkpoint folder).  A round
reads the previous table twice (for the join and for the change), so
without the cut the plan would double every round; with it, lineage and the
work replayed after a lost executor stay one round long.

* ``pagerank`` - weighted PageRank by power iteration, with the rank of
  nodes without out-edges spread evenly over all nodes.
* ``connected_components`` - smallest node id per component by passing on
  smaller labels and jumping along them.
* ``chain_roots`` - for parent links (replies, reposts), each node's root
  and its distance to it, by pointer jumping: every round each pointer
  jumps to its target's pointer, so a chain of length d resolves in about
  log2(d) rounds.  Nodes whose chain runs into a cycle never reach a root
  and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.session import ensure_lineage_dir


# Edges that one task of a PageRank round handles, once there are enough for every core.
EDGES_PER_TASK = 500_000


@contextmanager
def _fixed_layout(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Tables that are cut meanwhile keep their partitioning, with this many partitions, and their order.

    Adaptive execution settles on a layout only as it runs, so its tables come back
    without one and every join would shuffle them again."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": str(partitions)}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _cut(df: DataFrame) -> DataFrame:
    ensure_lineage_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 300,
) -> DataFrame:
    """PageRank of ``nodes(node)`` over weighted directed ``edges(src, dst, w)``.

    r(v) = (1-d)/N + d * (sum over edges u->v of r(u) w(u,v)/W(u) + D/N),
    W(u) being u's total out-weight and D the rank held by nodes without
    out-edges.  Iterates until the L1 change is below ``tol``.  Returns
    (node, rank).

    Edges are laid out by source and ranks by node, both once, so a round
    joins them where they lie and shuffles only the sums per destination.
    Nothing but a round's two totals reaches the driver."""
    spark = edges.sparkSession
    nodes = _cut(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    edges = _cut(edges.select("src", "dst", "w"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    norm = _cut(edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")))
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = _cut(
        nodes.join(has_out, "node", "left")
        .select("node", F.lit(1.0 / n).alias("rank"), F.coalesce("has_out", F.lit(False)).alias("has_out"))
    )
    dangling = ranks.where(~F.col("has_out")).select(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    partitions = max(spark.sparkContext.defaultParallelism, norm.count() // EDGES_PER_TASK)
    with _fixed_layout(spark, partitions):
        norm = _cut(norm.repartition(partitions, "src").sortWithinPartitions("src"))
        ranks = _cut(ranks.repartition(partitions, "node").sortWithinPartitions("node"))
        for _ in range(max_iter):
            senders = ranks.select(F.col("node").alias("src"), "rank")
            contrib = (
                norm.join(senders.hint("merge"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
            )
            base = (1.0 - damping) / n + damping * dangling / n
            updated = F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))
            new = ranks.join(contrib.hint("merge"), "node", "left").select(
                "node", updated.alias("rank"), "has_out", F.abs(F.col("rank") - updated).alias("diff")
            )
            new = _cut(new)
            change, dangling = new.select(
                F.coalesce(F.sum("diff"), F.lit(0.0)),
                F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
            ).first()
            ranks = new.drop("diff")
            if change < tol:
                return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {change} after {max_iter} rounds; raise max_iter or tol")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component (smallest node id) of every node of undirected ``edges(a, b)``.

    Every round, an edge between two labels offers the smaller one to the node
    and to the node its label names, and labels then jump to their label's own
    label.  Rounds grow with the logarithm of the longest path and run until no
    label changes.  Returns (node, component)."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    ).distinct()
    both = _cut(both)
    labels = _cut(both.groupBy(F.col("u").alias("node")).agg(F.min(F.least("u", "v")).alias("component")))
    both = both.where(F.col("u") != F.col("v"))
    while True:
        sent = labels.select(F.col("node").alias("u"), F.col("component").alias("offer"))
        held = labels.select(F.col("node").alias("v"), F.col("component").alias("held"))
        better = both.join(sent, "u").join(held, "v").where(F.col("offer") < F.col("held"))
        offers = better.select(F.explode(F.array("v", "held")).alias("node"), "offer")
        offers = offers.groupBy("node").agg(F.min("offer").alias("offer"))
        hooked = labels.join(offers, "node", "left").select(
            "node", "component", F.least("component", F.coalesce("offer", "component")).alias("next")
        )
        jumps = hooked.select(F.col("node").alias("next"), F.col("next").alias("jumped"))
        new = _cut(hooked.join(jumps, "next").select("node", F.col("jumped").alias("component"), (F.col("jumped") != F.col("component")).alias("changed")))
        labels = new.drop("changed")
        if new.where("changed").isEmpty():
            return labels


def chain_roots(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Root and distance of every node of ``links(node, parent)``.

    ``links`` holds one row per node that has a parent (the parent must be a
    node of the graph); a root is a node without a row.  Returns
    (node, root, dist) for nodes whose chain ends at a root."""
    state = _cut(links.select("node", F.col("parent").alias("anc"), F.lit(1).cast("long").alias("dist")))
    pending_before = None
    for _ in range(max_rounds):
        nxt = state.select(F.col("node").alias("anc"), F.col("anc").alias("anc2"), F.col("dist").alias("dist2"))
        jumped = state.join(nxt, "anc", "left").select(
            "node",
            F.coalesce("anc2", "anc").alias("anc"),
            (F.col("dist") + F.coalesce("dist2", F.lit(0))).alias("dist"),
            F.col("anc2").isNotNull().alias("moved"),
        )
        jumped = _cut(jumped)
        pending = jumped.where("moved").count()
        state = jumped.drop("moved")
        if pending == 0 or (pending_before is not None and pending >= pending_before):
            break
        pending_before = pending
    roots = state.join(state.select(F.col("node").alias("anc")), "anc", "left_anti")
    return roots.select("node", F.col("anc").alias("root"), "dist")
