"""Documents that stand out from their language and source, by robust Mahalanobis distance.

Each document becomes a vector of transformed text statistics.  Per language
and source, the mean and covariance of the half-sample with the smallest
determinant are approached by concentration steps: measure every document's
distance, keep the closest share, estimate again.  Junk therefore cannot pull
the estimate towards itself.  Documents beyond a chi-square limit are rejected.

Everything is DataFrame expressions; groups meet only as partial sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.tables import WORD_PATTERN, stored

SYMBOLS = "#*$%&|<>"
MARKS = "!?.,;:"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACES = " \t\n\x0b\f\r"

# Weight, in words, of the neutral value that short texts lean towards.
PRIOR_WORDS = 50
MIN_GROUP = 100
EVERYTHING = "[]"  # the group of all documents
KEPT_SHARE = 0.75
STEPS = 3
VECTOR = ("word_length", "symbols", "duplicate_lines", "repetition", "capitals", "marks")
# Smallest standard deviation of each statistic, so that one odd character or repeated line is no outlier.
FLOORS = (0.05, 0.03, 0.06, 0.06, 0.03, 0.03)


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text; null is the empty text.

    Adds n_words, word_chars (characters in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words inside
    runs of three words that occur more than once in the text), n_lines,
    n_capitals and n_marks.  ``docs`` should hold ids and the text only."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.transform(F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN})")), lambda w: F.xxhash64(w))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    counted = docs.select(
        *[c for c in docs.columns if c != text_column],
        words.alias("words"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        _count_of(text, CAPITALS).alias("n_capitals"),
        _count_of(text, MARKS).alias("n_marks"),
        lines.alias("lines"),
    )
    rest = [c for c in counted.columns if c not in ("words", "lines")]
    n_words = F.size("words").cast("long").alias("n_words")
    runs = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)).alias("run"), i.alias("at")),
    )
    line_counts = [
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    ]
    sorted_runs = counted.select(*rest, n_words, *line_counts, F.sort_array(runs).alias("runs"))
    rest = [c for c in sorted_runs.columns if c != "runs"]
    # In sorted order, a run that occurs again stands beside its equal.
    again = F.filter(
        "runs",
        lambda r, i: (F.coalesce(F.get("runs", i + 1)["run"] == r["run"], F.lit(False)))
        | (F.coalesce(F.get("runs", F.greatest(i, F.lit(1)) - 1)["run"] == r["run"], F.lit(False)) & (i > 0)),
    )
    places = sorted_runs.select(*rest, F.sort_array(F.transform(again, lambda r: r["at"])).alias("places"))
    covered = F.transform("places", lambda at, i: F.coalesce(F.least(F.get("places", i + 1) - at, F.lit(3)), F.lit(3)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda n, c: n + c)
    return places.select(*rest, total.alias("n_repeat_words"))


def _vector() -> list[Column]:
    """The statistics as shares that lean towards a neutral value for short texts; shares of characters on a root scale."""
    words = F.col("n_words") + PRIOR_WORDS
    letters = F.col("word_chars") + 5 * PRIOR_WORDS
    return [
        F.log(letters / words),
        F.sqrt(F.col("n_symbols") / letters),
        F.col("n_dup_lines") / (F.col("n_lines") + 10),
        F.col("n_repeat_words") / words,
        F.sqrt(F.col("n_capitals") / letters),
        F.sqrt(F.col("n_marks") / letters),
    ]


def _chi_square_share(x: float, half: int) -> float:
    """P(chi-square with ``2 * half`` degrees of freedom <= x)."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(half))


def _chi_square_point(share: float, half: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square_share(middle, half) < share else (low, middle)
    return high


def _estimates(rows: DataFrame, scale: float) -> DataFrame:
    """Per group: the mean, as m0.., and the inverse of the covariance's triangular root, as w00, w10, w11, ..."""
    d = range(len(VECTOR))
    sums = rows.groupBy("stratum").agg(
        *[F.avg(VECTOR[i]).alias(f"m{i}") for i in d],
        *[F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"c{i}{j}") for i in d for j in range(i + 1)],
    )
    for i in d:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") * scale - sum((F.col(f"r{i}{k}") * F.col(f"r{j}{k}") for k in range(j)), F.lit(0.0))
            root = F.sqrt(F.greatest(rest + FLOORS[i] ** 2, F.lit(FLOORS[i] ** 2 / 4))) if i == j else rest / F.col(f"r{j}{j}")
            sums = sums.withColumn(f"r{i}{j}", root)
    # Written out, so that no later rule of the optimizer repeats the nested terms.
    roots = stored(sums.drop(*[f"c{i}{j}" for i in d for j in range(i + 1)]), "covariance-roots")
    for i in d:
        for j in range(i + 1):
            known = sum((F.col(f"r{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)), F.lit(0.0))
            roots = roots.withColumn(f"w{i}{j}", ((1.0 if i == j else 0.0) - known) / F.col(f"r{i}{i}"))
    return stored(roots.drop(*[f"r{i}{j}" for i in d for j in range(i + 1)]), "estimates")


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance; null where the row's group has no estimate."""
    parts = [
        sum((F.col(f"w{i}{k}") * (F.col(VECTOR[k]) - F.col(f"m{k}")) for k in range(i + 1)), F.lit(0.0)) ** 2
        for i in range(len(VECTOR))
    ]
    return rows.join(estimates, "stratum", "left").select(*rows.columns, sum(parts, F.lit(0.0)).alias("distance"))


def _yardsticks(counted: DataFrame) -> DataFrame:
    """For each language and source: the group that its documents are measured against, and all groups whose estimates they enter."""
    groups = counted.groupBy("stratum", "wide_stratum").agg(F.count_if(~F.col("base_failed")).alias("n"))
    language, everything = Window.partitionBy("wide_stratum"), F.lit(EVERYTHING)
    own, wide = F.col("n") >= MIN_GROUP, F.sum("n").over(language) >= MIN_GROUP
    measure = F.when(own, F.col("stratum")).when(wide, F.col("wide_stratum")).otherwise(everything)
    groups = groups.withColumn("measure", measure)
    wanted = lambda group, among: F.when(F.max(F.col("measure") == group).over(among), group)
    counts_for = F.array(F.when(own, F.col("stratum")), wanted(F.col("wide_stratum"), language), wanted(everything, Window.partitionBy()))
    return stored(groups.select("stratum", "measure", F.array_compact(counts_for).alias("counts_for")), "yardsticks")


def judge_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: tuple[str, str] = ("lang", "source"),
    limit: float = 0.99999,
) -> DataFrame:
    """Verdict on every row of ``docs``.

    A text fails at once (``base_failed``) with fewer than 50 words or with over
    half of its words in repeated runs of three.  The others are measured
    against their language and source; ``limit`` is the share of regular
    documents to keep.  Groups of fewer than ``MIN_GROUP`` documents are measured
    against all documents of their language, and where those are too few, against
    the whole corpus; a corpus smaller than that is judged by the word rules only.  Null
    languages and sources are groups of their own.  Returns one row per row:
    id, text_hash, the counts of ``text_statistics``, distance, base_failed, kept."""
    group = [F.col(c).cast("string") for c in group_columns]
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
        F.to_json(F.array(*group)).alias("stratum"),
        F.to_json(F.array(group[0])).alias("wide_stratum"),
        F.col(text_column).alias("text"),
    )
    counted = text_statistics(rows)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    counted = stored(counted.select("*", *[x.alias(name) for x, name in zip(_vector(), VECTOR, strict=True)]), "statistics")

    placed = counted.join(_yardsticks(counted), "stratum").drop("stratum", "wide_stratum").withColumnRenamed("measure", "stratum")
    sound = placed.where(~F.col("base_failed")).select(F.explode("counts_for").alias("stratum"), *VECTOR)
    placed = placed.drop("counts_for")

    half = len(VECTOR) // 2
    point = _chi_square_point(KEPT_SHARE, half)
    scale = KEPT_SHARE / _chi_square_share(point, half + 1)
    # Start from the documents nearest to their group's medians.
    medians = sound.groupBy("stratum").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile_approx(x, [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i, x in enumerate(VECTOR)],
    )
    medians = stored(medians.where(F.col("n") >= MIN_GROUP).drop("n"), "medians")
    spread = [F.greatest(F.col(f"q{i}")[2] - F.col(f"q{i}")[0], F.lit(FLOORS[i])) for i in range(len(VECTOR))]
    offset = sum((((F.col(x) - F.col(f"q{i}")[1]) / spread[i]) ** 2 for i, x in enumerate(VECTOR)), F.lit(0.0))
    near = sound.join(medians, "stratum").select(*sound.columns, offset.alias("distance"))
    for _ in range(STEPS):
        edge = near.groupBy("stratum").agg(F.percentile_approx("distance", KEPT_SHARE, 1000).alias("edge"))
        closest = near.join(edge, "stratum").where("distance <= edge")
        estimates = _estimates(closest, scale)
        near = _with_distance(sound, estimates).where("distance is not null")
    judged = _with_distance(placed, estimates)
    far = F.coalesce(F.col("distance") > _chi_square_point(limit, half), F.lit(False))
    return judged.select("*", (~F.col("base_failed") & ~far).alias("kept")).drop("stratum", *VECTOR)


def drop_outliers(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: object) -> DataFrame:
    """``docs`` without the rows that ``judge_quality`` rejects."""
    kept = judge_quality(docs, id_column, text_column, **options).where("kept").select("id", "text_hash").distinct()
    same = docs[id_column].eqNullSafe(kept["id"]) & (F.xxhash64(docs[text_column]) == kept["text_hash"])
    return docs.join(kept, same, "left_semi")
