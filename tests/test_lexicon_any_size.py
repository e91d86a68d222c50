"""The joined lexicon against the compiled one, and lexicon files."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from murmur.functions.sentiment import Lexicon
from murmur.operators.lexicon_join import JoinedLexicon, effective_words, read_lexicon
from murmur.plans import inputs, sentiment
from murmur.sources.lexicon_files import load_lexicon, read_lexicon_file
from murmur.sources.tables import read_table

# Made-up lines: boosters, negators, contrast, repeats, empty and null text, and a long line.
LINES = ["very good", "not very good but bad", "good good", "", None, "...", "but", "Unknown words only", "good " * 4000 + "but bad", "not flat good"]


@pytest.fixture(scope="module")
def tables(spark):
    lexicon = [("good", 1.9), ("bad", -2.5), ("flat", 0.0), ("not", 0.0), ("dull", 0.0)]
    modifiers = [("very", "booster", 0.293), ("not", "negator", -0.74), ("never", "negator", -0.74)]
    return spark.createDataFrame(lexicon, "token string, valence double"), spark.createDataFrame(
        modifiers, "token string, kind string, weight double"
    )


def test_joined_equals_compiled(spark, tables, tmp_path):
    lines = spark.createDataFrame([(i, t) for i, t in enumerate([*LINES, LINES[0]])], "i int, line string")
    want = {r.i: r.compound for r in Lexicon.from_tables(*tables).with_compound(lines, "line").collect()}
    joined = JoinedLexicon(*tables)
    assert {r.i: r.compound for r in joined.with_compound(lines, "line").collect()} == want
    lines.write.parquet(str(tmp_path / "lines"))
    stream = spark.readStream.schema(lines.schema).parquet(str(tmp_path / "lines"))
    scored = joined.with_compound(stream, "line").writeStream.format("memory").queryName("scored_lines")
    scored.trigger(availableNow=True).start().awaitTermination()
    assert {r.i: r.compound for r in spark.table("scored_lines").collect()} == want


def test_words_without_effect_are_left_out(spark, tables):
    left = effective_words(*tables)
    assert {tuple(r) for r in left.collect()} == {("good", 1.9), ("bad", -2.5), ("not", 0.0)}
    assert effective_words(left.unionByName(left), tables[1]).count() == 3
    assert isinstance(read_lexicon(*tables), Lexicon)


def test_lexicon_file(spark, tmp_path):
    # Made-up file with quotes, comment signs, spaces and broken lines.
    lines = ["good\t1.9\t0.5\t[1, 2]", 'so "bad"\t-2.5', "#tag\t+.5e1", " Odd \\n\t0", "alone", "", "text\tabc", "far\tInfinity", "huge\t1e999", "kind\t1d"]
    lines += ["empty\t", "space\t 1", "\t2"]
    (tmp_path / "words.txt").write_text("\n".join(lines) + "\n")
    loaded = load_lexicon(spark, str(tmp_path / "words.txt"), str(tmp_path / "table"), str(tmp_path / "rejected"))
    assert sorted(map(tuple, loaded.collect())) == [("", 2.0), (" Odd \\n", 0.0), ("#tag", 5.0), ("good", 1.9), ('so "bad"', -2.5)]
    rejected = {r.value: r.reason for r in spark.read.parquet(str(tmp_path / "rejected")).collect()}
    bad = dict.fromkeys(["text\tabc", "far\tInfinity", "huge\t1e999", "kind\t1d", "empty\t", "space\t 1"], "not_a_number")
    assert rejected == bad | {"alone": "missing_valence", "": "missing_valence"}
    assert all(math.isfinite(r.valence) for r in read_lexicon_file(spark, str(tmp_path / "words.txt")).where("reason is null").collect())


def test_full_size_file_serves_the_jobs(spark, small_dir, tmp_path):
    base = str(tmp_path / "tables")
    os.makedirs(base)
    for name in ("statuses", "topic_terms", "modifiers"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(base, f"{name}.parquet"))
    real = read_table(spark, small_dir, "lexicon").select(F.concat_ws("\t", "token", F.col("valence").cast("string"), F.lit("0.5")))
    # 150,000 made-up words that occur in no post.
    padding = spark.range(150_000).select(F.format_string("zz%d\t-1.5\t0.5", "id"))
    real.union(padding).write.text(str(tmp_path / "file"))
    load_lexicon(spark, str(tmp_path / "file"), os.path.join(base, "lexicon.parquet"), str(tmp_path / "rejected"))
    assert isinstance(inputs.lexicon(spark, base), JoinedLexicon)
    got, want = (sorted(map(tuple, sentiment.topic_sentiment_batch(spark, b).collect())) for b in (base, small_dir))
    assert got == want
