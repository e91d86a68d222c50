"""Small made-up documents, odd ones included, and the folder of public tokenizers."""

from __future__ import annotations

import os
import random
import re
import string

import pytest

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string, text_key string, id string"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def odd_rows() -> list[tuple]:
    """(doc_id, text, lang, source): copies, near copies, shared passages, nulls, repeats and a long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(400)]
    speak = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = speak(200), speak(150)
    near = base.split()
    near[50] = "changed"
    texts = [speak(rng.randint(55, 250)) for _ in range(30)]
    texts += [base, base.upper(), base, " ".join(near), f"{speak(20)} {passage} {speak(30)}", f"{speak(9)}\n{passage}\t{speak(70)}"]
    texts += [None, None, "", " \n ", "one", "one", "é ü 漢字 ☃", "a  b\n c", "x" * 1000, speak(12_000), "\x00 ok", "<s> ▁ </s>"]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, texts[4], "en", "s1"), (None, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame([(*r, "x", "x", "x", "x") for r in odd_rows()], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
