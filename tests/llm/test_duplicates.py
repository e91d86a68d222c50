"""Exact copies, near copies and repeated strings against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np

from murmur.llm import exact, near, repeats
from tests.llm.conftest import LOWER, odd_rows, words


def test_fingerprints_of_parts_combine():
    data = np.random.default_rng(1).integers(0, 256, 5000).astype(np.uint8)
    for cut in (0, 1, 777, 5000):
        left, right = exact.chunk_fingerprint(data[:cut]), exact.chunk_fingerprint(data[cut:])
        assert exact.joined_fingerprint(left, right, 5000 - cut) == exact.chunk_fingerprint(data)


def test_equal_text_groups(odd_docs, no_docs):
    got = exact.equal_text_groups(odd_docs).collect()
    groups: dict[str, list] = {}
    for doc_id, text, *_ in odd_rows():
        groups.setdefault((text or "").translate(LOWER), []).append(-1 if doc_id is None else doc_id)
    want = Counter(
        (i, max(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    )
    none = lambda i: -1 if i is None else i
    assert Counter((none(r.id), none(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert exact.equal_text_groups(no_docs).count() == 0
    left = exact.drop_equal_texts(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len(groups)


def test_near_duplicate_links(odd_docs, no_docs):
    rows = odd_rows()
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(r[1])) else set() for r in rows]
    alike = lambda a, b: not a and not b or len(a & b) >= 0.8 * len(a | b) > 0
    want = Counter((r[0], sum(alike(a, b) for b in sets) - 1) for r, a in zip(rows, sets, strict=True))
    got = near.near_duplicate_groups(odd_docs).collect()
    assert Counter((r.id, r.n_links) for r in got) == want
    classes = {r.id: r.class_id for r in got}
    assert {classes[i] for i in (30, 31, 32, 33)} == {30} and classes[34] != classes[35]
    assert near.near_duplicate_groups(no_docs).count() == 0
    left = near.drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert left.count() == len({(r.class_id, r.text_hash if r.class_id is None else 0) for r in got})


def test_links_do_not_depend_on_blocks(spark, monkeypatch):
    texts = [[f"t{k}w{i}" for i in range(100)] for k in range(20)]
    rows = [(2 * k + more, " ".join([*t, "more"] if more else t)) for k, t in enumerate(texts) for more in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for size in (150, 40):
        monkeypatch.setattr(near, "BLOCK_SHINGLES", size)
        got = {(r.id, r.class_id, r.n_links) for r in near.near_duplicate_groups(docs).collect()}
        assert got == {(i, i - i % 2, 1) for i, _ in rows}


def test_prefixes_shorten_until_the_recall_is_met():
    assert near.prefix_length(0.99, 0.9) == near.DEPTH
    length = near.prefix_length(0.8, 0.999)
    assert 1 - (1 - 0.8**length) ** near.TREES >= 0.999


def test_repeated_strings_are_removed(odd_docs, no_docs):
    rows = [(r[0], (r[1] or "").encode()) for r in odd_rows()]
    seen = Counter(t[i : i + 400] for _, t in rows for i in range(len(t) - 399))
    want = Counter()
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        rest = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        want[doc_id, len(text), sum(gone), spans, hashlib.sha256(rest).hexdigest()] += 1
    got = repeats.remove_repeats(odd_docs).collect()
    assert Counter((r.id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == want
    assert repeats.remove_repeats(no_docs).count() == 0
