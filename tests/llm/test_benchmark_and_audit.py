"""Passages of benchmark items, ranked search and the filter audit against brute force."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import pytest

from murmur.llm import contamination, filter_audit, search
from tests.llm.conftest import LOWER, odd_rows

ITEM_SCHEMA = "item_id long, text string, doc_id string, id string"


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def made_up_items() -> list[tuple]:
    """(item_id, text): passages of the odd documents, short items, copies, a template and nulls."""
    texts = [r[1] or "" for r in odd_rows()]
    passage = texts[34].split()[25:60]
    return [
        (1, " ".join(passage)),
        (2, " ".join(passage[5:20]).upper() + "!"),
        (3, " ".join(passage[:9])),
        (4, " ".join([*passage[3:13], "other", "ending"])),
        (5, texts[0]),
        (6, "One"),
        (7, "É, ü"),
        (8, "never seen anywhere"),
        (9, None),
        (10, " ... "),
        (11, " ".join(texts[45].split()[4000:4300])),
        (12, " ".join(passage[:9] * 3)),
        (6, "One"),
    ]


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(*r, "x", "x") for r in made_up_items()], ITEM_SCHEMA)


def test_contamination(spark, odd_docs, no_docs, items, monkeypatch):
    windows: dict[tuple, set] = {}
    for item, text in made_up_items():
        w = terms(text)
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + n]), set()).add(item)
    want = Counter()
    for doc, text, *_ in odd_rows():
        w, hit, found = terms(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k : k + n])]
        want[doc, len(w), len(hit), tuple(sorted(found))] += 1
    assert sum(n for row, n in want.items() if row[2]) >= 6
    for piece in (contamination.PIECE, 3):
        monkeypatch.setattr(contamination, "PIECE", piece)
        got = contamination.find_contamination(odd_docs, items).collect()
        assert Counter((r.id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got) == want
    assert contamination.find_contamination(no_docs, items).count() == 0
    clean = contamination.find_contamination(odd_docs, items.where("false")).collect()
    assert len(clean) == len(odd_rows()) and not any(r.n_hit or r.item_ids for r in clean)


def test_search(spark, odd_docs, no_docs, items, monkeypatch):
    bags = [(r[0], Counter(terms(r[1]))) for r in odd_rows()]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holders = Counter(t for _, b in bags for t in b)
    want = Counter()
    for item, text in dict(made_up_items()).items():
        scored = []
        for doc, bag in bags:
            factor, score = 100 - 25 + 25 * bag.total() * n_docs // n_terms, 0
            for term in terms(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[term] + 1)))
                score += weight * (1_000_000_000 * bag[term] // (1000 * bag[term] + 12 * factor))
            if score:
                scored.append((-score, doc is None, doc or 0))
        for k, (score, unknown, doc) in enumerate(sorted(scored)[:7]):
            want[item, k + 1, None if unknown else doc, -score] += 1
    assert Counter(map(tuple, search.search_documents(odd_docs, items, limit=7).collect())) == want
    monkeypatch.setattr(search, "BLOCK_TERMS", 300)
    monkeypatch.setattr(search, "HELD", 10)
    assert Counter(map(tuple, search.search_documents(odd_docs, items, limit=7).collect())) == want
    assert search.search_documents(no_docs, items).count() == 0
    assert search.search_documents(odd_docs, items.where("false")).count() == 0


def failing(text: str) -> set[str]:
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = len(re.findall("[A-Z]", text))
    tests = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "C": 100 * capitals > 3 * len(text)}
    return {name for name, fails in {**tests, "D": bool(re.search(r"[#$%&*|]", text))}.items() if fails}


def test_filter_audit(spark, odd_docs, no_docs):
    marked = [(100 + i, t, "de", None) for i, t in enumerate(["a | b " * 90, "WORD " * 300, "w%d " % 3 * 250, "a | b " * 90])]
    rows = [*odd_rows(), *marked, *[(200 + i, " ".join(f"w{k}" for k in range(250 + i % 2)), "de", None) for i in range(5)]]
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    marks = [(i, int(i % 3 == 0), int(i % 4 == 0)) for i in range(0, 210, 2)]
    labels = spark.createDataFrame([*marks, (1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    good, toxic = ({m[0] for m in marks if m[k]} for k in (1, 2))
    earliest: dict[str, int] = {}
    for doc, text, *_ in rows:
        if doc is not None:
            earliest[text or ""] = min(doc, earliest.get(text or "", doc))
    judged = []
    for doc, text, lang, _ in rows:
        again = {"E"} if doc is not None and doc > earliest[text or ""] else set()
        judged.append((lang or "", failing(text or "") | again, doc))
    want, totals = {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for part in {p for p, *_ in judged}:
            left = [(f, d) for p, f, d in judged if p == part]
            for step, name in enumerate(order, 1):
                gone = [(f, d) for f, d in left if name in f]
                left = [(f, d) for f, d in left if name not in f]
                fails = [f for p, f, _ in judged if p == part and name in f]
                lost = [sum(d in marked for _, d in gone) for marked in (good, toxic)]
                want[part, order, step] = (len(left), len(gone), len(fails) - len(gone), sum(f == {name} for f in fails), *lost)
                totals[part, name] += len(gone)
    got = filter_audit.audit_orders(filter_audit.count_failures(docs, labels), "ABCDE", ("good", "toxic")).collect()
    assert {tuple(r[:3]): tuple(r[3:9]) for r in got} == want and len(got) == len(want)
    assert all(r.shapley == totals[r.part, r.filter_order[r.step - 1]] for r in got)
    assert filter_audit.audit_orders(filter_audit.count_failures(no_docs, labels), "ABCDE").count() == 0
    assert filter_audit.count_failures(odd_docs, labels.where("false")).agg({"good": "sum"}).first()[0] == 0


def test_orders_through_a_step():
    steps = filter_audit.lattice_steps(4)
    assert len(steps) == 32 and sum(n for ran, _, n in steps if not ran) == math.factorial(4)
    with pytest.raises(ValueError):
        filter_audit.audit_orders(None, "ABCDEFGHI")
