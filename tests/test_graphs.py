"""Graph jobs against plain-Python versions of the same definitions."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from murmur.operators import graph
from murmur.operators.graph import chain_roots, connected_components, pagerank
from murmur.plans import graphs, inputs


def current(spark, base):
    return [r.asDict() for r in inputs.current_posts(spark, base).collect()]


def tokens(text):
    return [t for t in re.split(r"[ \r\n]", text) if t]


def brute_pagerank(nodes, edges, d=0.85, iters=500):
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    out = defaultdict(float)
    for (u, v), w in edges.items():
        out[u] += w
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        nxt = np.zeros(n)
        for (u, v), w in edges.items():
            nxt[idx[v]] += r[idx[u]] * w / out[u]
        dangling = sum(r[idx[u]] for u in idx if out.get(u, 0) == 0)
        r = (1 - d) / n + d * (nxt + dangling / n)
    return {k: r[i] for k, i in idx.items()}


def test_tag_pagerank(spark, tiny_dir):
    posts = [p for p in current(spark, tiny_dir) if p["text"] is not None]
    nodes, edges = set(), defaultdict(float)
    for p in posts:
        tags = sorted({t.lower() for t in tokens(p["text"]) if t.startswith("#") and len(t) >= 2})
        nodes.update(tags)
        for i, a in enumerate(tags):
            for b in tags[i + 1 :]:
                edges[(a, b)] += 1
                edges[(b, a)] += 1
    want = brute_pagerank(nodes, edges)
    got = {r["tag"]: r["rank"] for r in graphs.tag_graph_pagerank(spark, tiny_dir).collect()}
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-12)


def test_mention_pagerank(spark, tiny_dir):
    posts = [p for p in current(spark, tiny_dir) if p["text"] is not None]
    edges = defaultdict(float)
    for p in posts:
        for t in tokens(p["text"]):
            if t.startswith("@"):
                m = re.match(r"@([A-Za-z0-9_]*)", t).group(1).lower()
                src = p["screen_name"].lower()
                if m and m != src:
                    edges[(src, m)] += 1
    nodes = {u for u, _ in edges} | {v for _, v in edges}
    want = brute_pagerank(nodes, edges)
    got = {r["handle"]: r["rank"] for r in graphs.mention_graph_pagerank(spark, tiny_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-12)


def test_pagerank_small_graph(spark):
    # A made-up graph with a node without out-edges and an isolated node.
    nodes = spark.createDataFrame([(x,) for x in "abcde"], "node string")
    e = {("a", "b"): 1.0, ("b", "c"): 2.0, ("b", "a"): 1.0, ("c", "a"): 1.0, ("a", "d"): 3.0}
    edges = spark.createDataFrame([(u, v, w) for (u, v), w in e.items()], "src string, dst string, w double")
    got = {r["node"]: r["rank"] for r in pagerank(nodes, edges).collect()}
    want = brute_pagerank(set("abcde"), e)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)


def union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_retweet_components(spark, small_dir):
    posts = current(spark, small_dir)
    author = {p["post_id"]: p["user_id"] for p in posts}
    pairs = [
        (p["user_id"], author[p["retweet_of"]])
        for p in posts
        if p["retweet_of"] in author and p["user_id"] is not None and author[p["retweet_of"]] is not None
        and p["user_id"] != author[p["retweet_of"]]
    ]
    comp = union_find(pairs)
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    want = sorted((u, c, sizes[c]) for u, c in comp.items())
    got = sorted(map(tuple, graphs.retweet_components(spark, small_dir).collect()))
    assert got == want and len(got) > 0


def test_components_long_chain(spark):
    # A made-up path graph 1-2-...-40 plus a separate pair.
    rows = [(i, i + 1) for i in range(1, 40)] + [(100, 101)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert set(got.values()) == {1, 100} and len(got) == 42


def brute_roots(parent):
    out = {}
    for n in parent:
        seen, cur, d = {n}, n, 0
        while cur in parent:
            cur = parent[cur]
            d += 1
            if cur in seen:
                break
            seen.add(cur)
        else:
            out[n] = (cur, d)
    return out


def test_chain_roots_with_cycle(spark):
    # Made-up links: a chain to root 1, a two-node cycle, and a node feeding the cycle.
    links = {2: 1, 3: 2, 4: 3, 5: 4, 6: 3, 10: 11, 11: 10, 12: 10}
    df = spark.createDataFrame(list(links.items()), "node long, parent long")
    got = {r["node"]: (r["root"], r["dist"]) for r in chain_roots(df).collect()}
    assert got == brute_roots(links)


@pytest.mark.parametrize("pointer, job", [("reply_to", "reply_thread_sizes"), ("retweet_of", "retweet_cascades")])
def test_threads_and_cascades(spark, small_dir, pointer, job):
    posts = current(spark, small_dir)
    ids = {p["post_id"] for p in posts}
    parent = {p["post_id"]: p[pointer] for p in posts if p[pointer] is not None and p[pointer] in ids}
    roots = brute_roots(parent)
    per = defaultdict(list)
    for n, (r, d) in roots.items():
        per[r].append(d)
    if pointer == "reply_to":
        want = sorted((r, len(ds) + 1, max(ds)) for r, ds in per.items())
    else:
        want = sorted((r, len(ds), max(ds)) for r, ds in per.items())
    got = sorted(map(tuple, getattr(graphs, job)(spark, small_dir).collect()))
    assert got == want and len(got) > 0


def test_a_long_chain_is_one_component(spark):
    order = sorted(range(300), key=lambda i: (i * 7919) % 300)
    edges = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {r["component"] for r in connected_components(edges).collect()} == {0}


def test_pagerank_rounds_do_not_broadcast(spark, monkeypatch):
    """Rank tables stay on the executors, and edges are not shuffled again in every round."""
    plans = []
    cut = graph._cut

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut(df)

    monkeypatch.setattr(graph, "_cut", noted)
    nodes = spark.createDataFrame([(c,) for c in "abc"], "node string")
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("b", "a", 1.0)], "src string, dst string, w double")
    assert pagerank(nodes, edges).count() == 3
    rounds = plans[-5:]
    assert not any("Broadcast" in plan for plan in rounds)
    assert all(plan.count("Exchange") == 1 for plan in rounds)
