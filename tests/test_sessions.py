"""Gap sessions split by time chunks, against a direct computation.

Made-up posting times: sessions that cross chunk boundaries, long sessions
spanning many chunks, equal times, gaps of exactly the threshold, and one
account with far more posts than the others.
"""

from __future__ import annotations

import datetime as dt
import random

from murmur.operators.sessions import gap_sessions

T0 = dt.datetime(2026, 3, 1)


def direct(rows, gap):
    out = []
    by_user = {}
    for u, t in rows:
        by_user.setdefault(u, []).append(t)
    for u, ts in by_user.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() >= gap:
                out.append((u, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((u, start, prev, n))
    return sorted(out)


def run(spark, rows, gap, chunk):
    df = spark.createDataFrame(rows, "user_id long, created_at timestamp")
    got = gap_sessions(df, "user_id", "created_at", gap, chunk_seconds=chunk)
    return sorted(tuple(r) for r in got.select("user_id", "session_start", "session_end", "rows").collect())


def test_boundaries_and_ties(spark):
    def s(x):
        return T0 + dt.timedelta(seconds=x)

    rows = [
        (1, s(590)), (1, s(610)), (1, s(610)),          # crosses the 600 s chunk edge
        (1, s(610 + 1800)),                             # gap of exactly 30 min: new session
        (1, s(4000)), (1, s(4000 + 1799)),              # gap just under 30 min
        (2, s(0)), (2, s(1700)), (2, s(3400)), (2, s(5100)), (2, s(6800)),  # one session over many chunks
        (3, s(100)),
    ]
    assert run(spark, rows, 1800, 600) == direct(rows, 1800)


def test_hot_account(spark):
    rng = random.Random(7)
    rows = [(9, T0 + dt.timedelta(seconds=rng.randrange(0, 86400 * 3))) for _ in range(3000)]
    rows += [(u, T0 + dt.timedelta(seconds=rng.randrange(0, 86400 * 3))) for u in range(1, 30) for _ in range(20)]
    for chunk in (60, 600, 86400):
        assert run(spark, rows, 1800, chunk) == direct(rows, 1800)
