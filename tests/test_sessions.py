"""Gap sessions and count panes against a brute-force Python version."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidewater.operators.windows import count_panes, sessionize

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def brute_sessions(rows, gap_us):
    """rows: (key, ts_us, id). Returns {(key, id): (session_start_us, seq)}."""
    out = {}
    by_key = {}
    for k, t, i in rows:
        by_key.setdefault(k, []).append((t, i))
    for k, items in by_key.items():
        items.sort()
        start, seq, prev = None, 0, None
        for t, i in items:
            if prev is None or t - prev >= gap_us:
                start, seq = t, 0
            seq += 1
            prev = t
            out[(k, i)] = (start, seq)
    return out


def _frame(spark, rows):
    data = [(k, EPOCH + dt.timedelta(microseconds=t), i) for k, t, i in rows]
    return spark.createDataFrame(data, "key string, ts timestamp, id bigint")


def _check(spark, rows, gap_s, bucket_s):
    df = sessionize(_frame(spark, rows), ["key"], "ts", gap_s, tiebreak=["id"], bucket_seconds=bucket_s)
    got = {(r.key, r.id): (int((r.session_start.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds() * 1e6 + 0.5)
                            if r.session_start else None, r.session_seq)
           for r in df.select("key", "id", "session_start", "session_seq").collect()}
    assert got == brute_sessions(rows, int(gap_s * 1_000_000))


def test_random_sessions_every_bucket_size(spark):
    rng = random.Random(7)
    rows, i = [], 0
    for key in ["hot", "a", "b", None]:
        n = 600 if key == "hot" else 40
        t = 0
        for _ in range(n):
            t += rng.choice([0, 1, 5, 30, 299, 300, 301, 900, 4000]) * 1_000_000
            rows.append((key, t, i))
            i += 1
            if rng.random() < 0.05:  # a tie on the same instant
                rows.append((key, t, i))
                i += 1
    for bucket in (7, 60, 3600):
        _check(spark, rows, 300, bucket)


def test_exact_gap_starts_new_session(spark):
    rows = [("d", 0, 1), ("d", 3_600_000_000, 2), ("d", 3_600_000_001, 3)]
    df = sessionize(_frame(spark, rows), ["key"], "ts", 3600, tiebreak=["id"])
    starts = sorted({r.session_start for r in df.collect()})
    assert len(starts) == 2


def test_panes_of_two(spark):
    rows = [("r", t * 1_000_000, i) for i, t in enumerate([0, 10, 20, 30, 40])]
    df = count_panes(sessionize(_frame(spark, rows), ["key"], "ts", 3600, tiebreak=["id"]))
    panes = sorted((r.id, r.pane_no) for r in df.collect())
    assert panes == [(0, 0), (1, 0), (2, 1), (3, 1), (4, 2)]


def test_hot_key_spanning_many_buckets(spark):
    rng = random.Random(3)
    rows, t = [], 0
    for i in range(20000):
        t += rng.choice([0, 1, 2, 3, 5, 8, 13, 60, 120, 299, 300, 301, 3000]) * 1_000_000 + rng.randrange(1000)
        rows.append(("hot", t, i))
    rows += [("cold", j * 400_000_000, 20000 + j) for j in range(50)]
    _check(spark, rows, 300, 60)
