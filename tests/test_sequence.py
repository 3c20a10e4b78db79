"""Bucketed ordered look-ups against brute force on small data."""

import random

from pyspark.sql import functions as F

from tiercast.operators.sequence import last_at_or_before, max_before, next_in_sequence


def _data(seed, n=400):
    rnd = random.Random(seed)
    # key 1 holds most rows; ordering values are unique per key
    out, used = [], set()
    while len(out) < n:
        k = rnd.choice([1, 1, 1, 1, 2, 3])
        t = rnd.randint(0, 5000)
        if (k, t) in used:
            continue
        used.add((k, t))
        out.append((k, t, rnd.randint(0, 100)))
    return out


def test_next_in_sequence_matches_brute_force(spark):
    data = _data(1)
    df = spark.createDataFrame(data, "k int, t bigint, v int")
    got = {(r.k, r.t): r.nxt for r in next_in_sequence(df, ["k"], ["t"], "t", "nxt", spread=F.floor(F.col("t") / 100)).collect()}
    for k, t, _ in data:
        later = [u for kk, u, _ in data if kk == k and u > t]
        assert got[(k, t)] == (min(later) if later else None)


def test_max_before_matches_brute_force(spark):
    data = _data(2)
    df = spark.createDataFrame(data, "k int, t bigint, v int")
    out = max_before(df, ["k"], ["t"], F.col("v"), "m", spread=F.floor(F.col("t") / 250))
    got = {(r.k, r.t): r.m for r in out.collect()}
    for k, t, _ in data:
        prev = [v for kk, u, v in data if kk == k and u < t]
        assert got[(k, t)] == (max(prev) if prev else None)


def test_last_at_or_before_matches_brute_force(spark):
    import datetime as dt

    rnd = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    versions = [(rnd.choice([1, 1, 2]), base + dt.timedelta(minutes=rnd.randint(0, 3000)), i) for i in range(60)]
    probes = [(rnd.choice([1, 2, 3]), base + dt.timedelta(minutes=rnd.randint(-100, 3200))) for _ in range(200)]
    vdf = spark.createDataFrame(versions, "k int, s timestamp_ntz, id int")
    pdf = spark.createDataFrame(probes, "k int, t timestamp_ntz")
    out = last_at_or_before(pdf, vdf, ["k"], "t", "s", F.col("id"), "found", version_tiebreak=F.col("id"))
    got = sorted((r.k, r.t, r.found) for r in out.collect())
    want = []
    for k, t in probes:
        cands = [(s, i) for kk, s, i in versions if kk == k and s <= t]
        want.append((k, t, max(cands)[1] if cands else None))
    assert got == sorted(want)
