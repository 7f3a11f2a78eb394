import datetime as dt
import random

from carewright.operators.intervals import band_join, collapse_intervals

ZERO, MS = dt.datetime(2018, 1, 1), dt.timedelta(milliseconds=1)
SCHEMA = "p string, start timestamp_ntz, end timestamp_ntz"


def test_islands_against_one_pass(spark):
    rng = random.Random(1)
    rows = []
    for p in "abcdef":
        for _ in range(rng.choice([1, 5, 60])):
            start = ZERO + dt.timedelta(days=rng.randrange(500), hours=rng.randrange(3))
            rows.append((p, start, start + rng.choice([0, 1, 3, 90]) * dt.timedelta(days=rng.random() < 0.9)))
            if rng.random() < 0.3:  # one that meets the last, and one that just doesn't
                rows += [(p, rows[-1][2] + MS, rows[-1][2] + 5 * MS), (p, rows[-1][2] + 7 * MS, rows[-1][2] + 7 * MS)]
    expected = []
    for p, start, end in sorted(rows):
        if expected and expected[-1][0] == p and start <= expected[-1][2] + MS:
            expected[-1] = (p, expected[-1][1], max(end, expected[-1][2]), expected[-1][3] + 1)
        else:
            expected.append((p, start, end, 1))
    frame = spark.createDataFrame([*rows, ("a", None, ZERO), ("a", ZERO, None)], SCHEMA)
    assert sorted(map(tuple, collapse_intervals(frame, ["p"], "start", "end").collect())) == expected


def test_band_join_against_all_pairs(spark):
    rng = random.Random(2)
    at = lambda: ZERO + dt.timedelta(hours=rng.randrange(200))
    windows = [(rng.choice("ab"), s := at(), s + dt.timedelta(hours=rng.randrange(-2, 60))) for _ in range(40)] + [("a", None, ZERO), ("a", ZERO, None)]
    events = [(rng.choice("ab"), at()) for _ in range(60)] + [("a", None)]
    found = band_join(spark.createDataFrame(windows, SCHEMA), spark.createDataFrame(events, "p string, t timestamp_ntz"), ["p"], "start", "end", "t", 36_000_000)
    assert sorted(map(tuple, found.collect())) == sorted((p, s, e, t) for p, s, e in windows for q, t in events if p == q and s and e and t and s <= t <= e)
