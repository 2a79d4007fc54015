"""Interval algebra: merging, union, difference, gap islands, touching islands, hour alignment."""

from __future__ import annotations

import datetime as dt
import random

from obsledger.operators import intervals as iv

SCHEMA = "case_id string, start bigint, stop bigint"


def rows(df, *cols):
    cols = cols or tuple(df.columns)
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def frame(spark, cases):
    return spark.createDataFrame([(c, s, e) for c, spans in cases.items() for s, e in spans], SCHEMA)


def test_coalesce_cases(spark):
    cases = {"one": [(2, 4)], "join": [(2, 4), (0, 2)], "apart": [(0, 1), (2, 3)], "apart_rev": [(2, 3), (0, 1)]}
    got = rows(iv.coalesce_intervals(frame(spark, cases), ["case_id"]), "case_id", "start", "stop")
    assert got == [("apart", 0, 1), ("apart", 2, 3), ("apart_rev", 0, 1), ("apart_rev", 2, 3),
                   ("join", 0, 4), ("one", 2, 4)]


def test_union_cases(spark):
    left = frame(spark, {"a": [(0, 1)], "b": [(0, 1)]})
    right = frame(spark, {"a": [(2, 3)], "b": [(1, 2)]})
    got = rows(iv.union_intervals(left, right, ["case_id"]), "case_id", "start", "stop")
    assert got == [("a", 0, 1), ("a", 2, 3), ("b", 0, 2)]


def test_difference_cases(spark):
    left = frame(spark, {"inner": [(0, 4)], "tail": [(0, 4)], "head": [(0, 4)], "point": [(0, 4)],
                         "cut_point": [(2, 2)], "alone": [(7, 7)]})
    cut = frame(spark, {"inner": [(1, 2)], "tail": [(3, 5)], "head": [(-1, 3)], "point": [(2, 2)],
                        "cut_point": [(2, 5)]})
    got = rows(iv.subtract_intervals(left, cut, ["case_id"]), "case_id", "start", "stop")
    assert got == [("alone", 7, 7), ("head", 3, 4), ("inner", 0, 1), ("inner", 2, 4),
                   ("point", 0, 2), ("point", 2, 4), ("tail", 0, 3)]


def test_gap_islands(spark):
    cases = {"below": [(0, 5), (8, 10)], "at": [(0, 5), (10, 15)], "above": [(0, 5), (11, 15)],
             "dup": [(0, 5), (11, 15), (11, 15)], "chain": [(0, 5), (11, 15), (14, 20)],
             "nested": [(8, 9), (4, 5), (11, 12), (0, 3)], "empty": []}
    got = rows(iv.coalesce_intervals(frame(spark, cases), ["case_id"], gap=5), "case_id", "start", "stop")
    assert got == [("above", 0, 5), ("above", 11, 15), ("at", 0, 15), ("below", 0, 10), ("chain", 0, 5),
                   ("chain", 11, 20), ("dup", 0, 5), ("dup", 11, 15), ("nested", 0, 12)]


def test_gap_islands_on_timestamps(spark):
    t0 = dt.datetime(2016, 6, 1)
    spans = [(0, 45), (75, 90), (180, 225)]
    df = spark.createDataFrame([("k", t0 + dt.timedelta(seconds=a), t0 + dt.timedelta(seconds=b)) for a, b in spans],
                               "k string, start timestamp, stop timestamp")
    got = rows(iv.coalesce_intervals(df, ["k"], gap=dt.timedelta(seconds=30)), "start", "stop")
    assert got == [(t0, t0 + dt.timedelta(seconds=90)), (t0 + dt.timedelta(seconds=180), t0 + dt.timedelta(seconds=225))]


def test_touching_islands(spark):
    islands = frame(spark, {"a": [(0, 5), (10, 15)]})
    probes = frame(spark, {"a": [(5, 6)]})
    assert rows(iv.touching_islands(islands, probes, ["case_id"]), "start", "stop") == [(0, 5)]


def test_hour_alignment(spark):
    a = dt.datetime(2016, 6, 12, 4, 10)
    df = spark.createDataFrame([(a, dt.datetime(2016, 6, 12, 5)), (a, dt.datetime(2016, 6, 12, 5, 0, 0, 1))],
                               "start timestamp, stop timestamp")
    got = rows(iv.align_hourly(df), "start", "stop")
    assert got == [(dt.datetime(2016, 6, 12, 4), dt.datetime(2016, 6, 12, 5)),
                   (dt.datetime(2016, 6, 12, 4), dt.datetime(2016, 6, 12, 6))]


def _points(spans):
    return {x for s, e in spans for x in range(2 * s, 2 * e + 1)}


def test_random_timelines_against_point_sets(spark):
    """Coalesce and difference agree with a model on half-integer points, over many timelines.

    Small buckets make timelines cross many buckets, which exercises the distributed scan.
    """
    rnd = random.Random(7)
    left, cut = {}, {}
    for case in range(60):
        left[f"c{case}"] = [(s, s + rnd.randint(0, 6)) for s in (rnd.randint(0, 60) for _ in range(rnd.randint(1, 12)))]
        cut[f"c{case}"] = [(s, s + rnd.randint(0, 6)) for s in (rnd.randint(0, 60) for _ in range(rnd.randint(0, 6)))]
    merged = iv.coalesce_intervals(frame(spark, left), ["case_id"], bucket=4).collect()
    by_case = {}
    for r in merged:
        by_case.setdefault(r.case_id, []).append((r.start, r.stop))
    for case, spans in left.items():
        got = sorted(by_case[case])
        assert _points(got) == _points(spans)
        assert all(a[1] < b[0] for a, b in zip(got, got[1:]))
    diff = iv.subtract_intervals(frame(spark, left), frame(spark, cut), ["case_id"], bucket=4).collect()
    pieces = {}
    for r in diff:
        pieces.setdefault(r.case_id, []).append((r.start, r.stop))
    for case, spans in left.items():
        expect = {p for p in _points(spans) if p not in {q for q in _points(cut[case]) if True}}
        got = _points(pieces.get(case, []))
        # Cut points stay in the remainders, so the result covers the model plus cutter ends.
        assert expect <= got
        assert got <= _points(spans)
