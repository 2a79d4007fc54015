"""Staleness read from the action log: stale ranges, pending uploads, marks and code changes."""

from __future__ import annotations

import datetime as dt
import random

from obsledger.operators import intervals as iv
from obsledger.operators import staleness as st
from obsledger.sources.tables import SCHEMAS

D = dt.datetime


def action(action_id, kind, spans=None, uploads=None, formats=None, types=None, analyzer=None,
           max_action_id=None, code=("url", "v1")):
    is_run = kind == "analyze"
    return (action_id, kind, [{"start": s, "stop": e} for s, e in spans] if spans is not None else None,
            uploads, formats, types, analyzer, max_action_id,
            code[0] if is_run else None, code[1] if is_run else None)


def log(spark, entries):
    return spark.createDataFrame(entries, SCHEMAS["actions"])


def analyzers(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["analyzers"])


def reader(analyzer_id="an", formats=("format0",), types=(), direct=False, code=("url", "v1")):
    return (analyzer_id, list(formats), list(types), ["out"], direct, code[0], code[1])


def spans(df):
    return sorted((r.start, r.stop) for r in df.collect())


def day(d, h=0):
    return D(2016, 6, d, h)


def test_no_inputs_no_stale_and_mark_minus_one(spark):
    an = analyzers(spark, [reader()])
    acts = log(spark, [action(0, "upload", [(day(12, 4), day(12, 8))], ["a"], ["other"])])
    assert spans(st.stale_timespans(acts, an)) == []
    assert st.high_water_mark(acts, an).first().mark == -1


def test_inputs_are_stale_and_merge(spark):
    an = analyzers(spark, [reader()])
    one = log(spark, [action(0, "upload", [(day(12, 4), day(12, 8))], ["a"], ["format0"])])
    assert spans(st.stale_timespans(one, an)) == [(day(12, 4), day(12, 8))]
    assert st.high_water_mark(one, an).first().mark == 0
    two = log(spark, [action(0, "upload", [(day(12, 4), day(12, 8))], ["a"], ["format0"]),
                      action(2, "upload", [(day(12, 6), day(12, 10))], ["b"], ["format0"])])
    assert spans(st.stale_timespans(two, an)) == [(day(12, 4), day(12, 10))]
    assert st.high_water_mark(two, an).first().mark == 2


def test_late_input_reruns_and_a_clock_that_was_never_set(spark):
    """A probe without a set clock reported 1999. Its time was run once; March was run twice, then got late data."""
    an = analyzers(spark, [reader()])
    early = (D(1999, 12, 31, 23, 59, 59, 500), D(2000, 1, 1))
    march = [(D(2026, 3, n), D(2026, 3, n + 1)) for n in range(1, 6)]

    def run(i, start, stop):
        return action(i, "analyze", [(start, stop)], None, None, ["out"], "an", i - 1)

    entries = [action(3 * n, "upload", [span], [f"u{n}"], ["format0"]) for n, span in enumerate([early, *march])]
    entries += [run(20, *early), run(21, march[0][0], march[4][1]), run(22, march[1][0], march[2][1])]
    late = (D(2026, 3, 2, 22), D(2026, 3, 3, 2))
    acts = log(spark, [*entries, action(30, "upload", [late], ["late"], ["format0"])])
    assert spans(st.stale_timespans(acts, an)) == [late]
    assert st.high_water_mark(acts, an).first().mark == 30
    acts = log(spark, [*entries, action(30, "upload", [late], ["late"], ["format0"]), run(31, D(2026, 3, 3), D(2026, 3, 4))])
    assert spans(st.stale_timespans(acts, an)) == [(late[0], D(2026, 3, 3))]


def test_random_logs_against_a_model_of_single_points(spark):
    """At any time, input is stale if it is newer than what every run over that time saw."""
    rng = random.Random(6)
    hour = dt.timedelta(hours=1)
    readers, entries, points = [], [], {}
    for n in range(12):
        readers.append(reader(f"an{n}", formats=(f"f{n}",)))
        own = []
        for k in range(rng.randint(5, 60)):
            start = rng.randint(0, 140)
            stop = start + rng.choice([1, 2, 5, 24, 30, 100])
            own.append((1000 * n + k, rng.random() < 0.4, start, stop))
        for i, is_run, start, stop in own:
            span = [(day(1) + start * hour, day(1) + stop * hour)]
            entries.append(action(i, "analyze", span, None, None, ["out"], f"an{n}", i) if is_run
                           else action(i, "upload", span, [f"u{i}"], [f"f{n}"]))
        points[f"an{n}"] = {h for h in range(260) if max([i for i, r, a, b in own if not r and a <= h < b], default=-1)
                            > max([i for i, r, a, b in own if r and a <= h < b], default=-1)}
    got = {name: set() for name in points}
    for r in st.stale_timespans(log(spark, entries), analyzers(spark, readers)).collect():
        hours = range(int((r.start - day(1)) / hour), int((r.stop - day(1)) / hour))
        assert not got[r.analyzer_id] & {*hours}
        got[r.analyzer_id] |= {*hours}
    assert got == points


def test_runs_over_the_same_time_are_joined_once(spark):
    """A hundred reruns of a month leave one row for each day, apart from the days where they begin and end."""
    runs = spark.range(100).selectExpr("'an' AS k", "id AS bound", "timestamp'2026-03-01 00:30:00' + make_dt_interval(0, 0, CAST(id AS INT)) AS start",
                                       "timestamp'2026-03-31 12:00:00' + make_dt_interval(0, 0, CAST(id AS INT)) AS stop")
    cover = iv.newest_cover(runs, ["k"], "bound")
    assert cover.count() == 100 + 29 + 100
    assert {r.bound for r in cover.filter("start = timestamp'2026-03-09'").collect()} == {99}


def test_code_change_hides_older_runs(spark):
    entries = [action(0, "upload", [(day(1), day(2))], ["a"], ["format0"])]
    entries += [action(i, "analyze", [(day(1), day(2))], None, None, ["out"], "an", i - 1, ("url", c))
                for i, c in [(1, "a"), (2, "b"), (3, "a")]]
    acts = log(spark, entries)
    cur_a = analyzers(spark, [reader(code=("url", "a"))])
    cur_b = analyzers(spark, [reader(code=("url", "b"))])
    assert [r.action_id for r in st.current_code_runs(acts, cur_a).collect()] == [3]
    assert st.current_code_runs(acts, cur_b).collect() == []


def test_log_order_and_snapshot_order(spark):
    """A run that saw only input 0 leaves input 1 stale under snapshot order, not log order."""
    an = analyzers(spark, [reader()])
    span = [(day(1), day(4))]
    acts = log(spark, [action(0, "upload", span, ["a"], ["format0"]), action(1, "upload", span, ["b"], ["format0"]),
                       action(2, "analyze", span, None, None, ["out"], "an", 0)])
    assert spans(st.stale_timespans(acts, an)) == []
    assert spans(st.stale_timespans(acts, an, order="snapshot")) == [(day(1), day(4))]


def test_late_input_stays_stale(spark):
    an = analyzers(spark, [reader()])
    acts = log(spark, [action(0, "upload", [(day(1), day(2))], ["a"], ["format0"]),
                       action(1, "analyze", [(day(1), day(3))], None, None, ["out"], "an", 0),
                       action(2, "upload", [(day(2, 6), day(2, 8))], ["late"], ["format0"])])
    assert spans(st.stale_timespans(acts, an)) == [(day(2, 6), day(2, 8))]


def _direct_log(spark, ids):
    s = [(day(12), day(13))]
    t = [(day(29), day(30))]
    table = {0: action(0, "upload", s, ["A"], ["f"]), 1: action(1, "analyze", None, ["A"], None, ["out"], "an", 0),
             2: action(2, "upload", s, ["B"], ["f"]), 3: action(3, "analyze", None, ["B"], None, ["out"], "an", 2),
             4: action(4, "marked_invalid", s, ["A"], ["f"]), 6: action(6, "marked_valid", s, ["A"], ["f"]),
             16: action(16, "upload", t, ["C"], ["f"]), 17: action(17, "analyze", None, ["C"], None, ["out"], "an", 16),
             21: action(21, "marked_invalid", t, ["C"], ["f"]),
             22: action(22, "analyze", None, ["C"], None, ["out"], "an", 19)}
    return log(spark, [table[i] for i in ids]) if ids else spark.createDataFrame([], SCHEMAS["actions"])


def test_pending_uploads_cases(spark):
    an = analyzers(spark, [reader(formats=("f",), direct=True)])
    cases = [([], -1, []), ([0], 0, ["A"]), ([0, 2], 2, ["A", "B"]), ([0, 2, 1], 2, ["B"]), ([0, 2, 1, 3], 2, []),
             ([0, 2, 4, 1, 3], 4, ["A"]), ([0, 2, 4, 6, 1, 3], 6, ["A"]), ([16, 21, 17, 22], 21, ["C"])]
    for ids, mark, pending in cases:
        acts = _direct_log(spark, ids)
        assert sorted(r.upload_id for r in st.pending_uploads(acts, an).collect()) == pending, ids
        assert st.high_water_mark(acts, an).first().mark == mark, ids


def test_upload_state_follows_newest_mark(spark):
    acts = _direct_log(spark, [0, 2, 4, 6, 16, 21])
    got = sorted((r.upload_id, r.admit_action_id, r.last_action_id, r.valid) for r in st.upload_state(acts).collect())
    assert got == [("A", 0, 6, True), ("B", 2, 2, True), ("C", 16, 21, False)]


def test_bursts_judged_whole_or_input_by_input(spark):
    """Old and partly repeated runs over random inputs: judging whole bursts gives what judging each input does."""
    rng = random.Random(5)
    day = dt.datetime(2026, 3, 1)

    def spans(longest):
        start = day + dt.timedelta(hours=rng.randrange(400))
        return [{"start": start, "stop": start + dt.timedelta(hours=rng.randrange(longest))}]

    readers = {"a": ["f"], "b": ["f", "g"], "c": ["g"], "d": ["h"]}
    analyzers = spark.createDataFrame([(a, f, [], ["t"], False, "u", "v") for a, f in readers.items()], SCHEMAS["analyzers"])
    log = [(n, "upload", spans(5), [f"u{n}"], [rng.choice("fgh")], None, None, None, None, None) for n in range(90)]
    log += [(n, "analyze", spans(60), None, None, ["t"], rng.choice("abc"), n - 1, "u", "v") for n in range(90, 120)]
    log += [(n, "upload", spans(5), [f"u{n}"], [rng.choice("fgh")], None, None, None, None, None) for n in range(120, 126)]
    actions = spark.createDataFrame(log, SCHEMAS["actions"]).cache()
    found = {tuple(r) for r in st.stale_bursts(actions, analyzers).collect()}
    each = st.stale_bursts(actions, analyzers, inputs=st.input_actions(actions, analyzers))
    bursts = st.input_bursts(actions, analyzers)
    assert found == {tuple(r) for r in each.collect()}
    assert 0 < len(found) < bursts.count()
    assert {r.analyzer_id for r in bursts.filter("newest >= 120").select("analyzer_id", "start", "stop").join(
        each, ["analyzer_id", "start", "stop"], "left_anti").collect()} == set()
