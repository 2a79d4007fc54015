"""Validation of staged documents: each rule, rule order, scope checks and the error cap.

The staged documents below are made up for the test; some are deliberately broken.
"""

from __future__ import annotations

import datetime as dt
import json

from obsledger.operators import validation as val
from obsledger.sources.tables import SCHEMAS

GOOD = {"_id": "o1", "conditions": ["tcp-rtt"], "time": "2016-06-12T05:00:00",
        "path": ["192.0.2.1", "198.51.100.7"], "value": 12.5, "sources": {"upl": [0]}}


def doc(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def setup(spark, raws, spans=((dt.datetime(2016, 6, 12, 4), dt.datetime(2016, 6, 12, 8)),)):
    runs = spark.createDataFrame(
        [(1, "an", 5, [{"start": s, "stop": e} for s, e in spans], None, "u", "v", dt.datetime(2016, 6, 13))],
        SCHEMAS["run_scopes"])
    an = spark.createDataFrame([("an", ["f"], [], ["tcp-rtt"], False, "u", "v")], SCHEMAS["analyzers"])
    staged = spark.createDataFrame([(1, r) for r in raws], SCHEMAS["staged_rows"])
    acts = spark.createDataFrame([], SCHEMAS["actions"])
    return staged, runs, an, acts


def reasons(spark, raws, **kw):
    staged, runs, an, acts = setup(spark, raws, **kw)
    checked = val.validate_docs(staged, runs, an, acts)
    return {r.raw: r.reason for r in checked.collect()}


def test_each_rule(spark):
    cases = {
        doc(value=...): val.WRONG_FIELDS,
        doc(extra=1): val.WRONG_FIELDS,
        "not json at all": val.WRONG_FIELDS,
        doc(conditions=["other"]): val.UNDECLARED,
        doc(conditions=["other"], time="2016-06-13T00:00:00"): val.UNDECLARED,
        doc(conditions=[]): None,
        doc(time="2016-06-12T08:00:00.5"): None,
        doc(time="2016-06-12T08:00:01"): val.TIMESPAN,
        doc(time={"from": "2016-06-12T07:00:00", "to": "2016-06-12T06:00:00"}): val.TIMESPAN,
        doc(time=None): val.TIMESPAN,
        doc(path="192.0.2.1"): val.PATH_NOT_LIST,
        doc(sources=[0]): val.SOURCES_NOT_DICT,
        doc(): None,
    }
    assert reasons(spark, list(cases)) == cases


def test_range_must_lie_in_one_span(spark):
    split = ((dt.datetime(2016, 6, 12, 4), dt.datetime(2016, 6, 12, 6)),
             (dt.datetime(2016, 6, 12, 6), dt.datetime(2016, 6, 12, 8)))
    raw = doc(time={"from": "2016-06-12T05:00:00", "to": "2016-06-12T07:00:00"})
    assert reasons(spark, [raw], spans=split) == {raw: val.TIMESPAN}


def test_staged_rows_are_judged_where_they_are(spark):
    """Rows can be far more than all else, so validation must not shuffle them."""
    staged, runs, an, acts = setup(spark, [])
    rows = spark.range(100).selectExpr("1L AS run_id", "CAST(id AS STRING) AS raw")
    plan = val.validate_docs(rows, runs, an, acts)._jdf.queryExecution().executedPlan().toString()
    above_rows = plan[:plan.index("Range (0, 100")].splitlines()
    assert not [line for line in above_rows if "Exchange" in line and "raw" in line]


def test_overlapping_spans_of_one_day(spark):
    """A range must lie in one span as a whole, also if that began on an earlier day or inside another span."""
    day = dt.datetime(2016, 6, 12)
    spans = ((day - dt.timedelta(days=2), day.replace(hour=5)), (day.replace(hour=4), day.replace(hour=9)),
             (day.replace(hour=6), day.replace(hour=7)), (day.replace(hour=8), day + dt.timedelta(days=1)))
    cases = {(3, 5): None, (3, 6): val.TIMESPAN, (4, 9): None, (6, 7): None, (7, 10): val.TIMESPAN, (9, 23): None}
    raws = {doc(time={"from": f"2016-06-12T{a:02}:00:00", "to": f"2016-06-12T{b:02}:00:00"}): reason
            for (a, b), reason in cases.items()}
    assert reasons(spark, list(raws), spans=spans) == raws


def test_report_counts_copies_and_rejects_on_any_error(spark):
    staged, runs, an, acts = setup(spark, [doc(), doc(), doc(path="x")])
    rep = val.validation_report(val.validate_docs(staged, runs, an, acts), runs).first()
    assert (rep.n_valid, rep.n_errors, rep.scope_ok, rep.accepted) == (2, 1, True, False)


def test_first_errors_stop_after_the_cap(spark):
    raws = [doc(_id=f"e{i:03d}", path="x") for i in range(150)]
    staged, runs, an, acts = setup(spark, raws)
    top = val.first_errors(val.validate_docs(staged, runs, an, acts)).collect()
    assert len(top) == val.ERROR_CAP + 1
    assert [r.doc_id for r in sorted(top, key=lambda r: r["rank"])][:2] == ["e000", "e001"]


def test_scope_checks(spark):
    s = [{"start": dt.datetime(2016, 1, 2), "stop": dt.datetime(2016, 1, 1)}]
    ok = [{"start": dt.datetime(2016, 1, 1), "stop": dt.datetime(2016, 1, 2)}]
    rows = [(1, "a", -1, ok, None), (2, "a", 3, None, []), (3, "a", 3, ok, ["u"]), (4, "a", 3, s, None),
            (5, "a", 3, ok, None), (6, "a", 3, None, ["u"])]
    runs = spark.createDataFrame([(*r, "u", "v", dt.datetime(2016, 1, 3)) for r in rows], SCHEMAS["run_scopes"])
    got = {r.run_id: r.reason for r in val.scope_checks(runs).collect()}
    assert got == {1: "no snapshot bound", 2: "no scope", 3: "both scopes", 4: "bad span", 5: None, 6: None}


def test_staging_keeps_readable_documents_only(spark):
    raws = [doc(), doc(), doc(_id="r", time={"from": "2016-06-12T05:00:00.25", "to": "2016-06-12T06:00:00"}),
            doc(_id="bad-path", path="x"), doc(_id="num-conds", conditions=[1]), doc(_id="no-time", time="soon"),
            doc(_id="null-value", value=None), "not json"]
    staged, runs, an, acts = setup(spark, raws)
    rows = val.typed_staged_rows(staged, runs).collect()
    got = sorted((r.doc_id, r.is_range, r.value) for r in rows)
    assert got == [("null-value", False, None), ("o1", False, "12.5"), ("o1", False, "12.5"), ("r", True, "12.5")]
    ranged = [r for r in rows if r.doc_id == "r"][0]
    assert ranged.time_from == dt.datetime(2016, 6, 12, 5, 0, 0, 250000) and ranged.upl == [0]
