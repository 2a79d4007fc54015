"""Store rules, replayed histories, published lineage and suspects on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from obsledger.operators import audit, breakage
from obsledger.plans import ecn_chain
from obsledger.sources.ledger import Ledger
from obsledger.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2026, 3, 2)
HOUR = dt.timedelta(hours=1)
SPAN = [{"start": T0, "stop": T0 + HOUR}]


def action(n, kind, spans=None, uploads=None, formats=None, types=None, analyzer=None, bound=None):
    return n, kind, spans, uploads, formats, types, analyzer, bound, analyzer and "git://code", analyzer and f"v{n}"


def observation(name, history=((5, True),), conditions=("works",), time=T0, until=None, path=("a", "b"), upl=(1,), obs=None, by="an"):
    return (name, by, list(conditions), time, until, until is not None, list(path), None,
            {"upl": upl and list(upl), "obs": obs and list(obs)}, [{"id": i, "valid": v} for i, v in history])


LOG = [action(1, "upload", SPAN, ["u1"], ["f"]), action(2, "upload", SPAN, ["u2"], ["old"]),
       action(5, "analyze", SPAN, types=["works"], analyzer="an", bound=2), action(6, "upload", SPAN, ["u3"], ["f"]),
       action(7, "analyze", SPAN, types=["works"], analyzer="an", bound=6), action(8, "analyze", SPAN, types=["works"], analyzer="other", bound=6),
       action(9, "marked_invalid", SPAN, ["u3"], ["f"])]


@pytest.fixture(scope="module")
def store(spark):
    def build(observations):
        return spark.createDataFrame(observations, SCHEMAS["observations"]), spark.createDataFrame(LOG, SCHEMAS["actions"])
    return build


def test_each_rule_has_a_keeping_and_a_breaking_case(spark, store):
    observations, actions = store([
        observation("good"), observation("good range", until=T0 + HOUR), observation("good parent", upl=None, obs=["good"]),
        observation("retired, old format", history=[(7, False), (5, True)], upl=[2]),
        observation("unlogged", history=[(6, False), (5, True)]), observation("other's run", history=[(8, False), (5, True)]),
        observation("late", time=T0 + 2 * HOUR), observation("sticks out", until=T0 + 2 * HOUR), observation("undeclared", conditions=["works", "x"]),
        observation("no upload", upl=[1, 5]), observation("no parent", upl=None, obs=["nobody"]), observation("unseen", upl=[6]),
        observation("old format", upl=[2]), observation("all at once", conditions=["x"], time=T0 - HOUR, upl=[6, 77])])
    analyzers = spark.createDataFrame([("an", ["f"], [], ["works"], False, "git://code", "v")], SCHEMAS["analyzers"])
    rules = {}
    for row in audit.broken_rules(observations, actions, analyzers).collect():
        rules.setdefault(row.obs_id, set()).add(row.rule)
    assert rules == {
        "unlogged": {"unlogged change"}, "other's run": {"unlogged change"}, "late": {"out of scope"}, "sticks out": {"out of scope"},
        "undeclared": {"undeclared condition"}, "no upload": {"unknown source", "unseen source"}, "no parent": {"unknown source"},
        "unseen": {"unseen source"}, "old format": {"dropped format"},
        "all at once": {"out of scope", "undeclared condition", "unknown source", "unseen source"}}


def test_replay_reports_changed_histories(store):
    observations, actions = store([
        observation("once"), observation("retired", history=[(7, False), (5, True)]), observation("later", history=[(7, True)]),
        observation("twice the same", history=[(7, True), (5, True)]), observation("began invalid", history=[(5, False)]),
        observation("wrong order", history=[(5, True), (7, False)]), observation("no run", history=[(6, False), (5, True)]), observation("never", history=[])])
    states = {(r.action_id, r.obs_id, r.since_action_id) for r in audit.committed_states(observations, actions).collect()}
    assert states == {(5, "once", 5), (7, "once", 5), (5, "retired", 5), (7, "later", 7), (5, "twice the same", 5), (7, "twice the same", 7),
                      (5, "wrong order", 5), (5, "no run", 5)}
    assert {r.obs_id for r in audit.changed_histories(observations, actions).collect()} == {
        "twice the same", "began invalid", "wrong order", "no run"}


def test_a_long_log_makes_no_more_rows_to_join(spark):
    """An observation that stayed valid over billions of log positions gives one row per run, and nothing else."""
    far = 10 ** 13
    log = [action(5, "analyze", SPAN, analyzer="an"), action(far, "analyze", SPAN, analyzer="an"), action(far + 1, "analyze", SPAN, analyzer="an")]
    seen = spark.createDataFrame([observation("kept"), observation("gone", [(far + 1, False), (5, True)]), observation("none", by="other")],
                                 SCHEMAS["observations"])
    states = audit.committed_states(seen, spark.createDataFrame(log, SCHEMAS["actions"])).collect()
    assert {(r.action_id, r.obs_id, r.since_action_id) for r in states} == {
        (5, "kept", 5), (far, "kept", 5), (far + 1, "kept", 5), (5, "gone", 5), (far, "gone", 5)} and len(states) == 5


def test_observations_in_a_cycle_share_their_files(spark, store):
    observations, actions = store([
        observation("a", upl=[1], obs=["b"]), observation("b", upl=None, obs=["c"]), observation("c", upl=[6], obs=["a"]),
        observation("below", upl=None, obs=["a", "nobody"]), observation("apart", upl=[2]), observation("alone", upl=None),
        observation("gone", history=[(7, False), (5, True)])])
    uploads = spark.createDataFrame([(f"u{n}", f"/raw/{n}", None, None, True, T0, "f", T0, T0, None) for n in (1, 2, 3)], SCHEMAS["uploads"])
    got = {r.obs_id: (r.raw_files, r.has_retracted, r.code_version) for r in audit.with_lineage(observations, actions, uploads).collect()}
    cycle = (["/raw/1", "/raw/3"], True, "v5")
    assert got == {"a": cycle, "b": cycle, "c": cycle, "below": cycle, "apart": (["/raw/2"], False, "v5"), "alone": ([], False, "v5")}


def test_a_working_path_never_adds_a_suspect(store):
    broken, works = ["ecn.connectivity.broken"], ["ecn.connectivity.works"]
    rows = [observation("1", conditions=broken, path=["s", "*", "x", "x", "t"]), observation("2", conditions=broken, path=["s", "x", "u"]),
            observation("3", conditions=works, path=["s", "t"]), observation("4", conditions=broken + works, path=["s", "y"]),
            observation("5", conditions=broken, path=["s", "z"], history=[(7, False)])]

    def suspects(observations):
        return {tuple(r) for r in breakage.suspect_elements(store(observations)[0]).collect()}

    assert suspects(rows) == {("x", 2, 1, 2), ("u", 1, 0, 1)}
    assert suspects([*rows, observation("6", conditions=works, path=["s", "u"])]) == {("x", 2, 2, 2)}


def test_expected_failures_leave_out_the_own_probes(spark):
    probes = [("a", "x", True), ("a", "x", False), ("b", "x", False), ("c", "x", True), ("a", "only a", False), ("b", "y", True), ("c", "y", False)]
    got = {r.vantage: tuple(r)[1:] for r in breakage.compare_failures(spark.createDataFrame(probes, "vantage string, dip string, ok boolean")).collect()}
    assert got == {"a": (2, 1, 1.0), "b": (2, 1, pytest.approx(1 / 3 + 1)), "c": (2, 1, pytest.approx(2 / 3))}


def test_portions_of_the_log_do_not_matter(spark, data_dir, scratch_dir):
    """Uploads are retracted and revived between portions; each run is logged with its bound, and no row is deleted."""
    root = str(data_dir / "sf0.001")
    log = read_table(spark, root, "actions").filter("action <> 'analyze'").collect()
    first = [r for r in log if r.action == "upload" and r.output_formats == [ecn_chain.FORMAT]][:4]
    newest = max(r.action_id for r in log)
    log += [(newest + n + 1, kind, *r[2:]) for n, (r, kind) in enumerate(
        [(r, "marked_invalid") for r in first] + [(r, "marked_valid") for r in first[:2]])]
    log = spark.createDataFrame(log, SCHEMAS["actions"]).checkpoint()
    results = []
    for portions in (1, 5):
        ledger = Ledger(spark, root, f"{scratch_dir}/{portions}", log_from_base=False)
        results.append(sorted(map(tuple, ecn_chain.replay(ledger, log, portions).collect())))
        entries = ledger.actions().collect()
        assert len({r.action_id for r in entries}) == len(entries) > log.count()
        assert all(r.max_action_id == r.action_id - 1 and r.timespans for r in entries if r.action == "analyze")
    assert results[0] == results[1] != []


def test_outages_end_with_a_working_observation(store):
    broken, works = ["ecn.connectivity.broken"], ["ecn.connectivity.works"]
    # Hours at which one target was seen, over several days; at 30 it was seen both ways.
    seen = [(0, broken, "s1"), (1, broken, "s1"), (20, works, "s1"), (26, broken, "s1"), (30, broken, "s2"), (30, works, "s1"),
            (31, broken, "s2"), (80, broken, None), (80, broken, "s1")]
    rows = [observation(str(n), conditions=c, time=T0 + hour * HOUR, path=[source, "t"]) for n, (hour, c, source) in enumerate(seen)]
    got = {tuple(r) for r in breakage.outages(store([*rows, observation("hidden", conditions=broken, path=["s", "*"])])[0]).collect()}
    at = {h: T0 + h * HOUR for h, *_ in seen}
    assert got == {("t", at[0], at[1], None, at[20], 2, 1), ("t", at[26], at[26], at[20], at[30], 1, 1),
                   ("t", at[31], at[80], at[30], None, 3, 2)}
