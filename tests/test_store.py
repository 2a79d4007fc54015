"""Store views: lineage through derived observations, dependency closure, identity and history."""

from __future__ import annotations

import datetime as dt
from obsledger.operators import analytics, store
from obsledger.sources.tables import SCHEMAS

T0 = dt.datetime(2016, 6, 12)


def obs(obs_id, upl=None, parents=None, value="1", conditions=("c",), history=((5, True),)):
    return (obs_id, "an", list(conditions), T0, None, False, ["192.0.2.1"], value,
            {"upl": upl, "obs": parents}, [{"id": i, "valid": v} for i, v in history])


def test_lineage_follows_chains_and_ignores_missing_parents(spark):
    rows = [obs("a", [1, 2]), obs("b", [3], ["a"]), obs("c", None, ["b"]), obs("d", [4], ["nowhere"]),
            obs("e", None, ["c", "a"])]
    df = spark.createDataFrame(rows, SCHEMAS["observations"])
    got = {r.obs_id: (list(r.upload_action_ids), r.depth) for r in store.lineage_uploads(spark, df).collect()}
    assert got == {"a": ([1, 2], 0), "b": ([1, 2, 3], 1), "c": ([1, 2, 3], 2), "d": ([4], 1), "e": ([1, 2, 3], 3)}


def test_dependency_closure_takes_shortest_chain(spark):
    an = [("raw", ["f"], [], ["t1"], False, "u", "v"), ("mid", [], ["t1"], ["t2"], False, "u", "v"),
          ("top", [], ["t2", "t1"], ["t3"], False, "u", "v"), ("loop", [], ["t3"], ["t1"], False, "u", "v")]
    df = spark.createDataFrame(an, SCHEMAS["analyzers"])
    got = {(r.format, r.analyzer_id): r.depth for r in analytics.downstream_analyzers(df).collect()}
    assert got == {("f", "raw"): 1, ("f", "mid"): 2, ("f", "top"): 2, ("f", "loop"): 3}


def test_history_views_follow_the_newest_entry(spark):
    rows = [obs("a", history=((9, False), (7, True), (5, True))), obs("b", history=((8, True), (6, False))),
            obs("c", history=())]
    df = spark.createDataFrame(rows, SCHEMAS["observations"])
    assert sorted(r.obs_id for r in store.current_observations(df).collect()) == ["b"]
    as_of = {r.obs_id: r.since_action_id for r in store.observations_as_of(df, store.F.lit(7)).collect()}
    assert as_of == {"a": 7}
    steps = sorted((r.obs_id, r.step, r.action_id) for r in store.observation_versions(df).collect())
    assert steps == [("a", 1, 5), ("a", 2, 7), ("a", 3, 9), ("b", 1, 6), ("b", 2, 8)]


def test_duplicates_match_a_brute_force_grouping(spark):
    import json

    def canon(text):
        parsed = None if text is None else json.loads(text, parse_int=float)
        return None if parsed is None else json.dumps(parsed, sort_keys=True)

    values = ['{"a": 1, "b": [1, 2.0]}', '{"b":[1.0,2],"a":1.0}', '{"a": 2}', None, '"x"', "null", '{"a": 1e0, "b": [1, 2]}']
    rows = [obs(f"o{i}", [i % 2], value=v, history=((5, i % 3 != 0),)) for i, v in enumerate(values * 2)]
    df = spark.createDataFrame(rows, SCHEMAS["observations"])
    groups = {}
    for r in rows:
        key = (r[1], tuple(r[2]), canon(r[7]), tuple(r[8]["upl"]))
        groups.setdefault(key, []).append((r[0], r[9][0]["valid"]))
    expect = sorted((sorted(o for o, _ in g), sum(v for _, v in g)) for g in groups.values() if len(g) > 1)
    got = sorted((list(r.obs_ids), r.n_current) for r in store.duplicate_observations(df).collect())
    assert got == expect


def test_lineage_follows_long_chains_and_ends_in_cycles(spark):
    rows = [obs("n00", [0])] + [obs(f"n{i:02}", [i], [f"n{i - 1:02}"]) for i in range(1, 12)]
    rows += [obs("x", [50], ["y"]), obs("y", [51], ["x", "n01"]), obs("z", None, ["x"])]
    df = spark.createDataFrame(rows, SCHEMAS["observations"])
    got = {r.obs_id: (list(r.upload_action_ids), r.depth) for r in store.lineage_uploads(spark, df).collect()}
    assert all(got[f"n{i:02}"] == ([*range(i + 1)], i) for i in range(12))
    assert got["x"][0] == got["y"][0] == got["z"][0] == [0, 1, 50, 51]
