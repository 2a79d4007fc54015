"""Reports over current observations: medians, quantile sketches, distinct counts, value rules.

The observations are made up for the test, including values of the wrong type.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import SparkSession

from obsledger.operators import analytics
from obsledger.sources.tables import SCHEMAS

H = dt.datetime(2026, 3, 5, 10)


def obs(i, cond, value, target="198.51.100.7", t=H, to=None, valid=True, path=None):
    return (f"o{i}", "an", [cond] if isinstance(cond, str) else list(cond), t, to, to is not None,
            path or ["192.0.2.1", target], value, {"upl": [1], "obs": None}, [{"id": 5, "valid": valid}])


def frame(spark: SparkSession, rows):
    return spark.createDataFrame(rows, SCHEMAS["observations"])


def test_hourly_median_takes_numbers_in_the_hour_only(spark):
    rows = [obs(1, "tcp-rtt", "10"), obs(2, "tcp-rtt", "20.0"), obs(3, "tcp-rtt", "30"), obs(4, "tcp-rtt", "40"),
            obs(5, "tcp-rtt", "true"), obs(6, "tcp-rtt", '"12"'), obs(7, "tcp-rtt", "-1"),
            obs(8, "tcp-rtt", "100", valid=False), obs(9, "tcp-rtt", "50", to=H + dt.timedelta(minutes=30)),
            obs(10, "tcp-rtt", "60", to=H + dt.timedelta(hours=1, minutes=1)), obs(11, "udp-rtt", "70")]
    got = [(r.target, r.hour, r.n, r.median_rtt) for r in analytics.hourly_rtt_median(frame(spark, rows)).collect()]
    assert got == [("198.51.100.7", H, 5, 30.0)]


def test_value_rules(spark):
    rows = [obs(1, "tcp-ttl", "64"), obs(2, "tcp-ttl", "64.0"), obs(3, "tcp-ttl", "256"), obs(4, "udp-ttl", "true"),
            obs(5, "tcp-rtt", "1.5"), obs(6, "tcp-rtt", "2"), obs(7, "tcp-rtt", "-0.5"), obs(8, "tcp-rtt", "1e3"),
            obs(9, "tcp-rtt-median", "-3.0"), obs(10, "dummy", '"x"'), obs(11, "dummy", "3"),
            obs(12, ("tcp-ttl", "tcp-rtt"), "7"), obs(13, "other", "anything"), obs(14, "tcp-rtt", None)]
    got = sorted((r.obs_id, r.condition) for r in analytics.audit_value_ranges(spark, frame(spark, rows)).collect())
    assert got == [("o11", "dummy"), ("o12", "tcp-rtt"), ("o14", "tcp-rtt"), ("o2", "tcp-ttl"), ("o3", "tcp-ttl"),
                   ("o4", "udp-ttl"), ("o6", "tcp-rtt"), ("o7", "tcp-rtt")]


def test_rtt_quantiles_stay_within_one_percent_of_rank(spark):
    rnd = random.Random(3)
    values = [round(rnd.expovariate(0.05), 3) for _ in range(5000)]
    rows = [obs(i, "udp-rtt", f"{v:.3f}") for i, v in enumerate(values)] + [obs(-1, "udp-rtt", "false")]
    r = analytics.approx_rtt_quantiles(frame(spark, rows)).collect()[0]
    assert (r.condition, r.n) == ("udp-rtt", 5000)
    ordered = sorted(values)
    for q, est in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.99, r.q99)]:
        rank = sum(v <= est for v in ordered)
        assert abs(rank - q * len(ordered)) <= 0.01 * len(ordered)


def test_distinct_counts_exact_when_small(spark):
    rows = [obs(i, "c", "1", target=f"10.0.{i % 300 // 256}.{i % 300 % 256}") for i in range(900)]
    r = analytics.approx_distinct_elements(frame(spark, rows)).collect()[0]
    assert (r.n_elements, r.n_targets) == (301, 300)


def test_ecn_summary_counts_each_condition(spark):
    w, b, o = "ecn.connectivity.works", "ecn.connectivity.broken", "ecn.connectivity.offline"
    rows = [obs(1, w, None), obs(2, w, None, path=["192.0.2.9", "198.51.100.7"]), obs(3, (w, b), None),
            obs(4, o, None), obs(5, b, None, valid=False), obs(6, o, None, target="203.0.113.1")]
    got = {r.target: (r.n_works, r.n_broken, r.n_offline, r.n_sources, r.works_share)
           for r in analytics.ecn_target_summary(frame(spark, rows)).collect()}
    assert got == {"198.51.100.7": (3, 1, 1, 2, 0.75), "203.0.113.1": (0, 0, 1, 1, None)}
