"""Interval algebra over many timelines at once.

A timeline is the set of rows of a DataFrame sharing the same key columns; each row is a
closed interval ``[start, stop]``. Points (``start == stop``) are intervals too. The bounds
may be timestamps or integers.

All operators are plain DataFrame plans: windows, aggregates and equi-joins. Two choices
keep them fit for very large, skewed timelines:

* ``coalesce_intervals`` orders each timeline inside time buckets and carries the running
  maximum stop across buckets with a small per-bucket summary (a distributed prefix scan),
  so one huge timeline is spread over many tasks instead of one window partition.
* Range joins (``overlap_pairs``) add an equality on a time bucket: each interval is
  repeated for every bucket it covers, and a pair is kept only in the bucket where its
  overlap begins, so no pair is produced twice and no nested-loop join is planned.

Expressions are written as SQL text (``selectExpr``, ``F.expr``): each becomes one call into
the JVM, which keeps the cost of building these large plans small.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY = _dt.timedelta(days=1)
HOUR = _dt.timedelta(hours=1)

# Bucket width for integer bounds when the caller gives none.
INT_BUCKET = 1 << 20


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _is_time(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (T.TimestampType, T.TimestampNTZType))


def _width(df: DataFrame, col: str, bucket) -> int:
    if bucket is None:
        bucket = DAY if _is_time(df, col) else INT_BUCKET
    if isinstance(bucket, _dt.timedelta):
        return int(bucket / _dt.timedelta(microseconds=1))
    return int(bucket)


def _ordinal_sql(is_time: bool, col: str) -> str:
    """The bound as a long: microseconds for timestamps, the value itself for integers."""
    return f"unix_micros(CAST({q(col)} AS TIMESTAMP))" if is_time else f"CAST({q(col)} AS BIGINT)"


def _ordinal(df: DataFrame, col: str) -> Column:
    return F.expr(_ordinal_sql(_is_time(df, col), col))


def _gap_sql(is_time: bool, gap) -> str:
    """SQL text adding ``gap`` to a bound, or an empty string for no gap."""
    if gap is None or gap == 0:
        return ""
    if isinstance(gap, _dt.timedelta):
        if not is_time:
            raise TypeError("a time gap needs timestamp bounds")
        return f" + make_dt_interval(0, 0, 0, {gap / _dt.timedelta(seconds=1)!r})"
    return f" + {int(gap)}"


def valid_intervals(df: DataFrame, start: str = "start", stop: str = "stop") -> DataFrame:
    """Rows with both bounds present and ``start <= stop``."""
    return df.filter(f"{q(start)} IS NOT NULL AND {q(stop)} IS NOT NULL AND {q(start)} <= {q(stop)}")


def explode_spans(df: DataFrame, spans_col: str, keep: Sequence[str], start: str = "start",
                  stop: str = "stop", with_pos: bool = False) -> DataFrame:
    """One row per element of an ``ARRAY<STRUCT<start, stop>>`` column, null lists giving none."""
    kept = [q(k) for k in keep]
    if with_pos:
        out = df.selectExpr(*kept, f"posexplode({q(spans_col)}) AS (pos, _span)")
        kept.append("pos")
    else:
        out = df.selectExpr(*kept, f"explode({q(spans_col)}) AS _span")
    return out.selectExpr(*kept, f"_span.start AS {q(start)}", f"_span.stop AS {q(stop)}")


def coalesce_intervals(df: DataFrame, keys: Sequence[str], start: str = "start", stop: str = "stop",
                       gap=None, count_col: str | None = None, bucket=None) -> DataFrame:
    """Merge intervals of each timeline that overlap, touch or lie at most ``gap`` apart.

    Grouping is transitive and independent of input order: a row opens a new group only if
    its start lies beyond ``gap`` after the greatest stop of every earlier row (ordered by
    start, then stop). Results are not padded by the gap. Rows with a null bound or with
    start after stop are ignored; a null key is a timeline of its own. Returns ``keys,
    start, stop`` and, if ``count_col`` is given, the number of input rows in each group.

    Two levels keep one huge timeline spread over many tasks. The raw rows are shuffled once,
    by timeline and time bucket, and merged inside each bucket. The much smaller per-bucket
    islands are then linked across buckets by two prefix scans over one summary row per
    bucket: the greatest stop of all earlier buckets, and the number of groups they opened.
    """
    keys = list(keys)
    src = valid_intervals(df.select(*keys, start, stop), start, stop)
    is_time = _is_time(src, start)
    width = _width(src, start, bucket)
    s, e = q(start), q(stop)
    plus_gap = _gap_sql(is_time, gap)
    key_struct = "struct(" + ", ".join(q(k) for k in keys) + ") AS _key" if keys else "struct(1 AS k) AS _key"
    src = src.selectExpr(key_struct, s, e, f"floor({_ordinal_sql(is_time, start)} / {width}) AS _b")

    in_bucket = f"PARTITION BY _key, _b ORDER BY {s}, {e}"
    before = f"OVER ({in_bucket} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    upto = f"OVER ({in_bucket} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    opens = f"CASE WHEN _prev IS NULL OR {s} > _prev{plus_gap} THEN 1 ELSE 0 END AS _new"

    local = src.selectExpr("*", f"max({e}) {before} AS _prev") \
        .selectExpr("*", opens).selectExpr("*", f"sum(_new) {upto} AS _lg")
    islands = local.groupBy("_key", "_b", "_lg").agg(
        F.expr(f"min({s})").alias(start), F.expr(f"max({e})").alias(stop), F.expr("count(1)").alias("_n"))

    earlier = "OVER (PARTITION BY _key ORDER BY _b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    carry = islands.groupBy("_key", "_b").agg(F.expr(f"max({e})").alias("_bmax")) \
        .selectExpr("_key", "_b", f"max(_bmax) {earlier} AS _carry")
    linked = islands.join(carry, ["_key", "_b"]) \
        .selectExpr("*", f"greatest(max({e}) {before}, _carry) AS _prev2") \
        .selectExpr("*", opens.replace("_prev", "_prev2")).selectExpr("*", f"sum(_new) {upto} AS _loc")
    offsets = linked.groupBy("_key", "_b").agg(F.expr("sum(_new)").alias("_bo")) \
        .selectExpr("_key", "_b", f"coalesce(sum(_bo) {earlier}, 0) AS _off")
    grouped = linked.join(offsets, ["_key", "_b"]).selectExpr("*", "_off + _loc AS _g")
    aggs = [F.expr(f"min({s})").alias(start), F.expr(f"max({e})").alias(stop)]
    if count_col:
        aggs.append(F.expr("CAST(sum(_n) AS BIGINT)").alias(count_col))
    return grouped.groupBy("_key", "_g").agg(*aggs).selectExpr(
        *[f"_key.{q(k)} AS {q(k)}" for k in keys], *[q(a) for a in [start, stop, count_col] if a])


def union_intervals(left: DataFrame, right: DataFrame, keys: Sequence[str], start: str = "start",
                    stop: str = "stop") -> DataFrame:
    """Union of two sets of timelines, merged."""
    cols = [*keys, start, stop]
    return coalesce_intervals(left.select(*cols).unionByName(right.select(*cols)), keys, start, stop)


def _bucketed(df: DataFrame, start: str, stop: str, width: int, out: str = "_b") -> DataFrame:
    is_time = _is_time(df, start)
    lo = f"floor({_ordinal_sql(is_time, start)} / {width})"
    hi = f"floor({_ordinal_sql(is_time, stop)} / {width})"
    return df.selectExpr("*", f"explode(sequence({lo}, {hi})) AS {out}")


def _condition(condition) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


def overlap_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str],
                  left_bounds: tuple[str, str], right_bounds: tuple[str, str],
                  condition: Column | str | None = None, bucket=None) -> DataFrame:
    """All pairs of a left and a right interval with equal keys that overlap or touch.

    ``[a, b]`` and ``[c, d]`` touch when ``a <= d`` and ``c <= b``. Column names of the two
    sides must be distinct apart from ``keys``. Rows with invalid bounds are ignored. The
    join is an equi-join on ``keys`` and a time bucket; each pair appears once.
    ``condition`` (a Column or SQL text) further restricts the pairs.
    """
    ls, le = left_bounds
    rs, re_ = right_bounds
    left = valid_intervals(left, ls, le)
    right = valid_intervals(right, rs, re_)
    is_time = _is_time(left, ls)
    width = _width(left, ls, bucket)
    lb = _bucketed(left, ls, le, width)
    rb = _bucketed(right, rs, re_, width)
    cond = f"{q(rs)} <= {q(le)} AND {q(ls)} <= {q(re_)}"
    pairs = lb.join(rb, [*keys, "_b"]).filter(cond)
    if condition is not None:
        pairs = pairs.filter(_condition(condition))
    first = f"floor(greatest({_ordinal_sql(is_time, ls)}, {_ordinal_sql(is_time, rs)}) / {width})"
    return pairs.filter(f"_b = {first}").drop("_b")


def subtract_intervals(left: DataFrame, cutters: DataFrame, keys: Sequence[str],
                       left_id: Sequence[str] = (), start: str = "start", stop: str = "stop",
                       condition: Column | str | None = None, bucket=None) -> DataFrame:
    """Cut the ``cutters`` out of each left interval.

    Cutting ``[c, d]`` from ``[s, e]`` leaves ``[s, c]`` and ``[d, e]`` where non-empty
    (strictly longer than a point), so cut points stay in the result and pieces may touch.
    A left interval with no overlapping or touching cutter passes through unchanged, even a
    point. ``cutters`` has columns ``keys, start, stop`` and any columns named in
    ``condition`` (a Column or SQL text), which further restricts which cutters apply to a
    left row; left columns in ``condition`` keep their names and cutter bounds are ``_cs``
    and ``_ce``. Returns ``keys, *left_id, start, stop`` for every remaining piece.

    One bucketed left outer join pairs every interval with its cutters, and the pieces come
    from windows over each interval, so each input is read once.
    """
    keys, left_id = list(keys), list(left_id)
    ident = [*keys, *left_id, start, stop]
    s, e = q(start), q(stop)
    lft = valid_intervals(left.select(*ident), start, stop).dropDuplicates(ident)
    cut_cols = [c for c in cutters.columns if c not in keys and c not in (start, stop)]
    cut = cutters.selectExpr(*[f"{q(k)} AS {q('_k_' + k)}" for k in keys], f"{s} AS _cs", f"{e} AS _ce",
                             *[q(c) for c in cut_cols])
    cut = valid_intervals(cut, "_cs", "_ce")
    is_time = _is_time(lft, start)
    width = _width(lft, start, bucket)
    lb = _bucketed(lft, start, stop, width)
    rb = _bucketed(cut, "_cs", "_ce", width, out="_rb")
    on = [f"{q(k)} = {q('_k_' + k)}" for k in keys] + ["_b = _rb", f"_cs <= {e}", f"{s} <= _ce"]
    cond = F.expr(" AND ".join(on))
    if condition is not None:
        cond = cond & _condition(condition)
    j = lb.join(rb, cond, "left")
    ordinal_s = _ordinal_sql(is_time, start)
    ordinal_cs = _ordinal_sql(is_time, "_cs")
    ident_sql = ", ".join(q(c) for c in ident)
    whole = f"OVER (PARTITION BY {ident_sql})"
    ordered = f"PARTITION BY {ident_sql} ORDER BY _cs, _ce"
    j = j.selectExpr("*", f"max(CAST(_cs IS NOT NULL AS INT)) {whole} AS _nm").filter(
        f"(_cs IS NOT NULL AND _b = floor(greatest({ordinal_s}, {ordinal_cs}) / {width})) "
        f"OR (_nm = 0 AND _b = floor({ordinal_s} / {width}))")
    scanned = j.selectExpr(
        *[q(c) for c in ident], "_cs", "_nm",
        f"greatest({s}, max(_ce) OVER ({ordered} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS _p",
        f"max(_ce) {whole} AS _last",
        f"row_number() OVER ({ordered}) AS _rn",
    )
    pieces = (
        f"explode(array("
        f"CASE WHEN _nm = 0 THEN named_struct('s', {s}, 'e', {e}) END, "
        f"CASE WHEN _cs IS NOT NULL AND _p < _cs THEN named_struct('s', _p, 'e', _cs) END, "
        f"CASE WHEN _cs IS NOT NULL AND _rn = 1 AND _last < {e} THEN named_struct('s', _last, 'e', {e}) END"
        f")) AS _piece"
    )
    out_keys = [q(c) for c in [*keys, *left_id]]
    return scanned.selectExpr(*out_keys, pieces).filter("_piece IS NOT NULL") \
        .selectExpr(*out_keys, f"_piece.s AS {s}", f"_piece.e AS {e}")


def newest_cover(spans: DataFrame, keys: Sequence[str], value: str, start: str = "start", stop: str = "stop",
                 bucket=None) -> DataFrame:
    """The same time covered with the same greatest ``value`` everywhere, in few rows.

    Spans are cut at the borders of time buckets, and of equal pieces only the one with the greatest value is
    kept. Spans that cover a whole bucket become one row there, however many they are. Only the
    buckets where a span begins or ends have pieces of their own for it.
    """
    src = valid_intervals(spans.select(*keys, start, stop, value), start, stop)
    is_time = _is_time(src, start)
    width = _width(src, start, bucket)
    s, e = q(start), q(stop)

    def border(n: str) -> str:
        return f"timestamp_micros({n} * {width})" if is_time else f"{n} * {width}"

    pieces = _bucketed(src, start, stop, width).selectExpr(
        *[q(k) for k in keys], f"greatest({s}, {border('_b')}) AS {s}", f"least({e}, {border('(_b + 1)')}) AS {e}", q(value))
    return pieces.groupBy(*keys, start, stop).agg(F.max(value).alias(value))


def nearest_times(rows: DataFrame, keys: Sequence[str], time: str, marks: dict[str, str], bucket: _dt.timedelta = DAY) -> DataFrame:
    """Add the nearest times at which rows with equal ``keys`` carry a mark.

    ``marks`` names conditions (SQL text). For each name, ``<name>_before`` is the latest time of a row that fulfils
    it at or before the row's own time, and ``<name>_after`` the earliest at or after it. Null keys are equal.

    Rows are ordered inside time buckets only. What earlier and later buckets hold is carried over by one
    summary row per bucket, so no task orders the whole history of one key.
    """
    width = _width(rows, time, bucket)
    t, by = q(time), ", ".join(map(q, keys))
    out = rows.selectExpr("*", f"floor({_ordinal_sql(True, time)} / {width}) AS _b",
                          *[f"CASE WHEN {condition} THEN {t} END AS {q('_at_' + name)}" for name, condition in marks.items()])
    carried = out.groupBy(*keys, "_b").agg(*[F.expr(f"{f}({q('_at_' + name)})").alias(f"_{f}_{name}") for name in marks for f in ("max", "min")])
    earlier = f"OVER (PARTITION BY {by} ORDER BY _b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    later = f"OVER (PARTITION BY {by} ORDER BY _b ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    carried = carried.selectExpr(*[f"{q(k)} AS {q('_k_' + k)}" for k in keys], "_b AS _kb", *[
        x for name in marks for x in (f"max({q('_max_' + name)}) {earlier} AS {q('_last_' + name)}",
                                      f"min({q('_min_' + name)}) {later} AS {q('_next_' + name)}")])
    same = F.expr(" AND ".join(["_b <=> _kb", *[f"{q(k)} <=> {q('_k_' + k)}" for k in keys]]))
    upto = f"OVER (PARTITION BY {by}, _b ORDER BY {t} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    onward = f"OVER (PARTITION BY {by}, _b ORDER BY {t} RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return out.join(carried, same).selectExpr(*map(q, rows.columns), *[
        x for name in marks for x in (f"coalesce(max({q('_at_' + name)}) {upto}, {q('_last_' + name)}) AS {q(name + '_before')}",
                                      f"coalesce(min({q('_at_' + name)}) {onward}, {q('_next_' + name)}) AS {q(name + '_after')}")])


def touching_islands(islands: DataFrame, probes: DataFrame, keys: Sequence[str], start: str = "start",
                     stop: str = "stop", bucket=None) -> DataFrame:
    """Distinct islands that overlap or touch at least one probe interval, returned whole."""
    keys = list(keys)
    isl = islands.select(*keys, start, stop)
    prb = probes.selectExpr(*[q(k) for k in keys], f"{q(start)} AS _ps", f"{q(stop)} AS _pe")
    return overlap_pairs(isl, prb, keys, (start, stop), ("_ps", "_pe"), bucket=bucket) \
        .select(*keys, start, stop).distinct()


def hour_floor(c: Column) -> Column:
    return F.date_trunc("hour", c)


def hour_ceil(c: Column) -> Column:
    """The next full hour, or ``c`` itself if it lies exactly on the hour (microseconds count)."""
    floor = F.date_trunc("hour", c)
    return F.when(c == floor, c).otherwise(floor + F.expr("INTERVAL 1 HOUR"))


def align_hourly(df: DataFrame, start: str = "start", stop: str = "stop",
                 out: tuple[str, str] = ("start", "stop")) -> DataFrame:
    """Widen spans to whole hours: start down to the hour, stop up unless already on it."""
    return df.withColumns({out[0]: hour_floor(F.col(start)), out[1]: hour_ceil(F.col(stop))})


def within_bounds(df: DataFrame, lo_col: str, hi_col: str, spans: DataFrame, start: str = "start",
                  stop: str = "stop") -> DataFrame:
    """Rows with ``lo_col >= min(start)`` and ``hi_col <= max(stop)`` over ``spans``.

    A cheap pre-filter before a range join with a small table of spans: the two bounds are
    computed first and applied as literals, so the filter reaches the Parquet scan and skips
    row groups whose time statistics lie outside every span.
    """
    lo, hi = spans.agg(F.min(start), F.max(stop)).first()
    if lo is None or hi is None:
        return df.filter(F.lit(False))
    return df.filter((F.col(lo_col) >= F.lit(lo)) & (F.col(hi_col) <= F.lit(hi)))
