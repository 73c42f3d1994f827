"""Time-based operators: zero-filled volumes, gaps between repeats, debouncing, type-2
histories and interval (as-of) joins.

Windows over events are partitioned by their full key, never by nothing. Where a key can
be hot (a product's price observations, a user's consent state), work is bucketed by UTC
day so one key is spread over many tasks, and small per-day summaries stitch the buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.timecols import utc_date, utc_hour_start, utc_unix_day

GAP_KEYS = ("user_id", "product_id", "event_type")


def event_volume(events: DataFrame, grain: str = "day", ts: str = "event_time") -> DataFrame:
    """Row counts per UTC day or hour, zero-filled from the first to the last bucket."""
    if grain == "day":
        key, name, step = utc_date(ts), "day", F.expr("INTERVAL 1 DAY")
    elif grain == "hour":
        key, name, step = utc_hour_start(ts), "hour_start", F.expr("INTERVAL 1 HOUR")
    else:
        raise ValueError(f"grain must be 'day' or 'hour', not {grain!r}")
    counts = (events.where(F.col(ts).isNotNull()).groupBy(key.alias(name))
              .agg(F.count(F.lit(1)).alias("n_events")))
    spine = (counts.agg(F.min(name).alias("lo"), F.max(name).alias("hi"))
             .select(F.explode(F.sequence("lo", "hi", step)).alias(name)))
    return (spine.join(counts, name, "left")
            .select(name, F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events")))


def time_since_previous(df: DataFrame, keys=GAP_KEYS, ts: str = "event_time",
                        name: str = "gap_seconds", ties: tuple[str, ...] = ()) -> DataFrame:
    """Seconds since the previous row of the same key, rows in time order.

    NULL for the first row of a key and whenever the key or the time is NULL; tied times
    give one row the gap to the previous time and the others 0; that row is the first by the
    columns ``ties``, or any if there are none. The window runs inside
    (key, UTC day) buckets, so one hot key is spread over many tasks; the first row of a
    bucket takes the latest time of the key's previous day, from per-day summaries.
    """
    day = "_gap_day"
    d = df.withColumn(day, utc_unix_day(ts))
    in_day = Window.partitionBy(*keys, day).orderBy(F.col(ts).asc_nulls_first(), *ties)
    d = (d.withColumn("_gap_prev", F.lag(F.unix_micros(F.col(ts))).over(in_day))
         .withColumn("_gap_first", F.row_number().over(in_day) == 1))
    days = (d.where(F.col(ts).isNotNull()).groupBy(*keys, day)
            .agg(F.max(F.unix_micros(F.col(ts))).alias("_gap_day_last")))
    across = Window.partitionBy(*keys).orderBy(day)
    days = days.select(*keys, day, F.lag("_gap_day_last").over(across).alias("_gap_prev_day"))
    d = d.join(days, [*keys, day], "left")
    prev = F.when(F.col("_gap_first"), F.col("_gap_prev_day")).otherwise(F.col("_gap_prev"))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    gap = (F.unix_micros(F.col(ts)) - prev) / F.lit(1_000_000.0)
    return d.withColumn(name, F.when(~null_key, gap)).drop(day, "_gap_prev", "_gap_first", "_gap_prev_day")


def debounce(df: DataFrame, keys=GAP_KEYS, ts: str = "event_time", seconds: float = 2.0) -> DataFrame:
    """Keep the first row of each burst: rows whose gap is NULL or at least ``seconds``."""
    gapped = time_since_previous(df, keys, ts, "_gap")
    return gapped.where(F.col("_gap").isNull() | (F.col("_gap") >= F.lit(seconds))).drop("_gap")


def scd2_runs(obs: DataFrame, keys: list[str], ts: str, value: str) -> DataFrame:
    """Collapse observations (one per key and instant) into runs of equal value.

    Returns keys, value, valid_from (first instant of the run) and valid_to (next run's
    start, NULL for the current run). Observations are compared inside (key, UTC day)
    buckets; per-day first/last summaries carry values across bucket edges.
    """
    day = "_scd_day"
    o = obs.withColumn(day, utc_unix_day(ts))
    in_day = Window.partitionBy(*keys, day).orderBy(ts)
    o = o.withColumn("_prev_in_day", F.lag(value).over(in_day)) \
         .withColumn("_first_in_day", F.row_number().over(in_day) == 1)
    days = o.groupBy(*keys, day).agg(F.max_by(F.col(value), F.col(ts)).alias("_last_value"))
    across = Window.partitionBy(*keys).orderBy(day)
    days = days.withColumn("_prev_day_value", F.lag("_last_value").over(across)).drop("_last_value")
    o = o.join(days, [*keys, day], "inner")
    prev = F.when(F.col("_first_in_day"), F.col("_prev_day_value")).otherwise(F.col("_prev_in_day"))
    starts = o.where(prev.isNull() | (prev != F.col(value))).select(*keys, day, value, F.col(ts).alias("valid_from"))
    next_in_day = Window.partitionBy(*keys, day).orderBy("valid_from")
    starts = starts.withColumn("_next_in_day", F.lead("valid_from").over(next_in_day))
    start_days = starts.groupBy(*keys, day).agg(F.min("valid_from").alias("_day_first"))
    start_days = start_days.withColumn("_next_day_first", F.lead("_day_first").over(across)).drop("_day_first")
    starts = starts.join(start_days, [*keys, day], "inner")
    return starts.select(*keys, value, "valid_from",
                         F.coalesce("_next_in_day", "_next_day_first").alias("valid_to"))


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str,
                  valid_from: str = "valid_from", valid_to: str = "valid_to", how: str = "left",
                  prefix: str = "r_") -> DataFrame:
    """Join each left row to the right row whose [valid_from, valid_to) holds ``left_ts``.

    A NULL ``valid_to`` means open-ended. Right intervals are expanded into the UTC days
    they cover, clipped to the days on which their key has left rows (one small aggregate
    per key), and joined on keys plus day: the join keeps an equi-key, a hot key is split
    by day, and a long-open interval costs only the days its key is active. Right columns
    other than the keys are prefixed with ``prefix``.
    """
    rkeys = [f"_iv_k{i}" for i in range(len(keys))]
    rcols = [c for c in right.columns if c not in keys]
    r = right.select(*[F.col(k).alias(rk) for k, rk in zip(keys, rkeys)],
                     *[F.col(c).alias(prefix + c) for c in rcols])
    rf, rt = F.col(prefix + valid_from), F.col(prefix + valid_to)
    left_day = utc_unix_day(left_ts)
    if keys:
        spans = (left.where(F.col(left_ts).isNotNull()).groupBy(*[F.col(k).alias(rk) for k, rk in zip(keys, rkeys)])
                 .agg(F.min(left_day).alias("_iv_lo"), F.max(left_day).alias("_iv_hi")))
        r = r.join(spans, rkeys, "inner")
        lo, hi = F.col("_iv_lo"), F.col("_iv_hi")
    else:
        bounds = left.agg(F.struct(F.min(left_day).alias("lo"), F.max(left_day).alias("hi"))).scalar()
        lo, hi = bounds["lo"], bounds["hi"]
    first = F.greatest(utc_unix_day(rf), lo)
    last = F.least(F.coalesce(utc_unix_day(rt), hi), hi)
    r = (r.where(first <= last).withColumn("_iv_day", F.explode(F.sequence(first, last)))
         .drop("_iv_lo", "_iv_hi"))
    l = left.withColumn("_iv_day_l", left_day)
    cond = [l["_iv_day_l"] == r["_iv_day"]]
    cond += [l[k] == r[rk] for k, rk in zip(keys, rkeys)]
    cond += [r[prefix + valid_from] <= l[left_ts], r[prefix + valid_to].isNull() | (l[left_ts] < r[prefix + valid_to])]
    return l.join(r, cond, how).drop("_iv_day", "_iv_day_l", *rkeys)


def latest_by(df: DataFrame, keys: list[str], order: list[Column | str], name: str = "_rn") -> DataFrame:
    """The row of each key that is last in ``order`` (a total order makes it deterministic)."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    win = Window.partitionBy(*keys).orderBy(*[c.desc() for c in cols])
    return df.withColumn(name, F.row_number().over(win)).where(F.col(name) == 1).drop(name)
