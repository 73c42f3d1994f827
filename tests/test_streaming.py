"""Streams over a long log, stopped and restarted, equal their batch forms. All events are made up for the tests."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cartlens.config import AS_OF
from cartlens.operators.warehouse import build_dim_session
from cartlens.streaming import jobs
from cartlens.streaming.bursts import join_days, merge_bursts
from cartlens.streaming.sinks import BatchSink, new_hashes
from tests.builders import T0, event, events

KEYS = ["user_id"]
DAY = 86_400
OTHER_SESSION = "7b5fca1c-2f0b-4c0c-8f6e-1f2a3b4c5d6e"


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """90 days of events in four files; the first one holds a row dated at the cut-off."""
    end = (AS_OF - T0).total_seconds()
    rows = [[event(end)] + [event(end - day * DAY, user=day % 3) for day in range(60, 90)],
            [event(end - day * DAY + 1.5, user=day % 3) for day in range(30, 90)],
            [event(end - day * DAY + 3, user=day % 3, session=OTHER_SESSION) for day in range(90)],
            [event(end - 89 * DAY, user=2), event(end - 40 * DAY, user=None), event(end + DAY), event(None)]]
    return str(tmp_path_factory.mktemp("landing")), rows


def _replay(spark, landed, tmp_path, start):
    """Land and process two files, stop, then do the same with the rest; returns all rows."""
    _, rows = landed
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for half in (range(2), range(2, 4), ()):
        for i in half:
            events(spark, rows[i]).coalesce(1).write.parquet(f"{landing}/part={i}")
        start(spark, landing, out, checkpoint)
    return events(spark, [row for part in rows for row in part]), out


def test_daily_volume_counts_rows_of_any_age(spark, landed, tmp_path):
    rows, out = _replay(spark, landed, tmp_path, jobs.stream_daily_volume)
    want = Counter(r.day for r in rows.where(jobs.in_time()).select(jobs.utc_date("event_time").alias("day")).collect())
    assert {r.day: r.n_events for r in jobs.daily_volume_result(spark, out).collect()} == want


def test_event_types_count_all_rows_and_are_readable_between_versions(spark, landed, tmp_path):
    rows, out = _replay(spark, landed, tmp_path, jobs.stream_event_type_counts)
    assert [tuple(r) for r in jobs.event_type_counts_result(spark, out).collect()] == [("view", rows.count())]
    jobs._event_types(out).batches.write(spark.createDataFrame([("cart", 2), ("view", 1)], "event_type string, n long"), 99)
    jobs._event_types(out).batches.commit(spark, 99)
    assert {tuple(r) for r in jobs.event_type_counts_result(spark, out).collect()} == {("view", rows.count() + 1), ("cart", 2)}


def test_session_totals_are_stored_merged(spark, landed, tmp_path):
    rows, out = _replay(spark, landed, tmp_path, jobs.stream_session_totals)
    got = jobs.session_totals_result(spark, out)
    assert sorted(got.collect()) == sorted(build_dim_session(rows).select(*got.columns).collect())


def test_bursts_of_any_age_are_merged(spark, landed, tmp_path):
    rows, out = _replay(spark, landed, tmp_path, jobs.stream_debounce)
    times = {}
    for r in rows.where(jobs.in_time() & F.col("user_id").isNotNull()).collect():
        times.setdefault(r.user_id, []).append(r.event_time)
    got = sorted((r.user_id, r.burst_start, r.burst_end, r.n_events) for r in jobs.debounce_result(spark, out).collect())
    assert got == sorted((user, *burst) for user, found in times.items() for burst in _bursts(found))


def _bursts(times):
    """Bursts of one key, row by row."""
    found = []
    for time in sorted(times):
        if found and time - found[-1][1] < timedelta(seconds=2):
            found[-1] = (found[-1][0], time, found[-1][2] + 1)
        else:
            found.append((time, time, 1))
    return found


@pytest.mark.parametrize("parts", [1, 3])
def test_bursts_join_across_midnight(spark, parts):
    seconds = [DAY - 3, DAY - 1.5, DAY + 0.4, DAY + 0.4, DAY + 2.4, DAY + 4.3, 2 * DAY - 1, 2 * DAY + 0.9, 3 * DAY]
    rows = events(spark, [event(s, user=user) for user in (1, 2) for s in seconds])
    single = jobs._single_events(rows).select("user_id", "day", "burst_start", "burst_end", "n_events")
    pieces = [merge_bursts(single.where(F.pmod(F.unix_micros("burst_start") / 100_000, F.lit(parts)) == i), KEYS)
              for i in range(parts)]
    merged = pieces[0]
    for piece in pieces[1:]:
        merged = merged.unionByName(piece)
    got = join_days(merge_bursts(merged, KEYS), KEYS)
    times = [r.event_time for r in rows.where("user_id = 1").collect()]
    assert sorted((r.user_id, r.burst_start, r.burst_end, r.n_events) for r in got.collect()) == \
        [(user, *burst) for user in (1, 2) for burst in _bursts(times)]


def test_new_hashes_lists_dates_without_computing_the_grouped_rows(spark, tmp_path):
    batch = spark.sql("select timestamp'2024-03-01 10:00:00' as event_time, 'a' as event_hash")
    costly = batch.where(F.raise_error(F.lit("the rows were computed")).isNull())
    new_hashes(spark, costly, BatchSink(str(tmp_path / "fact")), jobs.FACT_SCHEMA, 0, batch)
    assert new_hashes(spark, batch, BatchSink(str(tmp_path / "fact")), jobs.FACT_SCHEMA, 0, batch).count() == 1
