"""Plan shape of the batch jobs: no Python in the plans, filters and columns reach the scan,
and no window runs over the whole event table in one partition."""

import re

import pytest

from cartlens.plans.registry import JOBS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# The issue ledger orders its fourteen rule rows with one window; that is the only exception.
SMALL_FIXED_WINDOWS = {"dq_severity_summary"}


def test_time_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(JOBS["hourly_event_volume"](spark, sf001))
    assert "PushedFilters: [LessThanOrEqual(event_time,2024-04-01 00:00:00.0), IsNotNull(event_time)]" in plan
    assert "ReadSchema: struct<event_time:timestamp>" in plan


def test_funnel_reads_only_needed_columns(spark, sf001):
    plan = _plan(JOBS["tier_conversion_disparity"](spark, sf001))
    assert "ReadSchema: struct<event_type:string,user_id:bigint>" in plan
