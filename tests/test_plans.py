"""Plan checks: batch jobs stay on the JVM and no window gathers a table into one task."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from test_oracles import CASES
from winback.model import Campaign
from winback.plans import jobs
from winback.plans.campaign import daily_candidates
from winback.sources.tables import open_tables

# The per-block table of arrival maxima (one row per million event ids) is the
# only input ever ordered in one partition.
SINGLE_PARTITION_ALLOWED = {"late_cart_events"}
# A window node prints as "Window [functions], [partition keys], [order keys]",
# leaving out an empty list; order keys carry ASC or DESC, partition keys do not.
TRAILING_LISTS = re.compile(r"\](?:, \[([^\[\]]*)\])(?:, \[([^\[\]]*)\])?\s*$")


def _is_partitioned(window_line: str) -> bool:
    match = TRAILING_LISTS.search(window_line)
    lists = [g for g in (match.groups() if match else ()) if g]
    return any(" ASC" not in g and " DESC" not in g for g in lists)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CASES))
def test_batch_plan_has_no_python_and_no_single_partition(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    windows = [line for line in plan.splitlines() if "Window [" in line]
    unpartitioned = [w for w in windows if not _is_partitioned(w)]
    if name in SINGLE_PARTITION_ALLOWED:
        assert len(unpartitioned) == 1
    else:
        assert not unpartitioned


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.abandoned_carts(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    orders = [s for s in scans if "shop_orders.parquet" in s]
    assert orders and all("ReadSchema: struct<id_cart:bigint>" in s for s in orders)


def test_sendable_carts_leave_the_lines_unsorted(spark, data_dir):
    plan = _plan(jobs.sendable_carts_before_pick(spark, os.path.join(data_dir, "sf0.001")))
    assert "ShuffledHashJoin [id_cart" in plan


def test_carts_are_joined_before_they_are_spread_over_days(spark, data_dir):
    shop = open_tables(spark, os.path.join(data_dir, "sf0.001"))
    days = daily_candidates(shop, None, dt.date(2024, 11, 24), 3, Campaign(), shop.reminder_log)
    lines = days._jdf.queryExecution().optimizedPlan().toString().splitlines()
    spread = next(i for i, line in enumerate(lines) if "Generate explode" in line)
    assert not any("Join" in line for line in lines[:spread])
