"""Physical plans: no Python in the hot path, no all-pairs joins, filters reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from contrail.plans import rankings
from contrail.plans.catalog import ORACLE_JOBS
from contrail.plans.messages import complete_flight_values
from contrail.sources.flight_text import with_line_status
from contrail.sources.messages import message_lines
from contrail.sources.tables import read_table
from contrail.streaming import queries as streams

STREAM_JOBS = {name for name in ORACLE_JOBS if getattr(streams, name, None) is ORACLE_JOBS[name]}


def plan_of(df) -> str:
    """The formatted physical plan, as printed by explain()."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(set(ORACLE_JOBS) - STREAM_JOBS))
def test_no_python_and_no_cartesian(spark, small_dir, name):
    plan = plan_of(ORACLE_JOBS[name](spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_top_k_is_taken_per_partition(spark, small_dir):
    plan = plan_of(rankings.busiest_airports(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = plan_of(rankings.carriers_by_airport(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(rankings.busiest_airports(spark, small_dir))
    assert "ReadSchema: struct<origin:string,dest:string>" in plan


def splits_in(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("split(")


def test_each_line_is_split_once(spark, small_dir):
    files, log = read_table(spark, small_dir, "flight_files"), read_table(spark, small_dir, "flight_events")
    assert splits_in(rankings.rank_by_airport(files, "carrier")) == 1
    assert splits_in(complete_flight_values(message_lines(log))) == 1
    assert splits_in(with_line_status(files).where("accepted AND NOT complete")) == 1
