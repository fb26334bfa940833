"""Plan shapes that keep the jobs scalable: map-side combining, bounded windows,
pruned scans, and no all-pairs joins."""

from __future__ import annotations

import re

import pytest

from staycast.plans import bookings as B
from staycast.plans import places as L
from staycast.plans import profiles as P
from staycast.plans import updates as U


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    P.stay_profile_2016, P.stay_profile_by_year, P.warm_cold_profile, P.top_hotels_by_warm_stays,
    
    B.late_bookings, B.weather_join_coverage, B.booking_lead_time,
    U.profile_update, U.profile_update_arrival_order, U.leader_change_events,
])
def test_no_all_pairs_joins(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [ L.neighbour_weather_fill])
def test_hotel_days_are_joined_without_a_broadcast(spark, small_dir, job):
    """Their files are so much smaller than their rows that Spark would broadcast millions of them."""
    plan = _plan(job(spark, small_dir))
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


@pytest.mark.parametrize("job", [P.stay_profile_2016, U.profile_update,
                                 B.booking_replays, B.dedupe_bookings])
def test_reductions_combine_before_the_shuffle(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert re.search(r"partial_(max|count|first)", plan)


def test_running_windows_are_cut_into_blocks(spark, small_dir):
    """Every window over booking rows (ordered by id) is also partitioned by a
    block of ids; the only other windows run over the small block totals."""
    for job in (U.leader_change_events, B.late_bookings):
        plan = _plan(job(spark, small_dir))
        specs = re.findall(r"windowspecdefinition\(([^)]*)\)", plan)
        assert specs
        for spec in specs:
            if re.search(r"\bid#\d+L ASC", spec):
                assert re.search(r"_block#\d+L, id#", spec), spec
            else:
                assert re.search(r"_block#\d+L ASC", spec), spec


def test_profile_scans_read_only_declared_columns(spark, small_dir):
    plan = _plan(P.stay_profile_2016(spark, small_dir))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<srch_ci:string,srch_co:string,srch_children_cnt:int,hotel_id:bigint>" in schemas
    assert all("user_id" not in s and "topic" not in s for s in schemas)
