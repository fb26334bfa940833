"""Every job with reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from compare import diff, duck, rows_of_spark, rows_of_sql, same_rows
from staycast.plans import jobs as J
from staycast.plans import profiles as P
from staycast.plans import streams as S
from staycast.plans import travel as T
from staycast.plans import updates as U

# Jobs with a batch_timestamp column: compared with their batch equivalent, timestamp dropped.
TIMESTAMPED = {
    "stream_stay_profiles": (S.stream_stay_profiles, U.PROFILE_UPDATE_SQL),
    "hotel_stay_job": (J.hotel_stay_job, None),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_profiles_equal_batch_update(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    df = S.stream_stay_profiles(spark, data_dir).drop("batch_timestamp")
    got = rows_of_spark(df)
    want = rows_of_sql(duck(data_dir), U.PROFILE_UPDATE_SQL, df.columns)
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_job_seeds_from_own_baseline(spark, data_root, folder):
    """The whole job equals the batch fold of 2017 stays into the 2016 profile."""
    from staycast.operators.update import fold_stays
    from staycast.plans.common import tables, warm_stays

    data_dir = f"{data_root}/{folder}"
    got = rows_of_spark(J.hotel_stay_job(spark, data_dir).drop("batch_timestamp"))
    t = tables(spark, data_dir)
    want_df = fold_stays(warm_stays(t, 2017), P.stay_profile_2016(spark, data_dir), tie="rank")
    want = rows_of_spark(want_df)
    assert same_rows(got, want), diff(got, want)
