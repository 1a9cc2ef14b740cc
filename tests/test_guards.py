"""Bad arguments fail loudly instead of turning rows into nulls or dropping them."""

import datetime as dt

import pytest

from cellcast.functions.timecols import canonical_unit, with_period
from cellcast.operators.cards import exclude_ids, modified_after


def test_units(spark):
    assert canonical_unit("h") == "hour" and canonical_unit("DAY") == "day"
    df = spark.createDataFrame([(dt.datetime(2017, 8, 1, 21, 30),)], "ts timestamp")
    with pytest.raises(ValueError):
        with_period(df, "ts", "minute")
    row = with_period(with_period(df, "ts", "hour"), "ts", "day").first()
    assert row["ts_hour"] == dt.datetime(2017, 8, 1, 21, 0) and row["ts_day"] == dt.date(2017, 8, 2)


def test_exclusion_list_rejects_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    with pytest.raises(ValueError):
        exclude_ids(df, [1, None])
    assert [r["id"] for r in exclude_ids(df, [1]).collect()] == [2]


def test_cutoff_needs_a_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2017, 8, 1),)], "modifieddatetime timestamp")
    with pytest.raises(ValueError):
        modified_after(df, dt.datetime(2017, 7, 24))
    assert modified_after(df, dt.datetime(2017, 7, 24, tzinfo=dt.timezone.utc)).count() == 1
