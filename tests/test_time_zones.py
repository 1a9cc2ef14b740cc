"""Local days and hours do not depend on the session time zone."""

import pytest

from cellcast.plans import incidents


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_buckets_ignore_the_session_zone(spark, folders, zone):
    folder = folders["sf0.001"]
    base_days = sorted(tuple(r) for r in incidents.daily_incident_counts(spark, folder).collect())
    base_hours = sorted(r["hour"].isoformat() for r in incidents.hourly_incident_counts(spark, folder).collect())
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        days = sorted(tuple(r) for r in incidents.daily_incident_counts(spark, folder).collect())
        hours = incidents.hourly_incident_counts(spark, folder).selectExpr(
            "unix_micros(hour) AS m").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == base_days
    import datetime as dt
    got = sorted(dt.datetime.fromtimestamp(r["m"] / 1e6, dt.timezone.utc).replace(tzinfo=None).isoformat()
                 for r in hours)
    assert got == base_hours
