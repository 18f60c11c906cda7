"""Registration times and capture days do not depend on the session zone."""

import datetime as dt

from pyspark.sql import functions as F

from lakeferry.functions.time import ntz_literal, registration_time, utc_date


def test_registration_time_is_injected_unchanged_or_read_once():
    given = dt.datetime(2024, 1, 2, 6, 0, 0)
    assert registration_time(given) == given
    assert registration_time(given.replace(tzinfo=dt.timezone(dt.timedelta(hours=-5)))) == given
    before = dt.datetime.now()
    assert before <= registration_time() <= dt.datetime.now()


def test_literals_and_days_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Lima", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([("2024-01-01T23:30:00Z",)], "s string").select(
                ntz_literal(dt.datetime(2024, 1, 2, 6, 0)).alias("ntz"),
                utc_date(F.to_timestamp("s")).alias("day"),
            )
            row = df.first()
            assert row.ntz == dt.datetime(2024, 1, 2, 6, 0)
            assert row.day == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
