"""Column functions on values built here, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from opsmetrics.functions import (
    epoch_to_date,
    local_date,
    parse_utc_datetime,
    utc_date,
    utc_hour,
    utc_hour_start,
)
from opsmetrics.plans.consent import datehour_start


def test_parse_accepts_both_stored_forms_only(spark):
    texts = [
        "2024-03-04 10:11:12", "2024-03-04T10:11:12Z", "2024-02-30 10:11:12", "2024-03-04 1:11:12",
        "2024-03-0? ??:??", "2024-03-04 10:11:12 ", "2024-03-04T10:11:12", "2024-03-04T10:11:12+02:00",
        None, "",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_utc_datetime(F.col("s"))).collect()]
    want = [dt.datetime(2024, 3, 4, 10, 11, 12)] * 2 + [None] * 8
    assert got == want


def test_parse_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-03-04 23:30:00",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(
            F.unix_seconds(parse_utc_datetime(F.col("s"))).alias("u"),
            utc_hour(parse_utc_datetime(F.col("s"))).alias("h"),
            F.unix_seconds(utc_hour_start(parse_utc_datetime(F.col("s")))).alias("hs"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    base = int(dt.datetime(2024, 3, 4, 23, 30, tzinfo=dt.timezone.utc).timestamp())
    assert (row.u, row.h, row.hs) == (base, 23, base - 1800)


def test_days_utc_and_local(spark):
    df = spark.sql("SELECT TIMESTAMP'2024-03-04 22:30:00' AS t, 1709591400L AS n")
    row = df.select(utc_date(F.col("t")), local_date(F.col("t"), "Africa/Blantyre"), epoch_to_date(F.col("n"))).first()
    assert tuple(row) == (dt.date(2024, 3, 4), dt.date(2024, 3, 5), dt.date(2024, 3, 4))


def test_hour_directory_label(spark):
    df = spark.createDataFrame([("2024-03-06-07",), ("2024-03-06-7x",)], "d string")
    got = [r[0] for r in df.select(datehour_start(F.col("d"))).collect()]
    assert got == [dt.datetime(2024, 3, 6, 7), None]
