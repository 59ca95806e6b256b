import pytest
from pyspark.sql import functions as F

from opsmetrics.functions import duration_bucket, seconds_between
from opsmetrics.plans import trips as T
from tests.oracle import assert_same_rows

ORDERED = [
    (T.popular_pickup_zones, T.POPULAR_PICKUP_ZONES_SQL),
    (T.popular_dropoff_zones, T.POPULAR_DROPOFF_ZONES_SQL),
    (T.peak_pickup_hours, T.PEAK_PICKUP_HOURS_SQL),
    (T.peak_dropoff_hours, T.PEAK_DROPOFF_HOURS_SQL),
    (T.duration_distribution, T.DURATION_DISTRIBUTION_SQL),
    (T.duration_histogram_top25, T.DURATION_HISTOGRAM_TOP25_SQL),
    (T.peak_pickup_hour_short_trips, T.PEAK_PICKUP_HOUR_SHORT_TRIPS_SQL),
    (T.peak_pickup_hour_long_trips, T.PEAK_PICKUP_HOUR_LONG_TRIPS_SQL),
    (T.peak_dropoff_hour_short_trips, T.PEAK_DROPOFF_HOUR_SHORT_TRIPS_SQL),
    (T.peak_dropoff_hour_long_trips, T.PEAK_DROPOFF_HOUR_LONG_TRIPS_SQL),
    (T.peak_hours_by_duration, T.PEAK_HOURS_BY_DURATION_SQL),
    (T.zone_pair_flows_top100, T.ZONE_PAIR_FLOWS_TOP100_SQL),
]
UNORDERED = [
    (T.borough_hourly_demand, T.BOROUGH_HOURLY_DEMAND_SQL),
    (T.pickup_zone_daily_revenue, T.PICKUP_ZONE_DAILY_REVENUE_SQL),
    (T.trip_validation_quarantine, T.TRIP_VALIDATION_QUARANTINE_SQL),
    (T.zone_list_scan, T.ZONE_LIST_SCAN_SQL),
    (T.cabs_on_road_job, T.CABS_ON_ROAD_SQL),
    (T.zone_hourly_cab_balance, T.ZONE_HOURLY_CAB_BALANCE_SQL),
    (T.trip_analytics_job, T.TRIP_ANALYTICS_JOB_SQL),
    (T.trip_quarantine_summary, T.TRIP_QUARANTINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", ORDERED, ids=[q.__name__ for q, _ in ORDERED])
def test_ordered_matches_sql(spark, data_dir, query, sql):
    assert assert_same_rows(query(spark, data_dir), sql, data_dir, ordered=True) > 0


@pytest.mark.parametrize("query,sql", UNORDERED, ids=[q.__name__ for q, _ in UNORDERED])
def test_matches_sql(spark, data_dir, query, sql):
    assert assert_same_rows(query(spark, data_dir), sql, data_dir) > 0


def test_bucket_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(224,), (225,), (230,), (-225,), (None,)], "s long")
    got = [r[0] for r in df.select(duration_bucket(F.col("s"))).collect()]
    assert got == [220, 230, 230, -230, None]


def test_seconds_between_counts_second_boundaries(spark):
    df = spark.sql(
        "SELECT TIMESTAMP'2024-01-01 00:00:00.9' AS a, TIMESTAMP'2024-01-01 00:00:01.1' AS b"
    )
    assert df.select(seconds_between(F.col("a"), F.col("b"))).first()[0] == 1


def test_duration_quantiles_within_rank_error(spark, data_dir):
    got = {r.pulocationid: r for r in T.trip_duration_quantiles_approx(spark, data_dir).collect()}
    trips = T.load_trips(spark, data_dir).select(
        "pulocationid", seconds_between(F.col(T.PICKUP), F.col(T.DROPOFF)).alias("d")
    ).toPandas()
    for zone, grp in trips.groupby("pulocationid"):
        values = sorted(grp["d"].tolist())
        n = len(values)
        row = got[zone]
        assert row.trips == n
        for q, est in ((0.5, row.p50), (0.9, row.p90)):
            exact_rank = next(i for i in range(1, n + 1) if i >= q * n)
            tol = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (zone, est)
            assert min(abs(r - exact_rank) for r in ranks) <= tol


def _held_out(spark, train, test):
    model = T.fit_duration_model(train)
    scored = T.predict_durations(test, model)
    mean = train.agg(F.avg(seconds_between(F.col(T.PICKUP), F.col(T.DROPOFF)))).first()[0]
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.col("predicted_duration_secs") - F.col("duration_secs"), 2))).alias("model"),
        F.sqrt(F.avg(F.pow(F.col("duration_secs") - F.lit(mean), 2))).alias("baseline"),
        F.count(F.lit(1)).alias("n"),
    ).first()


def test_duration_model_no_worse_than_global_mean_on_held_out_days(spark, data_dir):
    trips = T.load_trips(spark, data_dir)
    d = seconds_between(F.col(T.PICKUP), F.col(T.DROPOFF))
    plausible = trips.where((d > 0) & (d <= 86400))
    cut = F.to_timestamp(F.lit("2024-03-09 00:00:00"))
    got = _held_out(spark, plausible.where(F.col(T.PICKUP) < cut), plausible.where(F.col(T.PICKUP) >= cut))
    assert got.n > 0
    assert got.model <= got.baseline * 1.01


def test_duration_model_learns_zone_pair_signal(spark):
    import random

    # Trips made up for the test: duration set by the zone pair plus noise.
    rng = random.Random(7)
    rows = []
    for i in range(4000):
        pu, do = rng.randint(1, 6), rng.randint(1, 6)
        secs = 300 * pu + 120 * do + rng.randint(-60, 60)
        start = 1709510400 + rng.randint(0, 6 * 86400)
        rows.append((start, start + secs, pu, do))
    df = spark.createDataFrame(rows, "p long, d long, pulocationid int, dolocationid int").select(
        F.timestamp_seconds("p").alias(T.PICKUP), F.timestamp_seconds("d").alias(T.DROPOFF),
        "pulocationid", "dolocationid",
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("vendorid", "int"), ("passenger_count", "int"), ("trip_distance", "double"),
            ("payment_type", "int"), ("fare_amount", "double"), ("total_amount", "double")]],
    )
    cut = F.to_timestamp(F.lit("2024-03-09 00:00:00"))
    got = _held_out(spark, df.where(F.col(T.PICKUP) < cut), df.where(F.col(T.PICKUP) >= cut))
    assert got.model < 0.2 * got.baseline


def test_duration_model_scores_every_trip(spark, data_dir):
    scored = T.trip_duration_model(spark, data_dir)
    assert scored.count() == T.load_trips(spark, data_dir).count()
    assert scored.where(F.col("predicted_duration_secs").isNull()).count() == 0


def test_time_helpers(spark):
    from opsmetrics.functions import datehour_key, epoch_to_local, local_to_utc, typed

    df = spark.sql("SELECT TIMESTAMP'2020-03-05 00:30:00' AS t, 1583368200L AS n, 'x1' AS s, '12' AS k")
    row = df.select(
        datehour_key(F.col("t")), local_to_utc(F.col("t"), "Africa/Blantyre"),
        epoch_to_local(F.col("n"), "Africa/Blantyre"), typed(F.col("s"), "int"), typed(F.col("k"), "int"),
    ).first()
    import datetime as dt

    assert row[0] == "2020-03-05-00"
    assert row[1] == dt.datetime(2020, 3, 4, 22, 30)
    assert row[2] == dt.datetime(2020, 3, 5, 2, 30)
    assert row[3] is None and row[4] == 12
