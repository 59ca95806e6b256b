"""Taxi trip analytics: busiest zones and hours, trip-duration distribution,
peak hours per duration bucket, zone flows, revenue, validation.

Durations are whole epoch seconds, ``floor-seconds(drop-off) -
floor-seconds(pickup)``; zero and negative values are kept. A duration
bucket is the duration rounded to the nearest ten seconds, halves away from
zero. Hours are UTC hours of day.

Zone names come from the fixed zone list (a few hundred rows). Joins to it
are written as plain left joins: Spark broadcasts the list because its
measured size is under the broadcast threshold, and falls back to a shuffle
join if a much larger list were ever supplied. Every report aggregates
before it joins, so only one row per key meets the zone list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsmetrics.functions import duration_bucket, money_sum, seconds_between, utc_date, utc_hour, utc_hour_start
from opsmetrics.operators import approx_quantiles, mode_by, running_total, top_k
from opsmetrics.runtime import checkpoint_root, read_table, use_utc, work_dir
from opsmetrics.sources import csv_scan, csv_sink, parquet_sink

TRIP_COLUMNS = [
    "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "pulocationid", "dolocationid", "payment_type", "fare_amount", "total_amount",
]
TRIP_SCHEMA = (
    "vendorid int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
    "passenger_count int, trip_distance double, pulocationid int, dolocationid int, "
    "payment_type int, fare_amount double, total_amount double"
)
ZONE_SCHEMA = "locationid int, borough string, zone string, service_zone string"
PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored trip records."""
    return read_table(spark, data_dir, "taxi_trips")


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored zone list."""
    return read_table(spark, data_dir, "taxi_zones")


def trip_seconds() -> Column:
    """Trip duration in whole epoch seconds (may be zero or negative)."""
    return seconds_between(F.col(PICKUP), F.col(DROPOFF))


def trip_bucket() -> Column:
    """Trip duration rounded to the nearest ten seconds, halves away from zero."""
    return duration_bucket(trip_seconds())


# ---------------------------------------------------------------------------
# Zones and hours
# ---------------------------------------------------------------------------

def zone_trip_counts(trips: DataFrame, zones: DataFrame, location_col: str) -> DataFrame:
    """Trips per location id with its zone name (NULL for ids missing from
    the zone list), busiest first, then by id."""
    counts = trips.groupBy(F.col(location_col).alias("locationid")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    named = counts.join(zones.select("locationid", "zone"), "locationid", "left")
    return named.select("locationid", "zone", "trips").orderBy(
        F.col("trips").desc(), F.col("locationid").asc()
    )


def popular_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone id with its zone name, busiest first."""
    return zone_trip_counts(load_trips(spark, data_dir), load_zones(spark, data_dir), "pulocationid")


def popular_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per drop-off zone id with its zone name, busiest first."""
    return zone_trip_counts(load_trips(spark, data_dir), load_zones(spark, data_dir), "dolocationid")


def _zone_counts_sql(col: str) -> str:
    return f"""
SELECT c.locationid, z.zone, c.trips FROM (
  SELECT {col} AS locationid, count(*)::BIGINT AS trips FROM taxi_trips GROUP BY {col}) c
LEFT JOIN taxi_zones z ON z.locationid = c.locationid
ORDER BY c.trips DESC, c.locationid ASC
"""


POPULAR_PICKUP_ZONES_SQL = _zone_counts_sql("pulocationid")
POPULAR_DROPOFF_ZONES_SQL = _zone_counts_sql("dolocationid")


def hourly_trip_counts(trips: DataFrame, time_col: str) -> DataFrame:
    """Trips per UTC hour of ``time_col``, busiest first; empty hours absent."""
    return (
        trips.groupBy(utc_hour(F.col(time_col)).alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .orderBy(F.col("trips").desc(), F.col("hour").asc())
    )


def peak_pickup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per UTC pickup hour, busiest first."""
    return hourly_trip_counts(load_trips(spark, data_dir), PICKUP)


def peak_dropoff_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per UTC drop-off hour, busiest first."""
    return hourly_trip_counts(load_trips(spark, data_dir), DROPOFF)


def _hour_sql(col: str) -> str:
    return f"(((floor(epoch({col}))::BIGINT // 3600) % 24)::INTEGER)"


def _secs_sql() -> str:
    return f"(floor(epoch({DROPOFF}))::BIGINT - floor(epoch({PICKUP}))::BIGINT)"


def _bucket_sql() -> str:
    d = _secs_sql()
    return f"(CASE WHEN {d} >= 0 THEN (({d} + 5) // 10) * 10 ELSE -(((-{d}) + 5) // 10) * 10 END)"


def _hours_sql(col: str) -> str:
    return f"""
SELECT {_hour_sql(col)} AS hour, count(*)::BIGINT AS trips FROM taxi_trips
GROUP BY 1 ORDER BY trips DESC, hour ASC
"""


PEAK_PICKUP_HOURS_SQL = _hours_sql(PICKUP)
PEAK_DROPOFF_HOURS_SQL = _hours_sql(DROPOFF)


# ---------------------------------------------------------------------------
# Durations
# ---------------------------------------------------------------------------

def bucket_counts(trips: DataFrame) -> DataFrame:
    """Trips per ten-second duration bucket (unordered)."""
    return trips.groupBy(trip_bucket().alias("bucket")).agg(F.count(F.lit(1)).alias("trips"))


def duration_buckets(trips: DataFrame) -> DataFrame:
    """Trips per duration bucket, commonest first, then by bucket."""
    return bucket_counts(trips).orderBy(F.col("trips").desc(), F.col("bucket").asc())


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per ten-second duration bucket, commonest first."""
    return duration_buckets(load_trips(spark, data_dir))


DURATION_DISTRIBUTION_SQL = f"""
SELECT {_bucket_sql()} AS bucket, count(*)::BIGINT AS trips FROM taxi_trips
GROUP BY 1 ORDER BY trips DESC, bucket ASC
"""


def duration_histogram(trips: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` commonest buckets, numbered 1..n: the table behind the
    trip-length histogram."""
    ranked = top_k(bucket_counts(trips), [F.col("trips").desc(), F.col("bucket").asc()], n, "position")
    return ranked.select("position", "bucket", "trips")


def duration_histogram_top25(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 commonest duration buckets, numbered."""
    return duration_histogram(load_trips(spark, data_dir), 25)


DURATION_HISTOGRAM_TOP25_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY trips DESC, bucket ASC)::INTEGER AS position, bucket, trips
  FROM (SELECT {_bucket_sql()} AS bucket, count(*)::BIGINT AS trips FROM taxi_trips GROUP BY 1))
WHERE position <= 25 ORDER BY position
"""


def peak_hour_per_bucket(trips: DataFrame, time_col: str) -> DataFrame:
    """For every duration bucket, the commonest UTC hour of ``time_col``
    (smallest hour on a tie)."""
    keyed = trips.select(trip_bucket().alias("bucket"), utc_hour(F.col(time_col)).alias("hour"))
    return mode_by(keyed, ["bucket"], "hour", "peak_hour")


def peak_hours_for_trips(trips: DataFrame, time_col: str, shortest: bool, k: int | None = 20) -> DataFrame:
    """Peak hour of the ``k`` shortest (ascending) or longest (descending)
    buckets; ``k=None`` keeps every bucket."""
    peaks = peak_hour_per_bucket(trips, time_col)
    order = [F.col("bucket").asc() if shortest else F.col("bucket").desc()]
    out = peaks.orderBy(*order) if k is None else top_k(peaks, order, k)
    return out.select("bucket", "peak_hour")


def peak_pickup_hour_short_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commonest pickup hour of the 20 shortest duration buckets."""
    return peak_hours_for_trips(load_trips(spark, data_dir), PICKUP, shortest=True)


def peak_pickup_hour_long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commonest pickup hour of the 20 longest duration buckets."""
    return peak_hours_for_trips(load_trips(spark, data_dir), PICKUP, shortest=False)


def peak_dropoff_hour_short_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commonest drop-off hour of the 20 shortest duration buckets."""
    return peak_hours_for_trips(load_trips(spark, data_dir), DROPOFF, shortest=True)


def peak_dropoff_hour_long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commonest drop-off hour of the 20 longest duration buckets."""
    return peak_hours_for_trips(load_trips(spark, data_dir), DROPOFF, shortest=False)


def _peak_sql(col: str, direction: str) -> str:
    return f"""
WITH c AS (SELECT {_bucket_sql()} AS bucket, {_hour_sql(col)} AS hour, count(*) AS n
           FROM taxi_trips GROUP BY 1, 2),
p AS (SELECT bucket, hour AS peak_hour,
             row_number() OVER (PARTITION BY bucket ORDER BY n DESC, hour ASC) AS r FROM c)
SELECT bucket, peak_hour FROM p WHERE r = 1 ORDER BY bucket {direction} LIMIT 20
"""


PEAK_PICKUP_HOUR_SHORT_TRIPS_SQL = _peak_sql(PICKUP, "ASC")
PEAK_PICKUP_HOUR_LONG_TRIPS_SQL = _peak_sql(PICKUP, "DESC")
PEAK_DROPOFF_HOUR_SHORT_TRIPS_SQL = _peak_sql(DROPOFF, "ASC")
PEAK_DROPOFF_HOUR_LONG_TRIPS_SQL = _peak_sql(DROPOFF, "DESC")


def bucket_peak_hours(trips: DataFrame) -> DataFrame:
    """Every bucket with its trip count and commonest pickup and drop-off
    hours, in one aggregation."""
    hours = F.array(
        F.struct(F.lit(True).alias("pickup"), utc_hour(F.col(PICKUP)).alias("hour")),
        F.struct(F.lit(False).alias("pickup"), utc_hour(F.col(DROPOFF)).alias("hour")),
    )
    counts = (
        trips.select(trip_bucket().alias("bucket"), F.explode(hours).alias("h"))
        .groupBy("bucket", "h.pickup", "h.hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def peak(own: Column) -> Column:
        return F.min(F.when(own & F.col("hour").isNotNull(), F.struct((-F.col("n")).alias("n"), "hour")))["hour"]

    return (
        counts.groupBy("bucket")
        .agg(
            F.sum(F.when(F.col("pickup"), F.col("n"))).alias("trips"),
            peak(F.col("pickup")).alias("peak_pickup_hour"),
            peak(~F.col("pickup")).alias("peak_dropoff_hour"),
        )
        .orderBy("bucket")
    )


def peak_hours_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every duration bucket with its trips and commonest pickup and drop-off hours."""
    return bucket_peak_hours(load_trips(spark, data_dir))


PEAK_HOURS_BY_DURATION_SQL = f"""
WITH t AS (SELECT {_bucket_sql()} AS bucket, {_hour_sql(PICKUP)} AS ph, {_hour_sql(DROPOFF)} AS dh
           FROM taxi_trips),
p AS (SELECT bucket, ph, row_number() OVER (PARTITION BY bucket ORDER BY count(*) DESC, ph) AS r
      FROM t GROUP BY bucket, ph),
d AS (SELECT bucket, dh, row_number() OVER (PARTITION BY bucket ORDER BY count(*) DESC, dh) AS r
      FROM t GROUP BY bucket, dh),
n AS (SELECT bucket, count(*)::BIGINT AS trips FROM t GROUP BY bucket)
SELECT n.bucket, n.trips, p.ph AS peak_pickup_hour, d.dh AS peak_dropoff_hour
FROM n JOIN p ON p.bucket = n.bucket AND p.r = 1 JOIN d ON d.bucket = n.bucket AND d.r = 1
ORDER BY n.bucket
"""


def duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per pickup zone: exact trip count and approximate median and 90th
    percentile duration (each an actual duration, rank error <= n/accuracy)."""
    q = approx_quantiles(trip_seconds(), [0.5, 0.9], accuracy)
    return trips.groupBy("pulocationid").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "pulocationid", "trips",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
    )


def trip_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone: trips and approximate median and 90th percentile duration."""
    return duration_quantiles(load_trips(spark, data_dir))


# ---------------------------------------------------------------------------
# Flows, boroughs, revenue
# ---------------------------------------------------------------------------

def zone_pair_flows(trips: DataFrame, zones: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest (pickup, drop-off) id pairs with both zone names."""
    pairs = trips.groupBy("pulocationid", "dolocationid").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.col("trips").desc(), F.col("pulocationid").asc(), F.col("dolocationid").asc()]
    top = top_k(pairs, order, k, "rank")
    names = zones.select("locationid", "zone")
    pu = names.withColumnsRenamed({"locationid": "pulocationid", "zone": "pickup_zone"})
    do = names.withColumnsRenamed({"locationid": "dolocationid", "zone": "dropoff_zone"})
    named = top.join(pu, "pulocationid", "left").join(do, "dolocationid", "left")
    return named.select(
        "rank", "pulocationid", "dolocationid", "pickup_zone", "dropoff_zone", "trips"
    ).orderBy("rank")


def zone_pair_flows_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 busiest zone pairs with both zone names."""
    return zone_pair_flows(load_trips(spark, data_dir), load_zones(spark, data_dir), 100)


ZONE_PAIR_FLOWS_TOP100_SQL = """
WITH c AS (SELECT pulocationid, dolocationid, count(*)::BIGINT AS trips
           FROM taxi_trips GROUP BY 1, 2),
r AS (SELECT row_number() OVER (ORDER BY trips DESC, pulocationid, dolocationid)::INTEGER AS rank, *
      FROM c)
SELECT r.rank, r.pulocationid, r.dolocationid, p.zone AS pickup_zone, d.zone AS dropoff_zone, r.trips
FROM r LEFT JOIN taxi_zones p ON p.locationid = r.pulocationid
       LEFT JOIN taxi_zones d ON d.locationid = r.dolocationid
WHERE r.rank <= 100 ORDER BY r.rank
"""


def borough_hourly(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and mean duration per pickup borough and UTC hour.

    Trips are first counted per (pickup id, hour) — at most a few thousand
    keys whatever the volume — and only those partial sums meet the zone
    list; the borough totals are then re-aggregated from them.
    """
    per_zone = trips.groupBy(
        "pulocationid", utc_hour(F.col(PICKUP)).alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(trip_seconds()).alias("secs"))
    boroughs = zones.select(F.col("locationid").alias("pulocationid"), "borough")
    joined = per_zone.join(boroughs, "pulocationid", "left")
    return joined.groupBy("borough", "hour").agg(
        F.sum("n").alias("trips"),
        (F.sum("secs") / F.sum("n")).alias("avg_duration_secs"),
    )


def borough_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean duration per pickup borough and UTC hour."""
    return borough_hourly(load_trips(spark, data_dir), load_zones(spark, data_dir))


BOROUGH_HOURLY_DEMAND_SQL = f"""
SELECT z.borough, {_hour_sql('t.' + PICKUP)} AS hour, count(*)::BIGINT AS trips,
       avg(floor(epoch(t.{DROPOFF}))::BIGINT - floor(epoch(t.{PICKUP}))::BIGINT)::DOUBLE
         AS avg_duration_secs
FROM taxi_trips t LEFT JOIN taxi_zones z ON z.locationid = t.pulocationid
GROUP BY 1, 2
"""


def zone_daily_revenue(trips: DataFrame) -> DataFrame:
    """Trips, fares and total revenue per pickup zone and UTC day."""
    return trips.groupBy("pulocationid", utc_date(F.col(PICKUP)).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        money_sum(F.col("fare_amount")).alias("fare"),
        money_sum(F.col("total_amount")).alias("revenue"),
    )


def pickup_zone_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fares and revenue per pickup zone and UTC day."""
    return zone_daily_revenue(load_trips(spark, data_dir))


PICKUP_ZONE_DAILY_REVENUE_SQL = f"""
SELECT pulocationid, CAST({PICKUP} AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS trips,
       sum(fare_amount::DECIMAL(38,6))::DOUBLE AS fare, sum(total_amount::DECIMAL(38,6))::DOUBLE AS revenue
FROM taxi_trips GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Validation
# ---------------------------------------------------------------------------

# Reporting span of the trip data, UTC: [start, end).
SPAN_START, SPAN_END = "2024-03-04 00:00:00", "2024-03-11 00:00:00"


def quarantine_trips(
    trips: DataFrame, zones: DataFrame, start: str = SPAN_START, end: str = SPAN_END
) -> tuple[DataFrame, DataFrame]:
    """(clean trips, failing trips with the first failed check as ``reason``).

    Checks in order: pickup outside ``[start, end)`` UTC, duration <= 0,
    duration over 24 hours, pickup or drop-off id not in the zone list.
    """
    ids = zones.select(F.col("locationid").alias("_id"), F.lit(True).alias("_known"))
    pu = ids.withColumnsRenamed({"_id": "_pu", "_known": "_pu_known"})
    do = ids.withColumnsRenamed({"_id": "_do", "_known": "_do_known"})
    t0 = F.to_timestamp(F.lit(start + "Z"), "yyyy-MM-dd HH:mm:ssX")
    t1 = F.to_timestamp(F.lit(end + "Z"), "yyyy-MM-dd HH:mm:ssX")
    d = trip_seconds()
    joined = (
        trips.join(pu, trips["pulocationid"] == pu["_pu"], "left")
        .join(do, trips["dolocationid"] == do["_do"], "left")
    )
    reason = (
        F.when((F.col(PICKUP) < t0) | (F.col(PICKUP) >= t1), "pickup_out_of_span")
        .when(d <= 0, "non_positive_duration")
        .when(d > 86400, "over_24_hours")
        .when(F.col("_pu_known").isNull() | F.col("_do_known").isNull(), "unknown_zone")
    )
    checked = joined.select(*TRIP_COLUMNS, reason.alias("reason"))
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull())
    return clean, bad


def run_validated_reports(
    spark: SparkSession, trips: DataFrame, zones: DataFrame, quarantine_path: str, reports_path: str
) -> DataFrame:
    """Write failing trips to a quarantine table and the trip reports of the
    passing trips to their own table. Returns the quarantine as written."""
    clean, bad = quarantine_trips(trips, zones)
    parquet_sink(bad, quarantine_path)
    parquet_sink(trip_reports(clean, zones), reports_path, partition_by=["report"])
    return spark.read.parquet(quarantine_path)


def trip_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine impossible trips and report on the clean ones; returns the
    quarantined trips."""
    base = work_dir(spark, "trip_quarantine")
    return run_validated_reports(
        spark, load_trips(spark, data_dir), load_zones(spark, data_dir), f"{base}/quarantine", f"{base}/reports"
    )


TRIP_VALIDATION_QUARANTINE_SQL = f"""
WITH t AS (
  SELECT t.*, {_secs_sql()} AS d,
         EXISTS (SELECT 1 FROM taxi_zones z WHERE z.locationid = t.pulocationid) AS pu_ok,
         EXISTS (SELECT 1 FROM taxi_zones z WHERE z.locationid = t.dolocationid) AS do_ok
  FROM taxi_trips t),
r AS (
  SELECT * EXCLUDE (d, pu_ok, do_ok),
         CASE WHEN {PICKUP} < TIMESTAMPTZ '2024-03-04 00:00:00+00'
                OR {PICKUP} >= TIMESTAMPTZ '2024-03-11 00:00:00+00' THEN 'pickup_out_of_span'
              WHEN d <= 0 THEN 'non_positive_duration'
              WHEN d > 86400 THEN 'over_24_hours'
              WHEN NOT pu_ok OR NOT do_ok THEN 'unknown_zone' END AS reason
  FROM t)
SELECT * FROM r WHERE reason IS NOT NULL
"""


# ---------------------------------------------------------------------------
# Cabs arriving and leaving
# ---------------------------------------------------------------------------

def hourly_cab_balance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone and UTC hour: pickups, drop-offs, their difference and its running total.

    Trips are counted before anything else, so the window over a zone's hours holds
    one row for each hour, however many trips it has.
    """

    def end(zone: str, time: str, arrives: bool) -> Column:
        return F.struct(F.col(zone).alias("zone_id"), utc_hour_start(F.col(time)).alias("hour"), F.lit(arrives).alias("arrives"))

    ends = trips.select(F.explode(F.array(end("pulocationid", PICKUP, False), end("dolocationid", DROPOFF, True))).alias("end"))
    counts = ends.select("end.*").groupBy("zone_id", "hour").agg(
        F.count_if(~F.col("arrives")).alias("pickups"), F.count_if(F.col("arrives")).alias("dropoffs")
    )
    net = F.col("dropoffs") - F.col("pickups")
    running = F.sum("net").over(Window.partitionBy("zone_id").orderBy("hour"))
    names = zones.select(F.col("locationid").alias("zone_id"), "zone")
    balance = counts.withColumn("net", net).withColumn("running_net", running).join(names, "zone_id", "left")
    return balance.select("zone_id", "hour", "zone", "pickups", "dropoffs", "net", "running_net")


def zone_hourly_cab_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where cabs gather and where they run short, hour by hour."""
    return hourly_cab_balance(load_trips(spark, data_dir), load_zones(spark, data_dir))


ZONE_HOURLY_CAB_BALANCE_SQL = """
WITH e AS (SELECT pulocationid AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS hour, 1 AS p, 0 AS d FROM taxi_trips
           UNION ALL
           SELECT dolocationid, date_trunc('hour', tpep_dropoff_datetime), 0, 1 FROM taxi_trips),
c AS (SELECT zone_id, hour, sum(p)::BIGINT AS pickups, sum(d)::BIGINT AS dropoffs FROM e GROUP BY 1, 2)
SELECT c.zone_id, c.hour, z.zone, pickups, dropoffs, dropoffs - pickups AS net,
       (sum(dropoffs - pickups) OVER (PARTITION BY c.zone_id ORDER BY c.hour))::BIGINT AS running_net
FROM c LEFT JOIN taxi_zones z ON z.locationid = c.zone_id
"""


# ---------------------------------------------------------------------------
# Zone list as CSV, and the whole trip job
# ---------------------------------------------------------------------------

def cabs_on_road(trips: DataFrame) -> DataFrame:
    """Per UTC hour: the most trips under way at one moment, the first such moment, and the mean.

    A trip is under way from its pickup up to, not including, its drop-off. It is cut at
    full hours. Only the sum of all pickups and drop-offs at a moment goes into the
    running count, which is taken minute by minute, so a busy hour is spread over many tasks.
    """
    first, last = utc_hour_start(F.col(PICKUP)), utc_hour_start(F.col(DROPOFF))
    hour = F.explode(F.sequence(first, last, F.expr("interval 1 hour")))
    pieces = trips.where(F.col(DROPOFF) > F.col(PICKUP)).select(F.unix_micros(PICKUP).alias("start"), F.unix_micros(DROPOFF).alias("stop"), hour.alias("hour"))
    opens = F.unix_micros("hour")
    pieces = pieces.select("hour", F.greatest("start", opens).alias("start"), F.least("stop", opens + HOUR_MICROS).alias("stop")).where("start < stop")
    moves = F.explode(F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("change"), (F.col("stop") - F.col("start")).alias("micros")),
        F.struct(F.col("stop").alias("moment"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("micros")),
    ))
    moments = pieces.select("hour", moves.alias("move")).groupBy("hour", "move.moment").agg(
        F.sum("move.change").alias("change"), F.sum("move.micros").alias("micros")
    )
    moments = moments.withColumn("_minute", F.floor(F.col("moment") / 60_000_000))
    counted = running_total(moments, ["hour"], "_minute", [("moment", True)], {"cabs": F.col("change")})
    peak = F.min(F.struct((-F.col("cabs")).alias("n"), "moment"))
    hours = counted.groupBy("hour").agg(peak.alias("peak"), (F.sum("micros") / HOUR_MICROS).alias("mean_cabs"))
    return hours.select("hour", (-F.col("peak.n")).alias("peak_cabs"), F.timestamp_micros("peak.moment").alias("peak_time"), "mean_cabs")


HOUR_MICROS = 3_600_000_000


def cabs_on_road_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cabs carry passengers in each hour, at the peak and on average."""
    clean, _ = quarantine_trips(load_trips(spark, data_dir), load_zones(spark, data_dir))
    return cabs_on_road(clean)


CABS_ON_ROAD_SQL = f"""
WITH t AS (
  SELECT epoch_us({PICKUP}) AS a, epoch_us({DROPOFF}) AS b FROM taxi_trips
  WHERE {PICKUP} >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND {PICKUP} < TIMESTAMPTZ '2024-03-11 00:00:00+00'
    AND {_secs_sql()} > 0 AND {_secs_sql()} <= 86400
    AND pulocationid IN (SELECT locationid FROM taxi_zones) AND dolocationid IN (SELECT locationid FROM taxi_zones)),
p AS (SELECT unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h, a, b FROM t),
q AS (SELECT h, greatest(a, h * 3600000000) AS a, least(b, (h + 1) * 3600000000) AS b FROM p),
m AS (SELECT h, a AS moment, 1 AS d FROM q UNION ALL SELECT h, b, -1 FROM q),
n AS (SELECT h, moment, sum(sum(d)) OVER (PARTITION BY h ORDER BY moment) AS cabs FROM m GROUP BY h, moment),
k AS (SELECT h, max(cabs) AS peak FROM n GROUP BY h)
SELECT to_timestamp(k.h * 3600) AS hour, k.peak::BIGINT AS peak_cabs,
       (SELECT make_timestamptz(min(n.moment)) FROM n WHERE n.h = k.h AND n.cabs = k.peak) AS peak_time,
       (SELECT sum(q.b - q.a) / 3600000000.0 FROM q WHERE q.h = k.h)::DOUBLE AS mean_cabs
FROM k
"""


def zone_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone list as a CSV with a header and read it back with
    type inference; literal ``NA``/``N/A``/``Unknown`` stay text."""
    use_utc(spark)
    path = f"{work_dir(spark, 'zone_csv')}/zones"
    csv_sink(load_zones(spark, data_dir), path, single_file=True)
    return csv_scan(spark, path, infer=True).select("locationid", "borough", "zone", "service_zone")


ZONE_LIST_SCAN_SQL = "SELECT locationid, borough, zone, service_zone FROM taxi_zones"


def trip_reports(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """All five trip reports from one pass over the trips.

    Each trip emits one (report, key) row per report via ``stack``; a single
    aggregation then counts every report at once (combined map-side, so the
    shuffle carries one row per key and task). Zone names are attached to
    the two zone reports only.
    """
    keyed = trips.select(
        F.col("pulocationid").cast("long").alias("pu"),
        F.col("dolocationid").cast("long").alias("do"),
        utc_hour(F.col(PICKUP)).cast("long").alias("ph"),
        utc_hour(F.col(DROPOFF)).cast("long").alias("dh"),
        trip_bucket().alias("b"),
    )
    stacked = keyed.select(
        F.inline(F.array(
            F.struct(F.lit("pickup_zone").alias("report"), F.col("pu").alias("key")),
            F.struct(F.lit("dropoff_zone").alias("report"), F.col("do").alias("key")),
            F.struct(F.lit("pickup_hour").alias("report"), F.col("ph").alias("key")),
            F.struct(F.lit("dropoff_hour").alias("report"), F.col("dh").alias("key")),
            F.struct(F.lit("duration_bucket").alias("report"), F.col("b").alias("key")),
        ))
    )
    counts = stacked.groupBy("report", "key").agg(F.count(F.lit(1)).alias("trips"))
    names = zones.select(F.col("locationid").cast("long").alias("key"), F.col("zone").alias("_zone"))
    labelled = counts.join(names, "key", "left")
    label = F.when(F.col("report").isin("pickup_zone", "dropoff_zone"), F.col("_zone"))
    return labelled.select("report", "key", label.alias("label"), "trips")


TRIP_REPORT_SCHEMA = "key bigint, label string, trips bigint, report string"


def run_trip_job(spark: SparkSession, trips_path: str, zones_path: str, out_path: str) -> DataFrame:
    """Read trips (Parquet) and the zone list (CSV) with declared types,
    compute every report from one read, and write each report busiest first
    into its own ``report=...`` directory. Returns the written reports."""
    use_utc(spark)
    trips = spark.read.schema(TRIP_SCHEMA).parquet(trips_path)
    zones = csv_scan(spark, zones_path, schema=ZONE_SCHEMA)
    reports = trip_reports(trips, zones)
    (
        reports.repartition("report")
        .sortWithinPartitions(F.col("trips").desc(), F.col("key").asc())
        .write.mode("overwrite").partitionBy("report").parquet(out_path)
    )
    return spark.read.schema(TRIP_REPORT_SCHEMA).parquet(out_path).select("report", "key", "label", "trips")


def trip_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the zone list as CSV, compute every trip report from one read and write each;
    returns the written reports."""
    base = work_dir(spark, "trip_job")
    csv_sink(load_zones(spark, data_dir), f"{base}/zones", single_file=True)
    trips_path = f"{data_dir}/taxi_trips.parquet"
    return run_trip_job(spark, trips_path, f"{base}/zones", f"{base}/reports")


TRIP_ANALYTICS_JOB_SQL = f"""
WITH k AS (
  SELECT pulocationid::BIGINT AS pu, dolocationid::BIGINT AS do_,
         {_hour_sql(PICKUP)}::BIGINT AS ph, {_hour_sql(DROPOFF)}::BIGINT AS dh,
         {_bucket_sql()}::BIGINT AS b FROM taxi_trips),
r AS (
  SELECT 'pickup_zone' AS report, pu AS key FROM k UNION ALL
  SELECT 'dropoff_zone', do_ FROM k UNION ALL
  SELECT 'pickup_hour', ph FROM k UNION ALL
  SELECT 'dropoff_hour', dh FROM k UNION ALL
  SELECT 'duration_bucket', b FROM k),
c AS (SELECT report, key, count(*)::BIGINT AS trips FROM r GROUP BY 1, 2)
SELECT c.report, c.key,
       CASE WHEN c.report IN ('pickup_zone', 'dropoff_zone') THEN z.zone END AS label, c.trips
FROM c LEFT JOIN taxi_zones z ON z.locationid = c.key
"""


# ---------------------------------------------------------------------------
# Trip-duration model
# ---------------------------------------------------------------------------

# Durations beyond these shares of all trips (clock errors, forgotten meters)
# count as the duration at that share.
OUTER_SHARES = (0.01, 0.99)
MODEL_LEVELS = [
    ("zones", ["pulocationid"]),
    ("pairs", ["pulocationid", "dolocationid"]),
    ("cells", ["pulocationid", "dolocationid", "hour"]),
]


def _prior_weight(groups: DataFrame) -> float | None:
    """Empirical-Bayes pseudo-count ``sigma2 / tau2`` for one level, from its
    groups' (n, s, q, parent) where ``parent`` is the level above's estimate.
    ``None`` when the groups vary no more than chance (use the parent)."""
    r = groups.agg(
        F.sum("n").alias("N"),
        F.count(F.lit(1)).alias("G"),
        F.sum(F.col("q") - F.col("s") * F.col("s") / F.col("n")).alias("within"),
        F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - F.col("parent"), 2)).alias("between"),
    ).first()
    if r is None or r.N is None or r.N <= r.G:
        return None
    sigma2 = max(r.within / (r.N - r.G), 0.0)
    tau2 = r.between / r.N - sigma2 * r.G / r.N
    if tau2 <= 0:
        return None
    return sigma2 / tau2


def fit_duration_model(trips: DataFrame) -> dict[str, DataFrame]:
    """Learn expected duration per (pickup zone, drop-off zone, pickup hour).

    One aggregation over the trips gives count, total and total of squares
    per cell; the coarser levels (pickup zone, zone pair) are rolled up from
    the cells, not from the trips, so every table is bounded by the number
    of zone ids. Each level's mean is shrunk towards the level above with an
    empirical-Bayes weight: ``(s + m * parent) / (n + m)`` where ``m`` is the
    within-group variance over the between-group variance of that level; a
    level whose groups differ no more than chance falls back to its parent.

    Every trip counts. So that a few absurd durations don't decide a mean, the
    outermost ones are drawn in to the ``OUTER_SHARES`` quantiles of all trips.
    """
    checkpoint_root(trips.sparkSession)
    seconds = trip_seconds().cast("double")
    low, high = trips.agg(approx_quantiles(seconds, OUTER_SHARES)).first()[0] or (0.0, 0.0)
    d = F.greatest(F.least(seconds, F.lit(high)), F.lit(low))
    cells = trips.groupBy(
        "pulocationid", "dolocationid", utc_hour(F.col(PICKUP)).alias("hour")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum(d).alias("s"), F.sum(d * d).alias("q"))
    cells = cells.checkpoint(eager=True)
    overall = cells.agg((F.sum("s") / F.sum("n")).alias("estimate"))
    model: dict[str, DataFrame] = {"overall": overall}
    parent = overall.first()["estimate"]
    parent_table, parent_keys = None, []
    for name, keys in MODEL_LEVELS:
        groups = cells.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("q").alias("q"))
        if parent_table is None:
            groups = groups.withColumn("parent", F.lit(parent))
        else:
            groups = groups.join(parent_table.withColumnRenamed("estimate", "parent"), parent_keys)
        weight = _prior_weight(groups)
        if weight is None:
            estimate = F.col("parent")
        else:
            estimate = (F.col("s") + F.lit(weight) * F.col("parent")) / (F.col("n") + F.lit(weight))
        table = groups.select(*keys, estimate.alias("estimate")).checkpoint(eager=True)
        model[name] = table
        parent_table, parent_keys = table, keys
    return model


def predict_durations(trips: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Every trip with its actual and predicted duration (seconds): the
    estimate of the most specific level that has seen its cell."""
    keyed = trips.withColumn("hour", utc_hour(F.col(PICKUP)))
    scored = (
        keyed.join(model["cells"].withColumnRenamed("estimate", "p3"), ["pulocationid", "dolocationid", "hour"], "left")
        .join(model["pairs"].withColumnRenamed("estimate", "p2"), ["pulocationid", "dolocationid"], "left")
        .join(model["zones"].withColumnRenamed("estimate", "p1"), ["pulocationid"], "left")
    )
    predicted = F.coalesce("p3", "p2", "p1", F.lit(model["overall"].first()["estimate"]))
    return scored.select(
        *TRIP_COLUMNS,
        trip_seconds().alias("duration_secs"),
        predicted.alias("predicted_duration_secs"),
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the duration model on the trips and score every trip."""
    trips = load_trips(spark, data_dir)
    return predict_durations(trips, fit_duration_model(trips))


def quarantine_summary(bad: DataFrame) -> DataFrame:
    """Quarantined trips per UTC pickup day and reason, with their share of
    that day's quarantined trips: a daily data-quality monitor."""
    counts = bad.groupBy(utc_date(F.col(PICKUP)).alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("trips")
    )
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("day"))
    return counts.withColumn("share", share)


def trip_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined trips per UTC pickup day and reason, with each reason's share."""
    _clean, bad = quarantine_trips(load_trips(spark, data_dir), load_zones(spark, data_dir))
    return quarantine_summary(bad)


TRIP_QUARANTINE_SUMMARY_SQL = f"""
WITH q AS ({TRIP_VALIDATION_QUARANTINE_SQL}),
c AS (SELECT CAST({PICKUP} AT TIME ZONE 'UTC' AS DATE) AS day, reason, count(*)::BIGINT AS trips
      FROM q GROUP BY 1, 2)
SELECT day, reason, trips, trips::DOUBLE / sum(trips) OVER (PARTITION BY day) AS share FROM c
"""
