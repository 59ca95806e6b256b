"""Consent analytics over web events.

Raw events arrive as JSON Lines under hourly ``datehour=YYYY-MM-DD-HH``
directories. An event may be delivered several times, in the same hour or a
later one. Every report below works on *kept* events: NULL ids are invalid,
and each id keeps the copy from the earliest hour directory, ties broken by
``datetime, type, domain, user.id, user.country, user.token`` (NULLs first).

An event *has consent* when its token is a JSON object whose
``purposes.enabled`` list has at least one element; vendors do not count.

Each public ``*_job``-style function taking ``(spark, data_dir)`` reads the
stored ``consent_events`` table from ``data_dir``; the DataFrame-level
functions beside them hold the logic and can be reused on any event frame.
SQL constants beside the queries state the same results for DuckDB over the
stored table (named ``consent_events``); the tests compare both.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsmetrics.functions import parse_consent_token, parse_utc_datetime, ratio_half_up, utc_date
from opsmetrics.operators import approx_distinct, approx_quantiles, keep_first, sessionize_by_gap, top_k
from opsmetrics.runtime import checkpoint_root, path_exists, read_table, use_utc, work_dir
from opsmetrics.sources import IdStore, csv_scan, csv_sink, json_scan, json_sink, parquet_sink, partitioned_scan

# Declared schema of a raw event line; datehour comes from the directory name.
EVENT_SCHEMA = (
    "id string, datetime string, domain string, type string, "
    "user struct<id string, country string, token string>, datehour string"
)
FLAT_COLUMNS = ["id", "datetime", "domain", "type", "user_id", "country", "token", "datehour"]
# Which copy of a repeated event is kept: earliest hour directory first.
KEEP_ORDER = ["datehour", "datetime", "type", "domain", "user_id", "country", "token"]
# Event types the metrics count.
PAGEVIEW, CONSENT_ASKED, CONSENT_GIVEN = "pageview", "consent.asked", "consent.given"
METRIC_COLUMNS = [
    "datehour", "domain", "country",
    "pageviews", "pageviews_with_consent",
    "consents_asked", "consents_asked_with_consent",
    "consents_given", "consents_given_with_consent",
    "avg_pageviews_per_user",
]
METRIC_GROUP = METRIC_COLUMNS[:3]


# ---------------------------------------------------------------------------
# Shared steps
# ---------------------------------------------------------------------------

def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw event table."""
    return read_table(spark, data_dir, "consent_events")


def flatten_events(events: DataFrame) -> DataFrame:
    """Lift the ``user`` struct's fields to top-level columns."""
    return events.select(
        "id", "datetime", "domain", "type",
        F.col("user.id").alias("user_id"),
        F.col("user.country").alias("country"),
        F.col("user.token").alias("token"),
        "datehour",
    )


def kept_events(events: DataFrame) -> DataFrame:
    """Valid (non-NULL id) events, one per id, flattened."""
    flat = flatten_events(events).where(F.col("id").isNotNull())
    return keep_first(flat, ["id"], KEEP_ORDER)


def datehour_start(datehour: Column) -> Column:
    """Start of the hour named by a ``YYYY-MM-DD-HH`` directory label (UTC)."""
    return F.try_to_timestamp(F.concat(datehour, F.lit("Z")), F.lit("yyyy-MM-dd-HHX"))


def event_counts() -> list[Column]:
    """How many pageviews, questions and consents, each also with consent only. They add up."""
    has_consent = parse_consent_token(F.col("token")).has_consent
    typ = F.col("type")
    counts = []
    for kind, name in ((PAGEVIEW, "pageviews"), (CONSENT_ASKED, "consents_asked"), (CONSENT_GIVEN, "consents_given")):
        counts += [F.count_if(typ == kind).alias(name), F.count_if((typ == kind) & has_consent).alias(f"{name}_with_consent")]
    return counts


def hourly_consent_metrics(kept: DataFrame) -> DataFrame:
    """Per (datehour, domain, country): pageview / consent.asked /
    consent.given counts, each also restricted to events with consent, and
    pageviews per distinct user (rounded half up to 2 places)."""
    return _with_average(kept.groupBy(*METRIC_GROUP).agg(*event_counts(), F.count_distinct("user_id").alias("users")))


def _with_average(counted: DataFrame) -> DataFrame:
    avg = ratio_half_up(F.col("pageviews"), F.col("users"), 2).alias("avg_pageviews_per_user")
    return counted.select(*METRIC_COLUMNS[:-1], avg)


def read_raw_events(spark: SparkSession, raw_path: str) -> DataFrame:
    """Raw JSON Lines hour directories under the declared nested schema."""
    use_utc(spark)
    return json_scan(spark, raw_path, EVENT_SCHEMA)


def by_hour_layout(events: DataFrame) -> DataFrame:
    """Arrange rows for an hour-partitioned write: an hour's rows come together (few
    files per hour directory), and a busy hour is split across tasks by its size. The
    rows are computed once; ranges would need a pass before, to find their bounds."""
    return events.hint("rebalance", "datehour")


def land_raw_events(events: DataFrame, raw_path: str) -> None:
    """Write events as compressed JSON Lines in ``datehour=...`` directories, the
    layout the raw-event jobs consume."""
    json_sink(by_hour_layout(events), raw_path, partition_by=["datehour"], compression="gzip")


# ---------------------------------------------------------------------------
# The metrics job
# ---------------------------------------------------------------------------

def run_consent_metrics(spark: SparkSession, raw_path: str, out_path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw hour directories, drop NULL ids, deduplicate across all hours,
    and replace the metrics at ``out_path``: a Parquet table, or with ``fmt='csv'``
    one CSV file with a header. Returns them as written."""
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"metrics can be written as parquet or csv, not {fmt!r}")
    metrics = hourly_consent_metrics(kept_events(read_raw_events(spark, raw_path))).select(*METRIC_COLUMNS)
    if fmt == "csv":
        csv_sink(metrics, out_path, single_file=True)
        return csv_scan(spark, out_path, schema=metrics.schema)
    parquet_sink(metrics, out_path)
    return spark.read.parquet(out_path)


def consent_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly consent metrics per domain and country, from raw JSON hours to
    a Parquet table; returns the table as written."""
    base = work_dir(spark, "consent_metrics")
    land_raw_events(load_events(spark, data_dir), f"{base}/raw")
    return run_consent_metrics(spark, f"{base}/raw", f"{base}/metrics")


def consent_metrics_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same metrics as one CSV file, for tools that can't read Parquet."""
    base = work_dir(spark, "consent_metrics_csv")
    land_raw_events(load_events(spark, data_dir), f"{base}/raw")
    return run_consent_metrics(spark, f"{base}/raw", f"{base}/metrics", fmt="csv")


KEPT_EVENTS_SQL = """
kept AS (
  SELECT id, datetime, domain, type, user_id, country, token, datehour,
         CASE WHEN json_valid(token) THEN token END AS tj
  FROM (
    SELECT id, datetime, domain, type,
           struct_extract("user", 'id') AS user_id,
           struct_extract("user", 'country') AS country,
           struct_extract("user", 'token') AS token,
           datehour,
           row_number() OVER (
             PARTITION BY id
             ORDER BY datehour NULLS FIRST, datetime NULLS FIRST, type NULLS FIRST,
                      domain NULLS FIRST, struct_extract("user", 'id') NULLS FIRST,
                      struct_extract("user", 'country') NULLS FIRST,
                      struct_extract("user", 'token') NULLS FIRST) AS rn
    FROM consent_events
    WHERE id IS NOT NULL)
  WHERE rn = 1)"""

# Token tests over the validated JSON column ``tj`` (NULL when not JSON).
TOKEN_IS_OBJECT_SQL = "coalesce(json_type(tj) = 'OBJECT', false)"
PURPOSES_ENABLED_SQL = (
    "CASE WHEN json_type(tj) = 'OBJECT' AND json_type(tj, '$.purposes.enabled') = 'ARRAY' "
    "THEN json_array_length(tj, '$.purposes.enabled') ELSE 0 END"
)
VENDORS_ENABLED_SQL = (
    "CASE WHEN json_type(tj) = 'OBJECT' AND json_type(tj, '$.vendors.enabled') = 'ARRAY' "
    "THEN json_array_length(tj, '$.vendors.enabled') ELSE 0 END"
)
HAS_CONSENT_SQL = f"({PURPOSES_ENABLED_SQL} > 0)"
PARSED_DATETIME_SQL = (
    "coalesce("
    "CASE WHEN regexp_full_match(datetime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') "
    "THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END, "
    "CASE WHEN regexp_full_match(datetime, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z') "
    "THEN try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ') END)"
)

CONSENT_METRICS_SQL = f"""
WITH {KEPT_EVENTS_SQL},
g AS (
  SELECT datehour, domain, country,
         count(*) FILTER (WHERE type = 'pageview') AS pageviews,
         count(*) FILTER (WHERE type = 'pageview' AND {HAS_CONSENT_SQL}) AS pageviews_with_consent,
         count(*) FILTER (WHERE type = 'consent.asked') AS consents_asked,
         count(*) FILTER (WHERE type = 'consent.asked' AND {HAS_CONSENT_SQL}) AS consents_asked_with_consent,
         count(*) FILTER (WHERE type = 'consent.given') AS consents_given,
         count(*) FILTER (WHERE type = 'consent.given' AND {HAS_CONSENT_SQL}) AS consents_given_with_consent,
         count(DISTINCT user_id) AS users
  FROM kept GROUP BY datehour, domain, country)
SELECT datehour, domain, country,
       pageviews::BIGINT AS pageviews, pageviews_with_consent::BIGINT AS pageviews_with_consent,
       consents_asked::BIGINT AS consents_asked,
       consents_asked_with_consent::BIGINT AS consents_asked_with_consent,
       consents_given::BIGINT AS consents_given,
       consents_given_with_consent::BIGINT AS consents_given_with_consent,
       CASE WHEN users > 0 THEN ((200 * pageviews + users) // (2 * users)) / 100.0 END::DOUBLE
         AS avg_pageviews_per_user
FROM g
"""


# ---------------------------------------------------------------------------
# The legacy hourly output, kept for reconciliation
# ---------------------------------------------------------------------------

def event_volume_metrics(events: DataFrame) -> DataFrame:
    """The legacy hourly output: events deduplicated by id (all NULL ids
    being one id), then per (datehour, domain, country) three columns that
    each hold the group's event count, and the pageview share of events.

    The legacy job counted 0/1 indicators that are never NULL, so every count
    equals the group size; this keeps that result for comparison.
    """
    kept = keep_first(flatten_events(events), ["id"], KEEP_ORDER)
    grouped = kept.groupBy("datehour", "domain", "country").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("type") == PAGEVIEW).alias("_pageviews"),
    )
    return grouped.select(
        "datehour", "domain", "country",
        F.col("_rows").alias("pageviews"),
        F.col("_rows").alias("consents_asked"),
        F.col("_rows").alias("consents_given"),
        ratio_half_up(F.col("_pageviews"), F.col("_rows"), 2).alias("avg_pageviews_per_user"),
    )


def event_volume_metrics_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy hourly event volumes and pageview share per domain and country."""
    return event_volume_metrics(load_events(spark, data_dir))


EVENT_VOLUME_METRICS_SQL = """
WITH kept AS (
  SELECT * FROM (
    SELECT id, type, domain, struct_extract("user", 'country') AS country, datehour,
           row_number() OVER (
             PARTITION BY id
             ORDER BY datehour NULLS FIRST, datetime NULLS FIRST, type NULLS FIRST,
                      domain NULLS FIRST, struct_extract("user", 'id') NULLS FIRST,
                      struct_extract("user", 'country') NULLS FIRST,
                      struct_extract("user", 'token') NULLS FIRST) AS rn
    FROM consent_events)
  WHERE rn = 1)
SELECT datehour, domain, country,
       count(*)::BIGINT AS pageviews, count(*)::BIGINT AS consents_asked,
       count(*)::BIGINT AS consents_given,
       ((200 * count(*) FILTER (WHERE type = 'pageview') + count(*)) // (2 * count(*))) / 100.0
         AS avg_pageviews_per_user
FROM kept GROUP BY datehour, domain, country
"""


# ---------------------------------------------------------------------------
# Deduplication, validation, token decoding
# ---------------------------------------------------------------------------

def dedup_with_copies(events: DataFrame) -> DataFrame:
    """One row per non-NULL id, the kept copy, with the number of copies."""
    flat = flatten_events(events).where(F.col("id").isNotNull())
    return keep_first(flat, ["id"], KEEP_ORDER, count_col="copies").select(*FLAT_COLUMNS, "copies")


def consent_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id, the earliest-delivered copy, with the number of copies."""
    return dedup_with_copies(load_events(spark, data_dir))


CONSENT_EVENT_DEDUP_SQL = """
SELECT id, datetime, domain, type, user_id, country, token, datehour, copies FROM (
  SELECT id, datetime, domain, type,
         struct_extract("user", 'id') AS user_id,
         struct_extract("user", 'country') AS country,
         struct_extract("user", 'token') AS token, datehour,
         count(*) OVER (PARTITION BY id)::BIGINT AS copies,
         row_number() OVER (
           PARTITION BY id
           ORDER BY datehour NULLS FIRST, datetime NULLS FIRST, type NULLS FIRST,
                    domain NULLS FIRST, struct_extract("user", 'id') NULLS FIRST,
                    struct_extract("user", 'country') NULLS FIRST,
                    struct_extract("user", 'token') NULLS FIRST) AS rn
  FROM consent_events WHERE id IS NOT NULL)
WHERE rn = 1
"""


def quarantine_reason(events: DataFrame) -> Column:
    """The first failed check of a raw event, NULL when it passes them all."""
    return (
        F.when(F.col("id").isNull(), "missing_id")
        .when(parse_utc_datetime(F.col("datetime")).isNull(), "bad_datetime")
        .when(F.col("type").isNull(), "missing_type")
        .when(F.col("user").isNull() | F.col("user.id").isNull(), "missing_user")
    )


def split_quarantine(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid events, quarantined rows with their reason). Both come from one
    derived column; write the quarantine before consuming the valid side."""
    checked = events.withColumn("_reason", quarantine_reason(events))
    valid = checked.where(F.col("_reason").isNull()).drop("_reason")
    bad = checked.where(F.col("_reason").isNotNull()).select(
        "id", "datetime", "type", F.col("user.id").alias("user_id"), "datehour",
        F.col("_reason").alias("reason"),
    )
    return valid, bad


def run_validated_metrics(
    spark: SparkSession, events: DataFrame, quarantine_path: str, metrics_path: str
) -> DataFrame:
    """Write events failing validation to their own table, compute the hourly
    metrics from the events that pass every check only, and write them too.
    Returns the quarantine table as written."""
    valid, bad = split_quarantine(events)
    parquet_sink(bad, quarantine_path)
    parquet_sink(hourly_consent_metrics(kept_events(valid)), metrics_path)
    return spark.read.parquet(quarantine_path)


def consent_event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid events and build the metrics from the rest;
    returns the quarantined rows."""
    base = work_dir(spark, "consent_quarantine")
    return run_validated_metrics(spark, load_events(spark, data_dir), f"{base}/quarantine", f"{base}/metrics")


CONSENT_EVENT_QUARANTINE_SQL = f"""
SELECT id, datetime, type, struct_extract("user", 'id') AS user_id, datehour,
       CASE WHEN id IS NULL THEN 'missing_id'
            WHEN {PARSED_DATETIME_SQL} IS NULL THEN 'bad_datetime'
            WHEN type IS NULL THEN 'missing_type'
            WHEN "user" IS NULL OR struct_extract("user", 'id') IS NULL THEN 'missing_user'
       END AS reason
FROM consent_events
WHERE id IS NULL OR {PARSED_DATETIME_SQL} IS NULL OR type IS NULL
   OR "user" IS NULL OR struct_extract("user", 'id') IS NULL
"""


def token_flags(kept: DataFrame) -> DataFrame:
    """Per kept event: whether the token is a JSON object, the number of
    enabled purposes and vendors, and the consent flag."""
    tok = parse_consent_token(F.col("token"))
    return kept.select(
        "id",
        tok.is_object.alias("token_parsed"),
        tok.purposes_enabled.cast("int").alias("purposes_enabled"),
        tok.vendors_enabled.cast("int").alias("vendors_enabled"),
        tok.has_consent.alias("has_consent"),
    )


def consent_token_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per kept event: token validity, enabled purposes and vendors, and the consent flag."""
    return token_flags(kept_events(load_events(spark, data_dir)))


CONSENT_TOKEN_FLAGS_SQL = f"""
WITH {KEPT_EVENTS_SQL}
SELECT id, {TOKEN_IS_OBJECT_SQL} AS token_parsed,
       ({PURPOSES_ENABLED_SQL})::INTEGER AS purposes_enabled,
       ({VENDORS_ENABLED_SQL})::INTEGER AS vendors_enabled,
       {HAS_CONSENT_SQL} AS has_consent
FROM kept
"""


# ---------------------------------------------------------------------------
# Arrival and rate reports
# ---------------------------------------------------------------------------

def arrival_lag_histogram(events: DataFrame) -> DataFrame:
    """Rows per whole-hour lag between an event's own hour and the hour
    directory it arrived in (rows with an unparsable time left out)."""
    event_secs = F.unix_seconds(parse_utc_datetime(F.col("datetime")))
    dir_secs = F.unix_seconds(datehour_start(F.col("datehour")))
    lag = (F.floor(dir_secs / 3600) - F.floor(event_secs / 3600)).alias("lag_hours")
    return (
        events.select(lag)
        .where(F.col("lag_hours").isNotNull())
        .groupBy("lag_hours")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def late_event_lag_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per whole-hour lag between an event's hour and its hour directory."""
    return arrival_lag_histogram(load_events(spark, data_dir))


LATE_EVENT_LAG_HISTOGRAM_SQL = f"""
SELECT lag_hours, count(*)::BIGINT AS rows FROM (
  SELECT ((epoch(strptime(datehour, '%Y-%m-%d-%H'))::BIGINT // 3600)
          - (epoch({PARSED_DATETIME_SQL})::BIGINT // 3600))::BIGINT AS lag_hours
  FROM consent_events)
WHERE lag_hours IS NOT NULL
GROUP BY lag_hours
"""


def daily_consent_rate(kept: DataFrame) -> DataFrame:
    """Per day (of the hour directory) and normalised country: kept events,
    those with consent, and the consent share."""
    tok = parse_consent_token(F.col("token"))
    grouped = kept.groupBy(
        utc_date(datehour_start(F.col("datehour"))).alias("day"),
        F.upper(F.trim(F.col("country"))).alias("country"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(tok.has_consent).alias("consented"),
    )
    return grouped.withColumn("consent_rate", F.col("consented") / F.col("events"))


def daily_consent_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and normalised country: kept events, events with consent and the share."""
    return daily_consent_rate(kept_events(load_events(spark, data_dir)))


DAILY_CONSENT_RATE_SQL = f"""
WITH {KEPT_EVENTS_SQL}
SELECT CAST(strptime(datehour, '%Y-%m-%d-%H') AS DATE) AS day,
       upper(trim(country)) AS country,
       count(*)::BIGINT AS events,
       count(*) FILTER (WHERE {HAS_CONSENT_SQL})::BIGINT AS consented,
       (count(*) FILTER (WHERE {HAS_CONSENT_SQL}))::DOUBLE / count(*) AS consent_rate
FROM kept GROUP BY 1, 2
"""


def _enable_counts(kept: DataFrame, which: str, out: str) -> DataFrame:
    tok = parse_consent_token(F.col("token"))
    items = tok.purposes_list if which == "purposes" else tok.vendors_list
    distinct_items = F.array_distinct(F.filter(items, lambda x: x.isNotNull()))
    exploded = kept.select("user_id", F.explode(distinct_items).alias(out))
    return exploded.groupBy(out).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
    )


def purpose_counts(kept: DataFrame) -> DataFrame:
    """Per purpose string: kept events enabling it and their distinct users."""
    return _enable_counts(kept, "purposes", "purpose")


def vendor_counts(kept: DataFrame) -> DataFrame:
    """Per vendor string: kept events enabling it and their distinct users."""
    return _enable_counts(kept, "vendors", "vendor")


def purpose_enable_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consent purpose: kept events enabling it and their distinct users."""
    return purpose_counts(kept_events(load_events(spark, data_dir)))


def vendor_enable_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vendor: kept events enabling it and their distinct users."""
    return vendor_counts(kept_events(load_events(spark, data_dir)))


def _enable_counts_sql(path: str, out: str) -> str:
    return f"""
WITH {KEPT_EVENTS_SQL},
items AS (
  SELECT DISTINCT id, user_id, unnest(json_extract_string(tj, '$.{path}.enabled[*]')) AS {out}
  FROM kept
  WHERE json_type(tj) = 'OBJECT' AND json_type(tj, '$.{path}.enabled') = 'ARRAY')
SELECT {out}, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM items WHERE {out} IS NOT NULL GROUP BY {out}
"""


PURPOSE_ENABLE_COUNTS_SQL = _enable_counts_sql("purposes", "purpose")
VENDOR_ENABLE_COUNTS_SQL = _enable_counts_sql("vendors", "vendor")


# ---------------------------------------------------------------------------
# Dashboards: approximate distinct users and quantiles, top lists
# ---------------------------------------------------------------------------

def hourly_distinct_users(events: DataFrame) -> DataFrame:
    """Estimated distinct users per hour directory and domain (raw rows;
    repeats do not change a distinct count)."""
    rows = events.select("datehour", "domain", F.col("user.id").alias("user_id"))
    return (
        rows.where(F.col("user_id").isNotNull())
        .groupBy("datehour", "domain")
        .agg(approx_distinct(F.col("user_id")).alias("users"))
    )


def distinct_users_per_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per hour directory and domain."""
    return hourly_distinct_users(load_events(spark, data_dir))


def top_pageview_domains(kept: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` domains with most kept pageviews, ranked 1..k."""
    counts = (
        kept.where((F.col("type") == PAGEVIEW) & F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("pageviews"))
    )
    ranked = top_k(counts, [F.col("pageviews").desc(), F.col("domain").asc()], k, "rank")
    return ranked.select("rank", "domain", "pageviews")


def top_domains_by_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten domains with the most kept pageviews."""
    return top_pageview_domains(kept_events(load_events(spark, data_dir)))


TOP_DOMAINS_BY_PAGEVIEWS_SQL = f"""
WITH {KEPT_EVENTS_SQL},
c AS (SELECT domain, count(*)::BIGINT AS pageviews FROM kept
      WHERE type = 'pageview' AND domain IS NOT NULL GROUP BY domain)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY pageviews DESC, domain ASC)::INTEGER AS rank, domain, pageviews
  FROM c)
WHERE rank <= 10
"""


def top_event_users(kept: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most kept events and their share of all kept
    events that carry a user id."""
    with_user = kept.where(F.col("user_id").isNotNull())
    counts = with_user.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))
    total = with_user.agg(F.count(F.lit(1))).scalar()
    ranked = top_k(counts, [F.col("events").desc(), F.col("user_id").asc()], k, "rank")
    return ranked.select("rank", "user_id", "events", (F.col("events") / total).alias("share"))


def top_users_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most kept events and their share of all events."""
    return top_event_users(kept_events(load_events(spark, data_dir)))


TOP_USERS_BY_EVENTS_SQL = f"""
WITH {KEPT_EVENTS_SQL},
c AS (SELECT user_id, count(*)::BIGINT AS events FROM kept WHERE user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT sum(events) AS total FROM c)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY events DESC, user_id ASC)::INTEGER AS rank, user_id, events,
         events::DOUBLE / (SELECT total FROM t) AS share
  FROM c)
WHERE rank <= 10
"""


def pageview_quantiles(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per domain: users with pageviews there, and approximate median and
    90th percentile of pageviews per such user."""
    per_user = (
        kept.where((F.col("type") == PAGEVIEW) & F.col("domain").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("domain", "user_id")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    q = approx_quantiles(F.col("c"), [0.5, 0.9], accuracy)
    return per_user.groupBy("domain").agg(F.count(F.lit(1)).alias("users"), q.alias("_q")).select(
        "domain", "users",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def pageviews_per_user_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain: users with pageviews and approximate median and 90th percentile of pageviews
    per user."""
    return pageview_quantiles(kept_events(load_events(spark, data_dir)))


# ---------------------------------------------------------------------------
# Sessions and conversion
# ---------------------------------------------------------------------------

SESSION_GAP_SECONDS = 1800


def consent_sessions(kept: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user, sessions split by more than ``gap`` idle seconds, with event
    and pageview counts and whether any event carried consent."""
    tok = parse_consent_token(F.col("token"))
    timed = kept.select(
        "user_id", "type",
        F.unix_seconds(parse_utc_datetime(F.col("datetime"))).alias("t"),
        tok.has_consent.alias("has_consent"),
    ).where(F.col("user_id").isNotNull() & F.col("t").isNotNull())
    sessions = sessionize_by_gap(
        timed, ["user_id"], F.col("t"), gap,
        sums={"pageviews": (F.col("type") == PAGEVIEW).cast("long")},
        any_true={"consented": F.col("has_consent")},
    )
    return sessions.select(
        "user_id",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds("session_end").alias("session_end"),
        F.col("events").cast("long").alias("events"),
        F.coalesce(F.col("pageviews"), F.lit(0)).cast("long").alias("pageviews"),
        F.coalesce(F.col("consented"), F.lit(False)).alias("consented"),
    )


def user_consent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, 30-minute-gap sessions with event and pageview counts and the consent flag."""
    return consent_sessions(kept_events(load_events(spark, data_dir)))


USER_CONSENT_SESSIONS_SQL = f"""
WITH {KEPT_EVENTS_SQL},
k AS (SELECT user_id, type, {PARSED_DATETIME_SQL} AS ts, {HAS_CONSENT_SQL} AS has_consent
      FROM kept WHERE user_id IS NOT NULL AND {PARSED_DATETIME_SQL} IS NOT NULL),
b AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                      OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS brk
      FROM k WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts, brk DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM b)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*)::BIGINT AS events,
       (count(*) FILTER (WHERE type = 'pageview'))::BIGINT AS pageviews,
       bool_or(has_consent) AS consented
FROM s GROUP BY user_id, sid
"""


def conversion_by_domain(kept: DataFrame) -> DataFrame:
    """Per domain: users asked for consent, users who gave positive consent,
    and the share of asked users who also consented."""
    tok = parse_consent_token(F.col("token"))
    per_user = (
        kept.where(F.col("user_id").isNotNull())
        .groupBy("domain", "user_id")
        .agg(
            F.bool_or(F.col("type") == CONSENT_ASKED).alias("asked"),
            F.bool_or((F.col("type") == CONSENT_GIVEN) & tok.has_consent).alias("consented"),
        )
    )
    per_domain = per_user.groupBy("domain").agg(
        F.count_if(F.col("asked")).alias("users_asked"),
        F.count_if(F.col("consented")).alias("users_consented"),
        F.count_if(F.col("asked") & F.col("consented")).alias("_both"),
    )
    conversion = F.when(F.col("users_asked") > 0, F.col("_both") / F.col("users_asked"))
    return per_domain.select("domain", "users_asked", "users_consented", conversion.alias("conversion"))


def consent_conversion_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain: users asked, users who consented and the conversion share."""
    return conversion_by_domain(kept_events(load_events(spark, data_dir)))


CONSENT_CONVERSION_SQL = f"""
WITH {KEPT_EVENTS_SQL},
u AS (SELECT domain, user_id,
             coalesce(bool_or(type = 'consent.asked'), false) AS asked,
             coalesce(bool_or(type = 'consent.given' AND {HAS_CONSENT_SQL}), false) AS consented
      FROM kept WHERE user_id IS NOT NULL GROUP BY domain, user_id)
SELECT domain,
       (count(*) FILTER (WHERE asked))::BIGINT AS users_asked,
       (count(*) FILTER (WHERE consented))::BIGINT AS users_consented,
       CASE WHEN count(*) FILTER (WHERE asked) > 0
            THEN (count(*) FILTER (WHERE asked AND consented))::DOUBLE
                 / count(*) FILTER (WHERE asked) END AS conversion
FROM u GROUP BY domain
"""


# ---------------------------------------------------------------------------
# Storage jobs: raw JSON scan, compaction, hour-range reads
# ---------------------------------------------------------------------------

def consent_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the table as JSON Lines hour directories, then read it back under
    the declared nested schema (no inference), ``datehour`` from the
    directory names, user fields flattened."""
    raw = f"{work_dir(spark, 'consent_json')}/raw"
    land_raw_events(load_events(spark, data_dir), raw)
    return flatten_events(read_raw_events(spark, raw))


FLAT_EVENTS_SQL = """
SELECT id, datetime, domain, type,
       struct_extract("user", 'id') AS user_id,
       struct_extract("user", 'country') AS country,
       struct_extract("user", 'token') AS token, datehour
FROM consent_events
"""

COMPACTED_COLUMNS = [
    "id", "event_time", "domain", "type", "user_id", "country", "token", "has_consent", "datehour",
]
COMPACTED_SCHEMA = (
    "id string, event_time timestamp, domain string, type string, user_id string, "
    "country string, token string, has_consent boolean, datehour string"
)


def compact_events(kept: DataFrame) -> DataFrame:
    """Typed, cleaned event rows: parsed UTC time and the consent flag."""
    tok = parse_consent_token(F.col("token"))
    return kept.select(
        "id",
        parse_utc_datetime(F.col("datetime")).alias("event_time"),
        "domain", "type", "user_id", "country", "token",
        tok.has_consent.alias("has_consent"),
        "datehour",
    )


def hours_of(events: DataFrame) -> list[str]:
    """The hours in ``events``: one short text for each hour delivered."""
    return sorted(r[0] for r in events.select("datehour").where("datehour is not null").distinct().collect())


def write_compacted(spark: SparkSession, events: DataFrame, table_path: str) -> DataFrame:
    """Deduplicate and type ``events`` and write them as Parquet partitioned
    by ``datehour``, replacing only the hours present in ``events``.

    An id that the table holds in another hour stays there and isn't added again.
    Each hour also gets one row without an id, so that an hour delivered again
    without valid rows replaces its old ones; the returned table leaves it out.
    """
    hours = hours_of(events)
    compacted = compact_events(kept_events(events))
    table = _read_store(spark, table_path, COMPACTED_SCHEMA)
    if table is not None:
        known = table.where(~F.col("datehour").isin(hours) & F.col("id").isNotNull())
        compacted = compacted.join(known.select("id"), "id", "left_anti")
    marks = spark.createDataFrame([(h,) for h in hours], "datehour string")
    marked = compacted.unionByName(marks, allowMissingColumns=True)
    parquet_sink(by_hour_layout(marked), table_path, partition_by=["datehour"], dynamic=True)
    return spark.read.schema(COMPACTED_SCHEMA).parquet(table_path).select(*COMPACTED_COLUMNS).where("id is not null")


def consent_events_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw events as a deduplicated, typed table partitioned by hour; returns the
    table as written."""
    path = f"{work_dir(spark, 'consent_compaction')}/events"
    return write_compacted(spark, load_events(spark, data_dir), path)


CONSENT_EVENTS_COMPACTION_SQL = f"""
WITH {KEPT_EVENTS_SQL}
SELECT id, {PARSED_DATETIME_SQL} AS event_time, domain, type, user_id, country, token,
       {HAS_CONSENT_SQL} AS has_consent, datehour
FROM kept
"""


def hour_range_events(spark: SparkSession, table_path: str, first: str, last: str) -> DataFrame:
    """Rows of an hour-partitioned event table with ``first <= datehour <=
    last`` (text comparison). The predicate is on the partition column, so
    directories outside the range are never listed into the scan."""
    use_utc(spark)
    where = (F.col("datehour") >= first) & (F.col("datehour") <= last)
    return flatten_events(partitioned_scan(spark, table_path, where, schema=EVENT_SCHEMA))


def consent_events_hour_range(
    spark: SparkSession, data_dir: str, first: str = "2024-03-06-00", last: str = "2024-03-06-23"
) -> DataFrame:
    """One day's hour directories of the raw events, user struct flattened.

    The stored table is first laid out in ``datehour=...`` directories (the
    form raw events arrive in); the read then lists only the directories of
    the requested hours. Where events already sit in hour directories, call
    ``hour_range_events`` on that folder directly."""
    path = f"{work_dir(spark, 'consent_hours')}/events"
    parquet_sink(by_hour_layout(load_events(spark, data_dir)), path, partition_by=["datehour"])
    return hour_range_events(spark, path, first, last)


CONSENT_EVENTS_HOUR_RANGE_SQL = (
    FLAT_EVENTS_SQL + "WHERE datehour >= '2024-03-06-00' AND datehour <= '2024-03-06-23'\n"
)


# ---------------------------------------------------------------------------
# Incremental metrics
# ---------------------------------------------------------------------------

KEPT_SCHEMA = (
    "id string, datetime string, domain string, type string, user_id string, "
    "country string, token string, datehour string"
)
USERS_SCHEMA = "domain string, country string, user_id string"
COUNTS_SCHEMA = "domain string, country string, " + ", ".join(f"{c} bigint" for c in [*METRIC_COLUMNS[3:-1], "users"])
METRICS_SCHEMA = (
    "domain string, country string, pageviews bigint, pageviews_with_consent bigint, "
    "consents_asked bigint, consents_asked_with_consent bigint, consents_given bigint, "
    "consents_given_with_consent bigint, avg_pageviews_per_user double, datehour string"
)


def _read_store(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A stored event table, or None before the first load wrote it."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else None


def merge_load(spark: SparkSession, events: DataFrame, store_path: str, metrics_path: str) -> int:
    """Merge one load of raw events into the metrics table.

    No event is stored, only what later loads need: the ids already counted, in
    buckets; the users seen in each hour, domain and country; and, for each load, its
    counts and how many users it was the first to bring. These add up, so the
    hours that a load touches are brought up to date without their earlier events.

    A load keeps its own first copy of each new id and drops ids that an earlier
    load brought. Only the touched hour partitions of ``metrics_path`` are replaced. A
    load counts as stored only once all is written, so one stopped midway is simply
    redone, and one whose ids are all known changes nothing. Returns the number of
    new events.
    """
    use_utc(spark)
    checkpoint_root(spark)
    ids, counts_path, users_path = IdStore(spark, f"{store_path}/known"), f"{store_path}/counts", f"{store_path}/users"
    loads, load = ids.loads(), uuid.uuid4().hex
    fresh = ids.without_known(kept_events(events), loads).checkpoint(eager=True)
    added = fresh.count()
    if added == 0:
        return 0
    # As literals, so that only the directories of these hours are read.
    touched = F.col("datehour").isin(hours_of(fresh)) | F.col("datehour").isNull()

    def stored(path: str, schema: str, of_loads: list[str]) -> DataFrame:
        return spark.read.schema(f"{schema}, datehour string, load string").parquet(path).where(touched & F.col("load").isin(of_loads))

    def store(rows: DataFrame, path: str) -> None:
        rows.withColumn("load", F.lit(load)).write.mode("append").partitionBy("datehour", "load").parquet(path)

    users = fresh.where("user_id IS NOT NULL").select(*METRIC_GROUP, "user_id", F.lit(True).alias("new"))
    if loads:
        users = users.unionByName(stored(users_path, USERS_SCHEMA, loads).select(*METRIC_GROUP, "user_id", F.lit(False).alias("new")))
    first_seen = users.groupBy(*METRIC_GROUP, "user_id").agg(F.bool_and("new").alias("new")).where("new").drop("new")
    store(first_seen.repartitionByRange("datehour", "user_id"), users_path)
    new_users = stored(users_path, USERS_SCHEMA, [load]).groupBy(*METRIC_GROUP).agg(F.count("*").alias("users"))
    counts = fresh.groupBy(*METRIC_GROUP).agg(*event_counts())
    store(counts.unionByName(new_users, allowMissingColumns=True).repartitionByRange("datehour"), counts_path)

    names = [*METRIC_COLUMNS[3:-1], "users"]
    parts = stored(counts_path, COUNTS_SCHEMA, [*loads, load]).groupBy(*METRIC_GROUP)
    merged = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])
    parquet_sink(_with_average(merged), metrics_path, partition_by=["datehour"], dynamic=True)
    ids.add(fresh, load)
    ids.commit(load)
    return added


def read_metrics_table(spark: SparkSession, metrics_path: str) -> DataFrame:
    """The hour-partitioned metrics table with its columns in report order."""
    return spark.read.schema(METRICS_SCHEMA).parquet(metrics_path).select(*METRIC_COLUMNS)


def consent_metrics_incremental(spark: SparkSession, data_dir: str, split: str = "2024-03-08-00") -> DataFrame:
    """Two loads (hours before ``split``, then the rest), the second load
    repeated once more; returns the merged metrics table."""
    base = work_dir(spark, "consent_incremental")
    store, metrics = f"{base}/counted_events", f"{base}/metrics"
    events = load_events(spark, data_dir)
    first = events.where(F.col("datehour") < split)
    rest = events.where(F.col("datehour") >= split)
    merge_load(spark, first, store, metrics)
    merge_load(spark, rest, store, metrics)
    merge_load(spark, rest, store, metrics)
    return read_metrics_table(spark, metrics)


def quarantine_counts(bad: DataFrame) -> DataFrame:
    """Quarantined raw events per hour directory and reason: a monitor of
    how much each delivery hour loses to validation."""
    return bad.groupBy("datehour", "reason").agg(F.count(F.lit(1)).alias("rows"))


def consent_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined raw events per hour directory and reason."""
    _valid, bad = split_quarantine(load_events(spark, data_dir))
    return quarantine_counts(bad)


CONSENT_QUARANTINE_SUMMARY_SQL = f"""
SELECT datehour, reason, count(*)::BIGINT AS rows FROM ({CONSENT_EVENT_QUARANTINE_SQL}) GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------
# Daily rollup from hourly partial aggregates
# ---------------------------------------------------------------------------

SKETCH_LG_K = 14


def hourly_partials(kept: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per (datehour, domain, country): the six consent counts plus a
    mergeable HyperLogLog sketch of the group's users. Counts add up across
    hours exactly; sketches merge, so days, weeks or any set of hours can be
    rolled up without rereading events."""
    return kept.groupBy(*METRIC_GROUP).agg(*event_counts(), F.hll_sketch_agg(F.col("user_id"), lg_k).alias("users_sketch"))


def daily_rollup(partials: DataFrame) -> DataFrame:
    """Per (UTC day, domain, country): summed counts, estimated distinct users
    from the merged hourly sketches, and pageviews per estimated user."""
    counts = [c for c in METRIC_COLUMNS[3:-1]]
    daily = partials.groupBy(
        utc_date(datehour_start(F.col("datehour"))).alias("day"), "domain", "country"
    ).agg(
        *[F.sum(c).alias(c) for c in counts],
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).alias("users"),
    )
    per_user = F.when(F.col("users") > 0, F.round(F.col("pageviews") / F.col("users"), 2))
    return daily.withColumn("avg_pageviews_per_user", per_user)


def consent_metrics_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily consent metrics per domain and country, rolled up from hourly
    partial aggregates with merged user sketches."""
    return daily_rollup(hourly_partials(kept_events(load_events(spark, data_dir))))


# ---------------------------------------------------------------------------
# Token shapes per hour
# ---------------------------------------------------------------------------

def token_shape(token: Column) -> Column:
    """Shape of a consent token: ``missing`` (NULL), ``empty`` (''),
    ``invalid`` (not a JSON object: truncated, ``null``, other text),
    ``no_purpose_list`` (an object whose ``purposes.enabled`` is absent or not
    a list) or ``complete``."""
    tok = parse_consent_token(token)
    listed = tok.purposes_listed
    return (
        F.when(token.isNull(), "missing")
        .when(token == "", "empty")
        .when(~tok.is_object, "invalid")
        .when(~F.coalesce(listed, F.lit(False)), "no_purpose_list")
        .otherwise("complete")
    )


def token_shapes_by_hour(events: DataFrame) -> DataFrame:
    """Raw rows per hour directory and token shape, with each shape's share
    of the hour: a monitor for collectors that start sending a new form."""
    counts = events.groupBy("datehour", token_shape(F.col("user.token")).alias("shape")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("datehour")))


def consent_token_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event rows per hour directory and consent-token shape."""
    return token_shapes_by_hour(load_events(spark, data_dir))


CONSENT_TOKEN_SHAPES_SQL = """
WITH t AS (
  SELECT datehour, struct_extract("user", 'token') AS token,
         CASE WHEN json_valid(struct_extract("user", 'token')) THEN struct_extract("user", 'token') END AS tj
  FROM consent_events),
s AS (
  SELECT datehour,
         CASE WHEN token IS NULL THEN 'missing'
              WHEN token = '' THEN 'empty'
              WHEN coalesce(json_type(tj) <> 'OBJECT', true) THEN 'invalid'
              WHEN coalesce(json_type(tj, '$.purposes.enabled') <> 'ARRAY', true) THEN 'no_purpose_list'
              ELSE 'complete' END AS shape
  FROM t),
c AS (SELECT datehour, shape, count(*)::BIGINT AS rows FROM s GROUP BY 1, 2)
SELECT datehour, shape, rows, rows::DOUBLE / sum(rows) OVER (PARTITION BY datehour) AS share FROM c
"""
