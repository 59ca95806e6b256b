"""Tables and reports built on consent events: an hour layout for collected
events, the events that analysts may use, each user's consent over time, and one
line per site for its owner.

A user consents while their latest event's token enables at least one purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.functions import datehour_key, parse_consent_token, parse_utc_datetime, utc_hour_start
from opsmetrics.operators.sequences import running_total, with_neighbours
from opsmetrics.plans.consent import (
    CONSENT_ASKED,
    CONSENT_GIVEN,
    EVENT_SCHEMA,
    FLAT_COLUMNS,
    HAS_CONSENT_SQL,
    KEPT_EVENTS_SQL,
    KEPT_SCHEMA,
    PAGEVIEW,
    PARSED_DATETIME_SQL,
    by_hour_layout,
    compact_events,
    flatten_events,
    kept_events,
    land_raw_events,
    load_events,
    read_raw_events,
)
from opsmetrics.runtime import use_utc, work_dir
from opsmetrics.sources import csv_scan, csv_sink, json_lines_scan, parquet_sink


# ---------------------------------------------------------------------------
# Hour layout of collected events
# ---------------------------------------------------------------------------

def file_by_hour(spark: SparkSession, events: DataFrame, raw_path: str) -> DataFrame:
    """Write ``events`` as JSON Lines under the hour they happened in, and read them back.

    The hour comes from ``datetime`` alone. Events without a readable time share a
    directory of their own and come back with a NULL hour.
    """
    land_raw_events(events.withColumn("datehour", datehour_key(parse_utc_datetime(F.col("datetime")))), raw_path)
    return flatten_events(read_raw_events(spark, raw_path))


def consent_hour_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All events, filed under the hour they happened in rather than the one they arrived in."""
    return file_by_hour(spark, load_events(spark, data_dir), f"{work_dir(spark, 'consent_hour_layout')}/raw")


CONSENT_HOUR_LAYOUT_SQL = f"""
SELECT id, datetime, domain, type,
       struct_extract("user", 'id') AS user_id,
       struct_extract("user", 'country') AS country,
       struct_extract("user", 'token') AS token,
       strftime({PARSED_DATETIME_SQL}, '%Y-%m-%d-%H') AS datehour
FROM consent_events
"""


# ---------------------------------------------------------------------------
# Deliveries with damaged lines
# ---------------------------------------------------------------------------

LINE_SCHEMA = EVENT_SCHEMA.removesuffix(", datehour string")


def ingest_event_lines(spark: SparkSession, raw_path: str, events_path: str, unreadable_path: str) -> DataFrame:
    """Replace the event table with the readable lines of the hour directories under ``raw_path``.

    Events come typed: time, user fields and the consent flag. Lines that aren't a
    complete JSON object go to a table of their own, with their hour and whole
    text, so that they can be repaired and delivered again; that table is returned.
    """
    use_utc(spark)
    lines = json_lines_scan(spark, raw_path, LINE_SCHEMA, "datehour string", broken="line")
    parquet_sink(lines.where("line is not null").select("datehour", "line"), unreadable_path)
    events = compact_events(flatten_events(lines.where("line is null")))
    parquet_sink(by_hour_layout(events), events_path, partition_by=["datehour"])
    return spark.read.schema("datehour string, line string").parquet(unreadable_path)


# ---------------------------------------------------------------------------
# Answers to consent notices
# ---------------------------------------------------------------------------

def notice_outcomes(kept: DataFrame) -> DataFrame:
    """One row for each consent notice: whether the user agreed, refused or ignored it, and how fast.

    A notice is answered if the user's next event about consent on the same site,
    by time and then id, is an answer. Sites count alike in upper and lower case; events
    without a site are one site, and those without a user or a readable time are left out.
    """
    about = kept.where(F.col("user_id").isNotNull() & F.col("type").isin(CONSENT_ASKED, CONSENT_GIVEN)).select(
        "id", "user_id", F.lower("domain").alias("domain"), "type",
        parse_utc_datetime(F.col("datetime")).alias("time"),
        parse_consent_token(F.col("token")).has_consent.alias("agrees"),
        F.coalesce(F.lower("domain"), F.lit("")).alias("_site"), F.col("domain").isNull().alias("_no_site"),
    )
    linked = with_neighbours(
        about.where("time is not null"), ["user_id", "_site", "_no_site"], F.unix_seconds(utc_hour_start(F.col("time"))),
        [("time", True), ("id", True)], nxt=["type", "time", "agrees"],
    )
    answered = F.coalesce(F.col("_next.type") == CONSENT_GIVEN, F.lit(False))
    outcome = F.when(~answered, "ignored").when(F.col("_next.agrees"), "agreed").otherwise("refused")
    seconds = F.when(answered, F.unix_seconds("_next.time") - F.unix_seconds("time"))
    return linked.where(F.col("type") == CONSENT_ASKED).select(
        "id", "user_id", "domain", F.col("time").alias("asked_at"), outcome.alias("outcome"), seconds.alias("seconds_to_answer")
    )


def consent_notice_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every consent notice shown."""
    return notice_outcomes(kept_events(load_events(spark, data_dir)))


CONSENT_NOTICE_OUTCOMES_SQL = f"""
WITH {KEPT_EVENTS_SQL},
e AS (SELECT id, user_id, lower(domain) AS domain, type, {PARSED_DATETIME_SQL} AS t, {HAS_CONSENT_SQL} AS agrees
      FROM kept WHERE user_id IS NOT NULL AND type IN ('consent.asked', 'consent.given')),
n AS (SELECT *, lead(type) OVER w AS next_type, lead(t) OVER w AS next_t, lead(agrees) OVER w AS next_agrees
      FROM e WHERE t IS NOT NULL WINDOW w AS (PARTITION BY user_id, domain ORDER BY t, id))
SELECT id, user_id, domain, t AS asked_at,
       CASE WHEN next_type = 'consent.given' THEN CASE WHEN next_agrees THEN 'agreed' ELSE 'refused' END
            ELSE 'ignored' END AS outcome,
       CASE WHEN next_type = 'consent.given' THEN (epoch(next_t) - epoch(t))::BIGINT END AS seconds_to_answer
FROM n WHERE type = 'consent.asked'
"""


# ---------------------------------------------------------------------------
# Events of users who consent now
# ---------------------------------------------------------------------------

CONSENTED_COLUMNS = [c for c in FLAT_COLUMNS if c != "token"]


def consenting_users(kept: DataFrame) -> DataFrame:
    """``user_id`` of users whose latest event carries consent; ids decide between equal times."""
    time = parse_utc_datetime(F.col("datetime"))
    latest = F.max_by(parse_consent_token(F.col("token")).has_consent, F.struct("time", "id"))
    timed = kept.withColumn("time", time).where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
    return timed.groupBy("user_id").agg(latest.alias("consents")).where("consents").select("user_id")


def write_consented_events(spark: SparkSession, events: DataFrame, table_path: str) -> DataFrame:
    """Replace the table at ``table_path`` with the events of users who consent now.

    The deduplicated events are written down first, since they are read twice: to
    find the users and to pick their events.
    """
    kept_path = work_dir(spark, "kept_events")
    kept_events(events).where("user_id is not null").write.parquet(kept_path)
    kept = spark.read.schema(KEPT_SCHEMA).parquet(kept_path)
    allowed = kept.join(consenting_users(kept), "user_id", "left_semi").select(*CONSENTED_COLUMNS)
    parquet_sink(by_hour_layout(allowed), table_path, partition_by=["datehour"])
    return spark.read.schema(KEPT_SCHEMA).parquet(table_path).select(*CONSENTED_COLUMNS)


def consented_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table for analysts: withdrawing consent removes a user's earlier events too."""
    return write_consented_events(spark, load_events(spark, data_dir), f"{work_dir(spark, 'consented_events')}/events")


CONSENTED_EVENTS_SQL = f"""
WITH {KEPT_EVENTS_SQL},
latest AS (
  SELECT user_id, {HAS_CONSENT_SQL} AS consents,
         row_number() OVER (PARTITION BY user_id ORDER BY {PARSED_DATETIME_SQL} DESC, id DESC) AS n
  FROM kept WHERE user_id IS NOT NULL AND {PARSED_DATETIME_SQL} IS NOT NULL)
SELECT id, datetime, domain, type, user_id, country, datehour
FROM kept WHERE user_id IN (SELECT user_id FROM latest WHERE n = 1 AND consents)
"""


# ---------------------------------------------------------------------------
# Consent of each user over time
# ---------------------------------------------------------------------------

#: Periods of one user that are linked in one window.
PERIOD_CHUNK = 10_000


def consent_periods(kept: DataFrame) -> DataFrame:
    """Each user's runs of events with the same consent status, numbered in order of time.

    Windows run per user and hour, so a user with a large share of all events is
    spread over many tasks.
    """
    timed = kept.select(
        "user_id",
        "id",
        parse_utc_datetime(F.col("datetime")).alias("time"),
        parse_consent_token(F.col("token")).has_consent.alias("consented"),
    ).where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
    order = [("time", True), ("id", True)]
    linked = with_neighbours(timed, ["user_id"], F.unix_seconds(utc_hour_start(F.col("time"))), order, prev=["consented"])
    begins = F.when(F.col("_prev.consented") == F.col("consented"), 0).otherwise(1)
    numbered = running_total(linked, ["user_id"], "_chunk", order, {"period_no": begins})
    periods = numbered.groupBy("user_id", F.col("period_no").cast("int").alias("period_no"), "consented").agg(
        F.min("time").alias("valid_from"), F.count(F.lit(1)).alias("events")
    )
    chunk = F.floor(F.col("period_no") / PERIOD_CHUNK)
    followed = with_neighbours(periods, ["user_id"], chunk, [("period_no", True)], nxt=["valid_from"])
    return followed.select("user_id", "period_no", "consented", "valid_from", F.col("_next.valid_from").alias("valid_to"), "events")


def user_consent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each user's consent began and ended, to show whether they had consented at any past moment."""
    return consent_periods(kept_events(load_events(spark, data_dir)))


USER_CONSENT_HISTORY_SQL = f"""
WITH {KEPT_EVENTS_SQL},
t AS (SELECT user_id, id, {PARSED_DATETIME_SQL} AS ts, {HAS_CONSENT_SQL} AS consented
      FROM kept WHERE user_id IS NOT NULL AND {PARSED_DATETIME_SQL} IS NOT NULL),
b AS (SELECT *, coalesce(consented <> lag(consented) OVER (PARTITION BY user_id ORDER BY ts, id), true) AS begins FROM t),
n AS (SELECT *, count(*) FILTER (WHERE begins) OVER (
        PARTITION BY user_id ORDER BY ts, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period_no FROM b),
p AS (SELECT user_id, period_no::INTEGER AS period_no, bool_and(consented) AS consented,
             min(ts) AS valid_from, count(*)::BIGINT AS events FROM n GROUP BY 1, 2)
SELECT user_id, period_no, consented, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY period_no) AS valid_to, events
FROM p
"""


# ---------------------------------------------------------------------------
# One line for each site
# ---------------------------------------------------------------------------

DOMAIN_REPORT_SCHEMA = (
    "domain string, pageviews bigint, consents_asked bigint, consents_given bigint, "
    "consents_given_with_consent bigint, users bigint, busiest_hour string, top_country string"
)


def domain_report(kept: DataFrame) -> DataFrame:
    """Per site, whatever the case of its name: traffic, consent, visitors, busiest hour and main country.

    One scan counts by site and hour, by site and country, and by site and user;
    only those counts are searched for the busiest hour and the main country.
    """
    rows = kept.select(
        F.lower("domain").alias("domain"),
        "datehour",
        F.upper("country").alias("country"),
        "user_id",
        "type",
        parse_consent_token(F.col("token")).has_consent.alias("has_consent"),
    )
    given = F.col("type") == CONSENT_GIVEN
    counts = rows.groupingSets([["domain", "datehour"], ["domain", "country"], ["domain", "user_id"]], "domain", "datehour", "country", "user_id").agg(
        F.grouping("datehour").alias("no_hour"),
        F.grouping("country").alias("no_country"),
        F.count_if(F.col("type") == PAGEVIEW).alias("pageviews"),
        F.count_if(F.col("type") == CONSENT_ASKED).alias("asked"),
        F.count_if(given).alias("given"),
        F.count_if(given & F.col("has_consent")).alias("given_with_consent"),
    )
    by_hour, by_country = F.col("no_hour") == 0, F.col("no_country") == 0

    def total(name: str):
        return F.sum(F.when(by_hour, F.col(name)).otherwise(0))

    def busiest(name: str, counted):
        viewed = counted & (F.col("pageviews") > 0) & F.col(name).isNotNull()
        return F.min(F.when(viewed, F.struct((-F.col("pageviews")).alias("n"), F.col(name).alias("value"))))["value"]

    return counts.groupBy("domain").agg(
        total("pageviews").alias("pageviews"),
        total("asked").alias("consents_asked"),
        total("given").alias("consents_given"),
        total("given_with_consent").alias("consents_given_with_consent"),
        F.count_if(~by_hour & ~by_country & F.col("user_id").isNotNull()).alias("users"),
        busiest("datehour", by_hour).alias("busiest_hour"),
        busiest("country", by_country).alias("top_country"),
    )


def write_domain_report(spark: SparkSession, events: DataFrame, csv_path: str) -> DataFrame:
    """Replace the CSV report at ``csv_path`` and return it as read back."""
    csv_sink(domain_report(kept_events(events)), csv_path)
    return csv_scan(spark, csv_path, schema=DOMAIN_REPORT_SCHEMA)


def domain_consent_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site owners' report over the whole period, as a CSV file."""
    return write_domain_report(spark, load_events(spark, data_dir), f"{work_dir(spark, 'domain_report')}/report")


DOMAIN_REPORT_SQL = f"""
WITH {KEPT_EVENTS_SQL},
k AS (SELECT lower(domain) AS domain, datehour, upper(country) AS country, user_id, type, {HAS_CONSENT_SQL} AS c FROM kept),
h AS (SELECT domain, datehour, row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, datehour) AS n
      FROM k WHERE type = 'pageview' AND datehour IS NOT NULL GROUP BY domain, datehour),
w AS (SELECT domain, country, row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, country) AS n
      FROM k WHERE type = 'pageview' AND country IS NOT NULL GROUP BY domain, country),
t AS (SELECT domain, (count(*) FILTER (WHERE type = 'pageview'))::BIGINT AS pageviews,
             (count(*) FILTER (WHERE type = 'consent.asked'))::BIGINT AS consents_asked,
             (count(*) FILTER (WHERE type = 'consent.given'))::BIGINT AS consents_given,
             (count(*) FILTER (WHERE type = 'consent.given' AND c))::BIGINT AS consents_given_with_consent,
             count(DISTINCT user_id)::BIGINT AS users
      FROM k GROUP BY domain)
SELECT t.*, h.datehour AS busiest_hour, w.country AS top_country
FROM t LEFT JOIN h ON h.domain IS NOT DISTINCT FROM t.domain AND h.n = 1
       LEFT JOIN w ON w.domain IS NOT DISTINCT FROM t.domain AND w.n = 1
"""
