"""Consent tables and reports against their SQL, and on events made up for these tests."""

import pytest

from opsmetrics.plans import consent as C
from opsmetrics.plans import consent_reports as R
from opsmetrics.runtime import work_dir
from tests.oracle import assert_same_rows

QUERIES = [
    (R.consent_hour_layout_job, R.CONSENT_HOUR_LAYOUT_SQL),
    (R.consented_events_job, R.CONSENTED_EVENTS_SQL),
    (R.user_consent_history, R.USER_CONSENT_HISTORY_SQL),
    (R.domain_consent_report_job, R.DOMAIN_REPORT_SQL),
    (R.consent_notice_outcomes, R.CONSENT_NOTICE_OUTCOMES_SQL),
    (C.consent_metrics_csv_job, C.CONSENT_METRICS_SQL),
]
RAW = "id string, datetime string, domain string, type string, user struct<id:string,country:string,token:string>, datehour string"
YES, NO = '{"purposes":{"enabled":["ads"]}}', '{"purposes":{"enabled":[]}}'


@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_matches_sql(spark, data_dir, query, sql):
    assert assert_same_rows(query(spark, data_dir), sql, data_dir) > 0


def event(id_, time, user, token, domain="a.example", country="DE"):
    return (id_, time, domain, "pageview", (user, country, token), "2024-03-04-09")


def test_withdrawn_consent_removes_earlier_events(spark):
    rows = [
        event("1", "2024-03-04 05:00:00", "out", YES),
        event("2", "2024-03-04T06:00:00Z", "out", NO),
        event("3", "2024-03-04 05:00:00", "in", NO),
        event("4", "2024-03-04 05:00:00", "in", YES),
        event("5", "no time", "in", NO),
        event("6", "no time", "never timed", YES),
        event("7", "2024-03-04 05:00:00", None, YES),
    ]
    table = R.write_consented_events(spark, spark.createDataFrame(rows, RAW), work_dir(spark, "consented"))
    assert sorted(r.id for r in table.collect()) == ["3", "4", "5"]


def test_consent_periods_alternate_across_hours(spark):
    tokens = [YES, YES, NO, NO, NO, YES]
    rows = [event(str(i), f"2024-03-04 0{i}:30:00", "u", t) for i, t in enumerate(tokens)]
    got = R.consent_periods(R.kept_events(spark.createDataFrame(rows, RAW))).orderBy("period_no").collect()
    assert [(r.period_no, r.consented, r.events) for r in got] == [(1, True, 2), (2, False, 3), (3, True, 1)]
    assert [r.valid_to for r in got] == [got[1].valid_from, got[2].valid_from, None]


def test_domain_report_ties_and_names(spark):
    rows = [
        event("1", None, "u", None, "A.example", "fr"),
        event("2", None, "v", None, "a.example", "DE"),
        event("3", None, None, None, None, None),
    ]
    got = R.domain_report(R.kept_events(spark.createDataFrame(rows, RAW))).orderBy("domain").collect()
    assert [(r.domain, r.pageviews, r.users, r.top_country) for r in got] == [(None, 1, 0, None), ("a.example", 2, 2, "DE")]


def test_broken_lines_are_set_aside_with_their_text(spark):
    base = work_dir(spark, "lines")
    good = '{"id":"1","datetime":"2024-03-04 05:00:00","type":"pageview","user":{"id":"u","token":"{broken"}}'
    # Damaged on purpose for this test.
    bad = [good[:-1], good + " x", "[" + good + "]", "null", "no json", good + good]
    lines = spark.createDataFrame([(line, "2024-03-04-05") for line in [good, good, "{}", *bad]], "value string, datehour string")
    lines.write.partitionBy("datehour").text(f"{base}/raw")
    aside = R.ingest_event_lines(spark, f"{base}/raw", f"{base}/events", f"{base}/aside")
    assert sorted(r.line for r in aside.collect()) == sorted(bad) and {r.datehour for r in aside.collect()} == {"2024-03-04-05"}
    events = spark.read.parquet(f"{base}/events").collect()
    assert sorted(r.id or "" for r in events) == ["", "1", "1"] and {r.user_id for r in events} == {"u", None}


def test_hour_layout_computes_rows_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    events = spark.range(1000).selectExpr("CAST(id AS STRING) AS id", "CONCAT('2024-03-04-1', id % 7) AS datehour")
    C.by_hour_layout(events.mapInArrow(counted, events.schema)).write.partitionBy("datehour").parquet(str(tmp_path / "events"))
    assert seen.value == 1000 == spark.read.parquet(str(tmp_path / "events")).count()
