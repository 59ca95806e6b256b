import pytest

from opsmetrics.plans import consent as C
from tests.oracle import assert_same_rows

CASES = [
    (C.consent_metrics_job, C.CONSENT_METRICS_SQL),
    (C.event_volume_metrics_as_coded, C.EVENT_VOLUME_METRICS_SQL),
    (C.consent_event_dedup, C.CONSENT_EVENT_DEDUP_SQL),
    (C.consent_event_quarantine, C.CONSENT_EVENT_QUARANTINE_SQL),
    (C.consent_token_flags, C.CONSENT_TOKEN_FLAGS_SQL),
    (C.late_event_lag_histogram, C.LATE_EVENT_LAG_HISTOGRAM_SQL),
    (C.daily_consent_rate_by_country, C.DAILY_CONSENT_RATE_SQL),
    (C.purpose_enable_counts, C.PURPOSE_ENABLE_COUNTS_SQL),
    (C.vendor_enable_counts, C.VENDOR_ENABLE_COUNTS_SQL),
    (C.top_domains_by_pageviews, C.TOP_DOMAINS_BY_PAGEVIEWS_SQL),
    (C.top_users_by_events, C.TOP_USERS_BY_EVENTS_SQL),
    (C.user_consent_sessions, C.USER_CONSENT_SESSIONS_SQL),
    (C.consent_conversion_by_domain, C.CONSENT_CONVERSION_SQL),
    (C.consent_json_scan, C.FLAT_EVENTS_SQL),
    (C.consent_events_compaction, C.CONSENT_EVENTS_COMPACTION_SQL),
    (C.consent_events_hour_range, C.CONSENT_EVENTS_HOUR_RANGE_SQL),
    (C.consent_metrics_incremental, C.CONSENT_METRICS_SQL),
    (C.consent_quarantine_summary, C.CONSENT_QUARANTINE_SUMMARY_SQL),
    (C.consent_token_shapes, C.CONSENT_TOKEN_SHAPES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_dir, query, sql):
    assert assert_same_rows(query(spark, data_dir), sql, data_dir) > 0


def test_incremental_load_is_idempotent_and_order_free(spark, data_dir):
    from opsmetrics.runtime import work_dir
    from tests.oracle import spark_rows

    base = work_dir(spark, "incremental-test")
    events = C.load_events(spark, data_dir)
    hours = sorted(r[0] for r in events.select("datehour").distinct().collect())
    cut = hours[len(hours) // 3]
    parts = [events.where(events.datehour < cut), events.where(events.datehour >= cut)]
    for part in parts:
        C.merge_load(spark, part, f"{base}/store", f"{base}/metrics")
    before = sorted(spark_rows(C.read_metrics_table(spark, f"{base}/metrics"))[1], key=str)
    assert C.merge_load(spark, events, f"{base}/store", f"{base}/metrics") == 0
    after = sorted(spark_rows(C.read_metrics_table(spark, f"{base}/metrics"))[1], key=str)
    assert before == after


def test_hourly_distinct_users_within_bounds(spark, data_dir):
    from tests.oracle import duck_rows, spark_rows

    _, exact = duck_rows(
        "SELECT datehour, domain, count(DISTINCT struct_extract(\"user\", 'id')) FROM consent_events "
        "WHERE struct_extract(\"user\", 'id') IS NOT NULL GROUP BY 1, 2", data_dir)
    _, est = spark_rows(C.distinct_users_per_hour_approx(spark, data_dir))
    est = {(a, b): n for a, b, n in est}
    assert set(est) == {(a, b) for a, b, _ in exact}
    for a, b, n in exact:
        if n <= 50:
            assert est[(a, b)] == n
        else:
            assert abs(est[(a, b)] - n) <= max(1, 0.05 * n)


def test_pageview_quantiles_within_rank_error(spark, data_dir):
    from tests.oracle import duck_rows

    _, rows = duck_rows(
        f"WITH {C.KEPT_EVENTS_SQL} SELECT domain, user_id, count(*) AS c FROM kept "
        "WHERE type = 'pageview' AND domain IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2", data_dir)
    per_domain = {}
    for domain, _user, c in rows:
        per_domain.setdefault(domain, []).append(c)
    got = {r.domain: r for r in C.pageviews_per_user_quantiles_approx(spark, data_dir).collect()}
    assert set(got) == set(per_domain)
    for domain, values in per_domain.items():
        values.sort()
        n = len(values)
        assert got[domain].users == n
        for q, est in ((0.5, got[domain].p50), (0.9, got[domain].p90)):
            exact_rank = next(i for i in range(1, n + 1) if i >= q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, int(0.01 * n))


def test_with_consent_never_exceeds_total(spark, data_dir):
    from pyspark.sql import functions as F

    m = C.hourly_consent_metrics(C.kept_events(C.load_events(spark, data_dir)))
    bad = m.where(
        (F.col("pageviews_with_consent") > F.col("pageviews"))
        | (F.col("consents_asked_with_consent") > F.col("consents_asked"))
        | (F.col("consents_given_with_consent") > F.col("consents_given"))
    )
    assert bad.count() == 0


def test_metrics_do_not_depend_on_input_partitioning(spark, data_dir):
    from tests.oracle import spark_rows

    events = C.load_events(spark, data_dir)
    a = C.hourly_consent_metrics(C.kept_events(events))
    b = C.hourly_consent_metrics(C.kept_events(events.repartition(13, "datehour")))
    c = C.hourly_consent_metrics(C.kept_events(events.repartition(3)))
    rows = [sorted(spark_rows(x)[1], key=str) for x in (a, b, c)]
    assert rows[0] == rows[1] == rows[2]


def test_daily_rollup_counts_exact_users_within_bounds(spark, data_dir):
    from tests.oracle import duck_rows

    _, exact = duck_rows(
        f"""WITH {C.KEPT_EVENTS_SQL}
        SELECT CAST(strptime(datehour, '%Y-%m-%d-%H') AS DATE), domain, country,
               count(*) FILTER (WHERE type = 'pageview'),
               count(*) FILTER (WHERE type = 'consent.given' AND {C.HAS_CONSENT_SQL}),
               count(DISTINCT user_id)
        FROM kept GROUP BY 1, 2, 3""", data_dir)
    got = {(r.day, r.domain, r.country): r for r in C.consent_metrics_daily_rollup(spark, data_dir).collect()}
    assert set(got) == {row[:3] for row in exact}
    for day, domain, country, pageviews, given_ok, users in exact:
        r = got[(day, domain, country)]
        assert (r.pageviews, r.consents_given_with_consent) == (pageviews, given_ok)
        if users <= 50:
            assert r.users == users
        else:
            assert abs(r.users - users) <= max(1, 0.05 * users)


def test_metrics_job_replaces_previous_table(spark, data_dir):
    from opsmetrics.runtime import work_dir

    base = work_dir(spark, "replace-test")
    C.land_raw_events(C.load_events(spark, data_dir), f"{base}/raw")
    first = C.run_consent_metrics(spark, f"{base}/raw", f"{base}/metrics").count()
    again = C.run_consent_metrics(spark, f"{base}/raw", f"{base}/metrics").count()
    assert first == again > 0


def test_compaction_replaces_only_hours_in_the_input(spark, data_dir):
    from pyspark.sql import functions as F

    from opsmetrics.runtime import work_dir

    path = f"{work_dir(spark, 'compaction-test')}/events"
    events = C.load_events(spark, data_dir)
    full = C.write_compacted(spark, events, path)
    per_hour = {r.datehour: r["count"] for r in full.groupBy("datehour").count().collect()}
    hour = sorted(per_hour)[len(per_hour) // 2]
    # Re-deliver only part of one hour: that hour is replaced, the others kept.
    part = events.where((F.col("datehour") == hour) & (F.col("type") == "pageview"))
    after = C.write_compacted(spark, part, path)
    got = {r.datehour: r["count"] for r in after.groupBy("datehour").count().collect()}
    # An event that the table already holds under another hour isn't added again.
    elsewhere = full.where(F.col("datehour") != hour).select("id")
    assert got[hour] == C.kept_events(part).join(elsewhere, "id", "left_anti").count()
    assert {h: n for h, n in got.items() if h != hour} == {h: n for h, n in per_hour.items() if h != hour}


@pytest.mark.parametrize("job", [C.consent_metrics_job, C.consent_metrics_csv_job])
def test_raw_hours_are_compressed(spark, tmp_path, monkeypatch, job):
    events = spark.createDataFrame([(str(i), None, "a.example", "pageview", None, "2024-03-04-10") for i in range(50)], C.EVENT_SCHEMA)
    events.write.parquet(str(tmp_path / "consent_events.parquet"))
    monkeypatch.setattr(C, "work_dir", lambda spark, name: str(tmp_path / name))
    assert [r.pageviews for r in job(spark, str(tmp_path)).collect()] == [50]
    raw = [p.name for p in tmp_path.glob("*/raw/*/part-*")]
    assert raw and all(name.endswith(".json.gz") for name in raw)
