"""Event rows made up for these tests, on their way through storage and the hourly counts."""

import pytest
from pyspark.sql import functions as F

from opsmetrics.functions import parse_consent_token
from opsmetrics.plans import consent as C
from opsmetrics.runtime import work_dir
from opsmetrics.sources import IdStore, VersionedTable, parquet_scan, parquet_sink

EVENTS = "id string, type string, domain string, datehour string"


def test_hours_stored_as_directories_are_read_one_at_a_time(spark):
    rows = [(str(i), None if i % 7 == 0 else "pageview", f"site{i % 3}", f"2024-03-0{1 + i % 4}-05") for i in range(60)]
    path = work_dir(spark, "hours")
    parquet_sink(spark.createDataFrame(rows, EVENTS), path, partition_by=["datehour"])
    one = parquet_scan(spark, path, ["id", "type", "datehour"]).where("datehour = '2024-03-02-05'")
    assert sorted(int(r.id) for r in one.collect()) == [i for i in range(60) if i % 4 == 1]
    assert "PartitionFilters: [isnotnull(datehour" in one._jdf.queryExecution().toString()


def test_saving_again_replaces_the_table(spark):
    path = work_dir(spark, "again")
    for n in (9, 2):
        parquet_sink(spark.range(n).select(F.col("id").cast("string").alias("id")), path)
    assert parquet_scan(spark, path, ["id"]).count() == 2


def test_a_failed_replacement_leaves_the_old_table(spark):
    table = VersionedTable(spark, work_dir(spark, "versions"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(9))
    reader = table.read()
    with pytest.raises(Exception, match="broken row"):
        table.replace(spark.range(100).select(F.when(F.col("id") == 70, F.raise_error("broken row")).otherwise(F.col("id")).alias("id")))
    assert table.read().count() == 9
    table.replace(spark.range(3), partition_by=[])
    assert table.read().count() == 3 and reader.count() == 9


RAW = "id string, datetime string, domain string, type string, user struct<id:string,country:string,token:string>, datehour string"


def event(id_, hour, type_="pageview", domain="a.example"):
    return (id_, "2024-03-04 05:10:00", domain, type_, ("u", "DE", None), f"2024-03-04-{hour:02d}")


def test_copies_in_later_hours_count_for_the_first(spark):
    rows = [event("x", 7), event("x", 5), event("x", 6), event("y", 6, None), event("y", 6, None)]
    got = C.dedup_with_copies(spark.createDataFrame(rows, RAW)).collect()
    assert sorted((r.id, r.datehour, r.copies) for r in got) == [("x", "2024-03-04-05", 3), ("y", "2024-03-04-06", 2)]


def test_events_without_a_type_count_but_not_as_pageviews(spark):
    rows = [event("a", 5), event("b", 5, None), event("c", 5, "consent.given"), event("d", 5), event("a", 6)]
    hours = C.event_volume_metrics(spark.createDataFrame(rows, RAW)).collect()
    assert len(hours) == 1 and 4 in hours[0].asDict().values()


def test_only_strict_json_objects_are_consent(spark):
    good = '{"purposes": {"enabled": ["ads", 1, null, "1"]}, "vendors": {"enabled": []}}'
    bad = ["{'purposes': {'enabled': ['ads']}}", good + " more", good + good, '{"purposes": {"enabled": "[1]"}}',
           '{"purposes": "{\\"enabled\\": [1]}"}', "null", "", None, "[1]", good[:-1]]
    tokens = spark.createDataFrame([(i, t) for i, t in enumerate([good, *bad])], "i int, token string")
    tok = parse_consent_token(F.col("token"))
    rows = tokens.select("i", tok.is_object, tok.has_consent, tok.purposes_enabled, tok.purposes_list.alias("names")).orderBy("i").collect()
    assert tuple(rows[0]) == (0, True, True, 4, ["ads", "1"])
    assert [r[2] for r in rows[1:]] == [False] * len(bad)
    assert [r[0] for r in rows if r[1]] == [0, 4, 5]


def test_compaction_empties_an_hour_and_adds_no_known_id(spark):
    path = work_dir(spark, "compacted")

    def load(*rows):
        return sorted((r.id, r.datehour[-2:]) for r in C.write_compacted(spark, spark.createDataFrame(rows, RAW), path).collect())

    assert load(event("a", 5), event("b", 6), event("c", 7)) == [("a", "05"), ("b", "06"), ("c", "07")]
    assert load(event(None, 6), event("a", 8), event("d", 8)) == [("a", "05"), ("c", "07"), ("d", "08")]
    assert load(event("e", 7), event("b", 7)) == [("a", "05"), ("b", "07"), ("d", "08"), ("e", "07")]


def test_merged_loads_add_up_in_the_hours_they_touch(spark):
    store, metrics = work_dir(spark, "store"), work_dir(spark, "hour-metrics")
    assert C.merge_load(spark, spark.createDataFrame([event("a", 5), event("b", 6)], RAW), store, metrics) == 2
    assert C.merge_load(spark, spark.createDataFrame([event("a", 6), event("c", 6)], RAW), store, metrics) == 1
    got = C.read_metrics_table(spark, metrics).orderBy("datehour").collect()
    assert [(r.datehour[-2:], r.pageviews) for r in got] == [("05", 1), ("06", 2)]


def test_users_of_earlier_loads_count_once_without_their_events(spark):
    store, metrics = work_dir(spark, "store"), work_dir(spark, "hour-metrics")

    def view(id_, user, hour="2024-03-04-05", domain="a.example"):
        return (id_, "2024-03-04 05:10:00", domain, "pageview", (user, "DE", None), hour)

    loads = [
        [view("1", "u"), view("2", "u"), view("3", None), view("4", "v", domain=None), view("5", "w", hour=None)],
        [view("6", "u"), view("7", "v"), view("1", "x"), view("8", "v", domain=None), view("9", "w", hour=None)],
        [view("10", None), view("11", "v"), view("12", "u", hour="2024-03-04-06")],
    ]
    for rows in loads:
        C.merge_load(spark, spark.createDataFrame(rows, RAW), store, metrics)
    got = {(r.datehour, r.domain): (r.pageviews, r.avg_pageviews_per_user) for r in C.read_metrics_table(spark, metrics).collect()}
    assert got == {
        ("2024-03-04-05", "a.example"): (7, 3.5), ("2024-03-04-05", None): (2, 2.0),
        (None, "a.example"): (2, 2.0), ("2024-03-04-06", "a.example"): (1, 1.0),
    }
    everything = spark.createDataFrame([row for rows in loads for row in rows if row != loads[1][2]], RAW)
    assert sorted(map(str, C.read_metrics_table(spark, metrics).collect())) == sorted(
        map(str, C.hourly_consent_metrics(C.kept_events(everything)).collect()))


def test_a_later_load_leaves_the_stored_ids_where_they_are(spark):
    store = IdStore(spark, work_dir(spark, "ids"), buckets=8)
    store.add(spark.range(1000).select(F.col("id").cast("string").alias("id")), "first")
    new = spark.range(990, 1010).select(F.col("id").cast("string").alias("id"))
    assert store.without_known(new, store.loads()).count() == 20  # not committed yet
    store.commit("first")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        left = store.without_known(new, store.loads())
        assert sorted(int(r.id) for r in left.collect()) == list(range(1000, 1010))
        ran = left._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        # Only the new ids move.
        assert "Bucketed: true" in ran and ran.count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_stopped_load_is_redone(spark, monkeypatch):
    store, metrics = work_dir(spark, "store"), work_dir(spark, "hour-metrics")
    first, more = [event("a", 5)], [event("b", 5), event("c", 6)]
    C.merge_load(spark, spark.createDataFrame(first, RAW), store, metrics)
    with monkeypatch.context() as patch:
        patch.setattr(IdStore, "commit", lambda self, load: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            C.merge_load(spark, spark.createDataFrame(more, RAW), store, metrics)
    assert C.merge_load(spark, spark.createDataFrame([*first, *more, event("d", 5)], RAW), store, metrics) == 3
    got = {r.datehour[-2:]: r.pageviews for r in C.read_metrics_table(spark, metrics).collect()}
    assert got == {"05": 3, "06": 1}


def test_a_damaged_table_is_not_taken_for_a_new_one(spark):
    path = work_dir(spark, "damaged")
    C.write_compacted(spark, spark.createDataFrame([event("a", 5)], RAW), path)
    # Corrupted on purpose for this test.
    spark.createDataFrame([("no Parquet at all",)], "value string").write.text(f"{path}/datehour=2024-03-04-06")
    with pytest.raises(Exception, match="2024-03-04-06"):
        C.write_compacted(spark, spark.createDataFrame([event("b", 7)], RAW), path)
