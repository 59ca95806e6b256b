import os

import pytest
from pyspark.sql import functions as F

from opsmetrics.functions import keep_letters, strip_non_ascii
from opsmetrics.plans import councils as C
from opsmetrics.plans import names as N
from opsmetrics.sources import csv_scan
from tests.oracle import assert_same_rows, spark_rows

CASES = [
    (C.council_union_tagged, C.COUNCIL_UNION_TAGGED_SQL),
    (C.council_enrichment_job, C.COUNCIL_ENRICHMENT_SQL),
    (C.council_enrichment_ignore_case, C.COUNCIL_ENRICHMENT_IGNORE_CASE_SQL),
    (C.councils_without_lookup, C.COUNCILS_WITHOUT_LOOKUP_SQL),
    (C.lookup_rows_without_council, C.LOOKUP_ROWS_WITHOUT_COUNCIL_SQL),
    (C.county_price_summary, C.COUNTY_PRICE_SUMMARY_SQL),
    (C.council_price_fill_job, C.COUNCIL_PRICE_FILL_SQL),
    (C.enrichment_table_shape, C.ENRICHMENT_TABLE_SHAPE_SQL),
    (C.price_difference_check, C.PRICE_DIFFERENCE_CHECK_SQL),
    (N.keep_letters_query, N.KEEP_LETTERS_SQL),
    (N.strip_non_ascii_query, N.STRIP_NON_ASCII_SQL),
    (N.clean_and_dedup, N.CLEAN_AND_DEDUP_SQL),
    (N.dedup_dropped_records, N.DEDUP_DROPPED_RECORDS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_dir, query, sql):
    assert assert_same_rows(query(spark, data_dir), sql, data_dir) > 0


def test_text_functions_examples(spark):
    # Names made up for the test.
    df = spark.createDataFrame([("Zoë-4{x}",), ("plain ascii 1",), (None,), ("🙂",)], "s string")
    got = df.select(keep_letters(F.col("s")), strip_non_ascii(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [
        ("Zox", "Zo-4{x}"), ("plainascii", "plain ascii 1"), (None, None), ("", ""),
    ]


def test_text_functions_idempotent(spark, data_dir):
    names = N.load_names(spark, data_dir)
    once = names.select(keep_letters(F.col("name")).alias("a"), strip_non_ascii(F.col("name")).alias("b"))
    twice = once.select(keep_letters(F.col("a")) == F.col("a"), strip_non_ascii(F.col("b")) == F.col("b"))
    assert all(r[0] is not False and r[1] is not False for r in twice.collect())


def test_kept_and_dropped_cover_every_id_once(spark, data_dir):
    kept = {r.id for r in N.clean_and_dedup(spark, data_dir).collect()}
    dropped = [r.id for r in N.dedup_dropped_records(spark, data_dir).collect()]
    every = [r.id for r in N.load_names(spark, data_dir).collect()]
    assert sorted(list(kept) + dropped) == sorted(every)


def test_csv_reader_drops_byte_order_mark(spark, tmp_path):
    # A lookup row made up for the test.
    path = os.path.join(tmp_path, "lookup.csv")
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write("local_authority,avg_price_nov_2019,avg_price_nov_2018,difference\n")
        f.write("Adur,1.5,1.25,-1.30%\n")
    df = csv_scan(spark, path, schema=C.PRICE_SCHEMA)
    assert spark_rows(df)[1] == [("Adur", 1.5, 1.25, "-1.30%")]
