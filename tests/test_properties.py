"""Properties on generated rows: the chunked sequence operators equal their
plain single-window forms, and dedup and buckets keep their laws."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsmetrics.functions import duration_bucket
from opsmetrics.operators import keep_first

def bag(df):
    """Rows as a sorted list; NULLs sort first."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, 0 if v is None else v) for v in r))


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
rows_st = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 20_000), st.integers(-3, 3)),
    min_size=1, max_size=60,
)


@SETTINGS
@given(rows=rows_st)
def test_keep_first_is_idempotent_and_partition_free(spark, rows):
    df = spark.createDataFrame(rows, "k string, t long, v int")
    once = keep_first(df, ["k"], ["t", "v"])
    again = keep_first(once, ["k"], ["t", "v"])
    spread = keep_first(df.repartition(5), ["k"], ["t", "v"])
    a, b, c = (sorted(map(tuple, x.collect())) for x in (once, again, spread))
    assert a == b == c
    assert a == sorted(min((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2])) for k in {r[0] for r in rows})


@SETTINGS
@given(secs=st.lists(st.integers(-100_000, 100_000), min_size=1, max_size=80))
def test_buckets_add_up_and_round_half_away(spark, secs):
    df = spark.createDataFrame([(s,) for s in secs], "s long")
    got = df.groupBy(duration_bucket(F.col("s")).alias("b")).count().collect()
    assert sum(r["count"] for r in got) == len(secs)
    for r in got:
        assert r.b % 10 == 0
    def half_away(x):
        q, rem = divmod(abs(x), 10)
        return (1 if x >= 0 else -1) * (q + (1 if rem >= 5 else 0)) * 10
    assert sorted(r.b for r in got) == sorted({half_away(s) for s in secs})


def test_keep_first_ignores_unorderable_tie_breakers(spark):
    df = spark.sql("SELECT 'a' AS k, 1 AS t, map('x', 1) AS m UNION ALL SELECT 'a', 0, map('y', 2)")
    got = keep_first(df, ["k"], ["t"]).collect()
    assert [(r.k, r.t, dict(r.m)) for r in got] == [("a", 0, {"y": 2})]
