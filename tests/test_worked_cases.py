"""Small hand-worked cases with known answers: rows built here, including
boundaries, ties and NULLs."""

import datetime as dt

from pyspark.sql import functions as F

from opsmetrics.functions import parse_consent_token
from opsmetrics.operators import mode_by
from opsmetrics.plans import consent as C

# Made-up consent tokens for the tests.
EMPTY = '{"vendors":{"enabled":[],"disabled":[]},"purposes":{"enabled":[],"disabled":[]}}'
PURPOSE = '{"vendors":{"enabled":[],"disabled":[]},"purposes":{"enabled":["analytics"],"disabled":[]}}'
VENDOR_ONLY = '{"vendors":{"enabled":["v1"],"disabled":[]},"purposes":{"enabled":[],"disabled":[]}}'
MALFORMED = '{"vendors":{"enabled":["v1"'


def _events(spark):
    rows = [
        ("e1", "pageview", "u1", EMPTY),
        ("e1", "pageview", "u1", EMPTY),
        ("e2", "consent.asked", "u1", EMPTY),
        ("e3", "consent.given", "u1", PURPOSE),
        ("e4", "pageview", "u1", PURPOSE),
        ("e5", "consent.given", "u2", VENDOR_ONLY),
        ("e6", "pageview", "u1", MALFORMED),
        ("e7", "scroll", "u2", None),
    ]
    data = [(i, "2024-03-04 10:00:00", "a.example", t, (u, "GB", tok), "2024-03-04-10") for i, t, u, tok in rows]
    return spark.createDataFrame(data, C.EVENT_SCHEMA)


def test_consent_metrics_worked_case(spark):
    got = C.hourly_consent_metrics(C.kept_events(_events(spark))).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.pageviews, r.pageviews_with_consent) == (3, 1)
    assert (r.consents_asked, r.consents_asked_with_consent) == (1, 0)
    assert (r.consents_given, r.consents_given_with_consent) == (2, 1)
    assert r.avg_pageviews_per_user == 1.5


def test_event_volume_as_coded_worked_case(spark):
    r = C.event_volume_metrics(_events(spark)).first()
    assert (r.pageviews, r.consents_asked, r.consents_given) == (7, 7, 7)
    assert r.avg_pageviews_per_user == 0.43


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(23, 40), (1, 3), (0, 0)], "n long, d long")
    from opsmetrics.functions import ratio_half_up

    assert [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2)).collect()] == [0.58, 0.33, None]


def test_token_cases(spark):
    toks = [EMPTY, PURPOSE, VENDOR_ONLY, MALFORMED, None, "", "null", "{}", '{"vendors":[],"purposes":[]}']
    df = spark.createDataFrame([(t,) for t in toks], "token string")
    tok = parse_consent_token(F.col("token"))
    got = [tuple(r) for r in df.select(tok.is_object, tok.purposes_enabled, tok.vendors_enabled).collect()]
    assert got == [
        (True, 0, 0), (True, 1, 0), (True, 0, 1), (False, 0, 0), (False, 0, 0),
        (False, 0, 0), (False, 0, 0), (True, 0, 0), (True, 0, 0),
    ]


def test_mode_smallest_wins_tie(spark):
    df = spark.createDataFrame([(1, v) for v in [9, 3, 9, 3, 20, 20, None]], "k int, v int")
    assert mode_by(df, ["k"], "v", "m").first().m == 3
