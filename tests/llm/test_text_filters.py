"""Toxicity, benchmark overlaps and secrets on small built rows."""

import base64
import gzip
import random
import re
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from opsmetrics.llm import decontamination, secret_scan, toxicity
from opsmetrics.runtime import work_dir

SCHEMA = "doc_id long, text string"


def words(rng, n, stem="w"):
    return [f"{stem}{rng.randrange(5000)}x" for _ in range(n)]


def test_toxicity_learns_new_terms_and_generalises(spark):
    rng = random.Random(1)
    rows = []
    for i in range(900):
        text = words(rng, rng.choice([5, 40, 200]))
        toxic = i % 5 == 0
        if toxic:  # made-up slurs with varied endings, and one listed insult
            text += rng.sample([f"zorg{rng.choice('abcdefgh')}el", f"mrukl{rng.choice('abcdefgh')}", "idiot"], 2)
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, SCHEMA + ", toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), toxicity.training_labels(table))
    held_out = table.where(toxicity.is_held_out(F.col("doc_id"))).select("toxic", model.score(F.col("text")).alias("score")).collect()
    right = [(r.score >= toxicity.THRESHOLD) == r.toxic for r in held_out]
    assert len(right) > 200 and sum(right) / len(right) > 0.97


def test_toxicity_without_labels_and_on_odd_texts(spark):
    empty = spark.createDataFrame([], SCHEMA + ", toxic int")
    model = toxicity.fit_toxicity(empty, empty)
    texts = [None, "", "You are such an idiot and a moron", "fine words " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    scores = [r.score for r in docs.select("doc_id", model.score(F.col("text")).alias("score")).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert scores[2] > toxicity.THRESHOLD > max(scores[0], scores[1], scores[3])


def brute_overlap(doc, item, min_words, similarity):
    """Whether some alignment has a long enough, similar enough stretch."""
    need = min(len(item), max(5, min_words))
    for shift in range(-len(item), len(doc)):
        same = [0 <= i + shift < len(doc) and doc[i + shift] == w for i, w in enumerate(item)]
        inside = [i for i in range(len(item)) if 0 <= i + shift < len(doc)]
        for a in inside:
            for b in inside:
                if b - a + 1 >= need and sum(same[a : b + 1]) >= similarity * (b - a + 1):
                    return True
    return False


@pytest.mark.parametrize("block_words", [1_000_000, 30])
def test_overlaps_survive_changed_words(spark, block_words):
    rng = random.Random(3)
    items = [words(rng, n, "item") for n in (6, 12, 25, 40)]
    docs = []
    for i in range(60):
        text = words(rng, rng.choice([0, 3, 50]))
        if i % 2:
            quoted = list(rng.choice(items))
            for at in range(rng.randrange(4, 9), len(quoted), rng.choice([3, 5, 6, 9])):
                quoted[at] = "changed"
            text[len(text) // 2 : len(text) // 2] = quoted[rng.choice([0, 0, 8]) :]
        docs.append(text)
    table = spark.createDataFrame([(i, " ".join(d).upper()) for i, d in enumerate(docs)] + [(None, "x"), (99, None)], SCHEMA)
    bench = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(items)] + [(9, ", ".join(items[3])), (8, None), (7, "")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(table, bench, block_words=block_words)
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    want = {(d, i) for d, doc in enumerate(docs) for i, item in [*enumerate(items), (9, items[3])] if brute_overlap(doc, item, 10, 0.8)}
    assert len(want) > 10 and got == want
    assert decontamination.benchmark_overlaps(table, bench.where("item_id = 8")).count() == 0


def test_short_items_and_repeated_words_overlap_as_by_brute_force(spark):
    rng = random.Random(11)
    items = [words(rng, n, "item") for n in (1, 2, 3, 4, 5, 6, 7, 8)] + [["ha"] * 30, ["ha", "ho"] * 8, ["x", *["ha"] * 6]]
    docs = [["ha"] * 90, ["ho", "ha"] * 40, ["ha"] * 4, [*["ha"] * 3, "x", *["ha"] * 5, "he", *["ha"] * 9]]
    for item in items[:8]:
        docs.append(words(rng, 5) + item + words(rng, 5))
        for at in range(len(item)):
            docs.append(words(rng, rng.choice([0, 5])) + [*item[:at], "changed", *item[at + 1 :]] + words(rng, rng.choice([0, 5])))
    table = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], SCHEMA)
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(table, bench).collect()}
    assert got == {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if brute_overlap(doc, item, 10, 0.8)}


def test_long_texts_of_one_word_stay_cheap():
    index = decontamination._ItemIndex([(1, "la " * 500), (2, "la di " * 100)])
    found = index.alignments(decontamination._word_hashes("la " * 200_000))
    # Every start of the first item that leaves room for a seed, and none of the second's.
    assert (found[:, 0] == 0).all() and 200_000 <= len(found) <= 200_500


# Credentials below are made up for the tests.
KEY = "AKIA" + "Q" * 16


def test_plain_secrets_follow_their_patterns():
    text = f"API_KEY = 'abc' token:\"abcdef12\" passwd=short1 {KEY}A x{'0f' * 12}g {'0f' * 11} Secret : a.b_c="
    assert secret_scan.plain_secrets(text) == [
        (k, m.start(), m.end())
        for k, m in [
            ("assign", re.search(r'token:"abcdef12', text)), ("assign", re.search("passwd=short1", text)), ("access", re.search(KEY + "A", text)),
            ("hex", re.search("(0f){12}", text)), ("assign", re.search(r"Secret : a.b_c=", text)),
        ]
    ]


@pytest.mark.parametrize(
    "hide",
    [
        lambda s: "".join(f"%{b:02X}" for b in s.encode()),
        lambda s: "".join(f"\\u{ord(c):04x}" for c in s),
        lambda s: base64.b64encode(s.encode()).decode(),
        lambda s: base64.b64encode(gzip.compress(s.encode())).decode(),
        lambda s: quote(base64.b64encode(base64.b64encode(s.encode())).decode(), safe=""),
    ],
)
def test_secrets_under_encodings_map_to_the_encoding_text(hide):
    hidden = hide(f"the key is {KEY} ok")
    text = f"é before {hidden} after"
    plain, spans = secret_scan.find_secrets(text)
    assert not plain and [s[0] for s in spans] == ["access"]
    _, start, end = spans[0]
    assert text.index(hidden) <= start < end <= text.index(hidden) + len(hidden)
    assert KEY not in secret_scan.redacted(text, spans) and "after" in secret_scan.redacted(text, spans)


def test_long_compressed_texts_are_read_to_their_end():
    filler = "é plain words 🙂\n"
    long = filler * 900_000  # 19 MB
    for packed in (gzip.compress(f"{long}x{KEY}".encode(), 1), gzip.compress(long.encode(), 1) + gzip.compress(KEY.encode()), gzip.compress(b"a") + gzip.compress(KEY.encode())):
        hidden = base64.b64encode(packed).decode()
        _, spans = secret_scan.find_secrets(f"see {hidden} there")
        assert spans == [("access", 4, 4 + len(hidden))]


@pytest.mark.parametrize("prefix", ["https://h.example/p/", "user-", "a_", "x/y-", "abc/"])
def test_base64_is_found_wherever_it_starts(prefix):
    hidden = base64.b64encode(f"the key 🙂 is {KEY}".encode()).decode()
    text = f"see {prefix}{hidden} there"
    assert [s[0] for s in secret_scan.find_secrets(text)[1]] == ["access"]
    packed = base64.b64encode(gzip.compress(f"the key is {KEY}".encode())).decode()
    assert [s[0] for s in secret_scan.find_secrets(f"see {prefix}{packed} there")[1]] == ["access"]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_base64_wrapped_over_lines_is_joined(pack):
    rng = random.Random(7)
    body = " ".join(words(rng, 20)) + f" {KEY} " + " ".join(words(rng, 20))
    hidden = base64.encodebytes(pack(body.encode())).decode().strip()
    for width in (76, 50):
        flat = hidden.replace("\n", "")
        wrapped = "\r\n".join(flat[i : i + width] for i in range(0, len(flat), width))
        text = f"Data:\n{wrapped}\n\nEnd of it."
        _, spans = secret_scan.find_secrets(text)
        assert {s[0] for s in spans} == {"access"} and secret_scan.redacted(text, spans).endswith("End of it.")


def test_secret_scan_of_odd_rows_and_redaction(spark):
    rows = [(1, None), (2, ""), (3, f"a {KEY} b"), (3, f"a {KEY} b"), (4, "%41" * 5000), (None, "x" * 200_000)]
    got = secret_scan.scan_secrets(spark.createDataFrame(rows, SCHEMA).withColumn("spans", F.lit(1)), redact=True)
    texts = {r.doc_id: (r.secrets.text, len(r.secrets.spans)) for r in got.collect()}
    assert got.count() == 6 and texts[1] == (None, 0) and texts[2] == ("", 0) and texts[3] == ("a [secret] b", 1)


def test_equal_benchmark_items_are_all_reported(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(7, item), (3, item), (3, item), (5, "something else that no document has in it at all"), (None, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"Start. {item} End."), (2, "nothing here"), (1, "nor here")], "doc_id long, text string")
    found = decontamination.benchmark_overlaps(docs, items)
    assert sorted((r.doc_id, r.item_id, r.same_words) for r in found.collect()) == [(1, 3, 12), (1, 7, 12)]
    assert decontamination.benchmark_overlaps(docs, items.limit(0)).count() == 0
    assert decontamination.benchmark_overlaps(docs.limit(0), items).count() == 0
