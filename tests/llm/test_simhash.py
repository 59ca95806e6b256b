import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from opsmetrics.llm import simhash
from opsmetrics.llm.components import connected_components

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text, k=4):
    """The definition, bit by bit."""
    words = [w for w in (text or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize(
    "text",
    [None, "", " \t\n", "one", "A b C d", "a a a a a a", "É Ünï code\x85 words HERE\x0band there", "x " * 300 + "y"],
)
def test_fingerprint_follows_its_definition(text):
    assert simhash.text_fingerprint(text) == plain_fingerprint(text)


def test_hash_is_the_one_spark_computes(spark):
    row = spark.createDataFrame([("einige wörter im text",)], "s string").select(F.xxhash64("s").alias("h")).first()
    assert row.h % 2**64 == xxhash.xxh64_intdigest("einige wörter im text".encode(), 42)


def brute_classes(bits, max_bits):
    root = list(range(len(bits)))
    for _ in bits:
        for i, a in enumerate(bits):
            for j, b in enumerate(bits):
                if (a ^ b).bit_count() <= max_bits:
                    root[i] = root[j] = min(root[i], root[j])
    return {frozenset(i for i, r in enumerate(root) if r == k) for k in set(root)}


@pytest.mark.parametrize("tile_rows", [50_000, 7])
def test_links_connect_exactly_the_close_fingerprints(spark, tile_rows):
    rng = random.Random(5)
    bits = [rng.getrandbits(64) for _ in range(20)]
    while len(bits) < 70:  # chains and tight groups around earlier ones
        near = rng.choice(bits)
        for b in rng.sample(range(64), rng.choice([1, 2, 4, 5, 6])):
            near ^= 1 << b
        bits.append(near)
    bits = list(dict.fromkeys(bits))
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(b,) for b in signed], "bits long")
    links = simhash.fingerprint_links(table, 4, tile_rows)
    found = {signed.index(r.node): signed.index(r.root) for r in connected_components(links).collect()}
    groups = {}
    for i in range(len(bits)):
        groups.setdefault(found.get(i, i), set()).add(i)
    assert {frozenset(g) for g in groups.values()} == brute_classes(bits, 4)


def test_components_of_a_long_chain_with_odd_edges(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, 5), (7, 3), (3, 7), (None, 1)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 5: 5, 7: 3, 3: 3}


def test_near_duplicates_of_odd_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(5000))
    rows = [(9, long_text), (4, long_text + " end"), (2, None), (3, ""), (8, "  "), (6, "one two three four five"),
            (6, "one two three four five"), (None, "one two three four five")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"bits": F.lit("x"), "component_id": F.lit(1)})
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(2, 2), (3, 2), (4, 4), (6, 6), (6, 6), (8, 2), (9, 4)]


def test_near_duplicates_of_an_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
