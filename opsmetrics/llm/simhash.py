"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint takes, for each bit, the majority over the
hashes of its word shingles. Documents link when their fingerprints differ in at
most a few bits, and everything reachable over links is one class.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm.components import connected_components
from opsmetrics.llm.tables import stored
from opsmetrics.runtime import read_table

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of one whole text; 0 if it has no words.

    Words are runs of anything but ASCII white space, A-Z in lower case; a text
    of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at : at + (1 << 16)]
        set_bits += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of every document as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return docs.select("doc_id", simhash("text").alias("bits"))


def _star_links(group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each member of ``group`` to the root of its local component.

    Walks outward from a root and takes whatever is reached out of the rest, so
    a tight group costs little more than one comparison per member.
    """
    members, roots = [], []
    rest = group
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        frontier = [root]
        while frontier and len(rest):
            near = np.bitwise_count(rest ^ frontier.pop()) <= max_bits
            if near.any():
                reached = rest[near]
                frontier.extend(reached)
                members.append(reached)
                roots.append(np.full(len(reached), root))
                rest = rest[~near]
    if not members:
        return group[:0], group[:0]
    return np.concatenate(members), np.concatenate(roots)


def _link_buckets(max_bits: int):
    """Turn a stream of rows sorted by bucket into the links inside each bucket."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def within(keys: np.ndarray, bits: np.ndarray) -> pd.DataFrame:
            change = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            starts = np.concatenate(([0], change))
            sizes = np.diff(np.concatenate((starts, [len(keys)])))
            two = starts[sizes == 2]
            near = np.bitwise_count(bits[two] ^ bits[two + 1]) <= max_bits
            a, b = [bits[two + 1][near]], [bits[two][near]]
            for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
                member, root = _star_links(bits[start : start + size], max_bits)
                a.append(member)
                b.append(root)
            return pd.DataFrame({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if batch.empty:
                continue
            keys = batch[["part", "prefix", "tiles"]].to_numpy(np.int64)
            bits = batch["bits"].to_numpy(np.int64).view(np.uint64)
            last = int(np.argmax((keys == keys[-1]).all(axis=1)))  # where the last bucket begins
            if last or (held and (held[0][0][-1] != keys[0]).any()):
                parts = [*held, (keys[:last], bits[:last])]
                yield within(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
                held = []
            held.append((keys[last:], bits[last:]))
        if held:
            yield within(np.concatenate([p[0] for p in held]), np.concatenate([p[1] for p in held]))

    return links


def fingerprint_links(distinct_bits: DataFrame, max_bits: int = MAX_BITS, tile_rows: int = 50_000) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` of each other.

    The 64 bits are cut into ``max_bits + 2`` blocks. Two fingerprints that
    differ in at most ``max_bits`` bits agree in at least two blocks, so each is
    filed once under every pair of blocks and compared with its bucket only. A
    bucket yields one link per member, enough to connect it, not all its pairs.
    A bucket of more than ``tile_rows`` fingerprints is cut into tiles, and every
    two tiles are compared in a bucket of their own.
    """
    n = max_bits + 2
    edges = [round(64 * i / n) for i in range(n + 1)]
    blocks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(n)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    filed = distinct_bits.select(
        "bits",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("part"), F.col("bits").bitwiseAND(F.lit(m)).alias("prefix")) for i, m in enumerate(signed)])
        ).alias("bucket"),
    ).select("bits", "bucket.*")
    crowded = (
        filed.groupBy("part", "prefix")
        .count()
        .where(F.col("count") > tile_rows)
        .select("part", "prefix", F.ceil(F.col("count") / tile_rows).cast("int").alias("n_tiles"))
    )
    own = F.pmod(F.xxhash64("bits"), F.col("n_tiles")).cast("int")
    other = F.explode(F.when(F.col("n_tiles").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
    tiled = (
        filed.join(crowded, ["part", "prefix"], "left")
        .select("part", "prefix", "bits", "n_tiles", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
        .select(
            "part",
            "prefix",
            (F.least("own", "other") * F.coalesce("n_tiles", F.lit(1)) + F.greatest("own", "other")).cast("long").alias("tiles"),
            "bits",
        )
    )
    return (
        tiled.repartition("part", "prefix", "tiles")
        .sortWithinPartitions("part", "prefix", "tiles")
        .mapInPandas(_link_buckets(max_bits), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, tile_rows: int = 50_000
) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every document with an id.

    component_id is the smallest doc_id reachable over links, the document's own
    included. Equal fingerprints always link; a NULL, empty or blank text has
    fingerprint 0 and links like any other. Rows that repeat a doc_id are
    returned as often as they occur, and rows without a doc_id not at all. Other
    columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    texts = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(texts.select("bits"), max_bits, tile_rows))
    joined = texts.join(roots.withColumnRenamed("node", "bits"), "bits")
    lowest = joined.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    linked = joined.join(lowest, "root").select("bits", "linked_id")
    classes = texts.join(linked, "bits", "left").select("bits", F.coalesce("linked_id", "first_id").alias("component_id"))
    return marked.join(classes, "bits").select("doc_id", "bits", "component_id")


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document, with its fingerprint in hex."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
