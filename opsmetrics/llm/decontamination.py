"""Find benchmark items quoted in training documents, a few words changed or not."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.runtime import read_table

#: Word positions that a seed compares; the gaps may hold any word.
MASKS = ((0, 1, 3, 4), (0, 1, 3, 5), (0, 3, 5, 6))
#: Adjacent words that a seed compares for items of so many words. Those of one to four
#: words must match whole; in five to seven, the seeds above miss some changed words.
SHORT_ITEM_SEEDS = {1: 1, 2: 2, 3: 3, 4: 4, 5: 3, 6: 3, 7: 3}
MIN_WORDS = 10
MIN_SIMILARITY = 0.8
#: Words of benchmark text sent to the tasks at once (about 100 MB at most).
BLOCK_WORDS = 1_000_000
SCHEMA = "doc_id long, item_id long, first_word int, end_word int, same_words int"

_WORD = re.compile(r"\w+")
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_FILTER_BITS = 22
#: Matching pairs of seeds that are held at once.
_PAIRS = 2_000_000


def _word_hashes(text: str | None) -> np.ndarray:
    words = _WORD.findall((text or "").lower())
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """The hash of the masked words at every start position."""
    n = len(words) - mask[-1]
    if n <= 0:
        return words[:0]
    total = np.zeros(n, np.uint64)
    for offset, factor in zip(mask, _FACTORS):
        total += (words[offset : offset + n] ^ (words[offset : offset + n] >> np.uint64(31))) * factor
    return total ^ (total >> np.uint64(29))


def longest_overlap(same: np.ndarray, min_similarity: float = MIN_SIMILARITY) -> tuple[int, int]:
    """The longest stretch of ``same`` of which at least ``min_similarity`` is true."""
    gain = np.concatenate(([0.0], np.cumsum(same - min_similarity)))
    lowest = np.minimum.accumulate(gain)
    # lowest only falls, so the first start at or below each end can be looked up.
    first = np.searchsorted(-lowest, -(gain + 1e-9))
    end = int(np.argmax(np.arange(len(gain)) - first))
    return int(first[end]), end


class _ItemIndex:
    """Seeds of a block of benchmark items, hashed in the process that uses them."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids = [i for i, _ in items]
        self.words = [_word_hashes(text) for _, text in items]
        self.by_mask = []
        sizes = np.array([len(w) for w in self.words])
        own = np.array([SHORT_ITEM_SEEDS.get(n, 0) for n in sizes])
        chosen = [(mask, sizes >= 5) for mask in MASKS] + [(tuple(range(n)), own == n) for n in sorted({*SHORT_ITEM_SEEDS.values()})]
        for mask, used in chosen:
            if not used.any():
                continue
            which = np.flatnonzero(used)
            seeds = [_seeds(self.words[i], mask) for i in which]
            keys = np.concatenate(seeds)
            item = np.repeat(which, [len(s) for s in seeds])
            at = np.concatenate([np.arange(len(s)) for s in seeds])
            again = (at > 0) & (keys == np.roll(keys, 1))
            order = np.argsort(keys, kind="stable")
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_mask.append((mask, maybe, [(keys[o], item[o], at[o]) for o in (order, order[~again[order]])]))

    def alignments(self, words: np.ndarray) -> np.ndarray:
        """Distinct (item, start of the item in ``words``) at which a seed agrees.

        Where a seed equals the one before it, both in the text and in the item, the
        pair before has given the same alignment already. So a word repeated over
        and over costs a pair for each position, not for every two positions.
        """
        shift = max(map(len, self.words))  # an item may start before the words do
        width = len(words) + shift + 1
        found = [np.zeros(0, np.int64)]
        for mask, maybe, (every, first_of_run) in self.by_mask:
            seeds = _seeds(words, mask)
            where = np.flatnonzero(maybe[seeds >> np.uint64(64 - _FILTER_BITS)])
            again = (where > 0) & (seeds[where] == seeds[where - 1])
            for at_words, (keys, item, at) in ((where[~again], every), (where[again], first_of_run)):
                low, high = np.searchsorted(keys, seeds[at_words]), np.searchsorted(keys, seeds[at_words], side="right")
                pairs = np.cumsum(high - low)
                cuts = np.searchsorted(pairs, np.arange(_PAIRS, pairs[-1] if len(pairs) else 0, _PAIRS))
                for part, start, end in zip(*(np.split(a, cuts) for a in (at_words, low, high)), strict=True):
                    counts = end - start
                    row = np.repeat(start, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                    found.append(np.unique(item[row] * width + np.repeat(part, counts) - at[row] + shift))
        item, start = np.divmod(np.unique(np.concatenate(found)), width)
        return np.stack([item, start - shift], axis=1)


def _scan(items, min_words: int, min_similarity: float):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = _ItemIndex(items.value)
        for batch in batches:
            texts = [_word_hashes(t) for t in batch["text"]]
            # One long row of words for the batch; alignments are cut at the text's own ends below.
            ends = np.cumsum([len(t) for t in texts])
            words = np.concatenate([*texts, np.zeros(0, np.uint64)])
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for item, start in index.alignments(words).tolist():
                own = index.words[item]
                # An alignment may touch several short texts of the batch.
                doc = int(np.searchsorted(ends, max(start, 0), side="right"))
                while doc < len(texts) and (begin := int(ends[doc]) - len(texts[doc])) < start + len(own):
                    if best.get((doc, item), (0,))[0] == len(own):
                        doc += 1  # all of it was found further up
                        continue
                    low, high = max(start, begin), min(start + len(own), int(ends[doc]))
                    same = words[low:high] == own[low - start : high - start]
                    a, b = longest_overlap(same, min_similarity)
                    if b - a >= min(len(own), max(5, min_words)):
                        hit = (int(same[a:b].sum()), -(low - begin + a), low - begin + b)
                        best[doc, item] = max(hit, best.get((doc, item), hit))
                    doc += 1
            ids = batch["doc_id"].tolist()
            yield pd.DataFrame(
                [(ids[d], index.ids[i], -first, end, n) for (d, i), (n, first, end) in best.items()],
                columns=["doc_id", "item_id", "first_word", "end_word", "same_words"],
            )

    return search


def _blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[int, str]]]:
    block, words = [], 0
    for row in items.toLocalIterator():
        block.append((row.item_id, row.text))
        words += row.text.count(" ") + 1
        if words >= block_words:
            yield block
            block, words = [], 0
    if block:
        yield block


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """One row per document and benchmark item that it quotes.

    Spaced seeds find candidates: a fixed mask hashes some words of a window and
    skips the others, so a changed word under a gap does not hide the match. Each
    agreeing seed aligns the item with the document, and the longest stretch of
    which ``min_similarity`` is the same words must span ``min_words`` (or the
    whole item, if that is shorter). first_word and end_word count words of the
    document, end exclusive.

    The benchmark is joined in blocks of ``block_words``, each broadcast to one
    pass over the documents, so memory is bounded however long the benchmark is
    and no document text is shuffled. Items of equal text are searched for once, and
    each is reported. Items of under five words match where they occur unchanged.
    NULL and empty texts match nothing; of rows that share a doc_id each is searched; rows without a doc_id are skipped; other columns are ignored.
    """
    spark = docs.sparkSession
    named = benchmark.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select("item_id", "text").distinct()
    items = named.groupBy("text").agg(F.min("item_id").alias("item_id"))
    texts = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    found = [
        texts.mapInPandas(_scan(spark.sparkContext.broadcast(block), min_words, min_similarity), SCHEMA)
        for block in _blocks(items, block_words)
    ]
    if not found:
        return spark.createDataFrame([], SCHEMA)
    equal = named.join(items.withColumnRenamed("item_id", "searched_id"), "text").select(F.col("item_id").cast("long").alias("item_id"), "searched_id")
    hits = reduce(DataFrame.unionByName, found).withColumnRenamed("item_id", "searched_id")
    return hits.join(equal, "searched_id").select("doc_id", "item_id", "first_word", "end_word", "same_words")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents quote which benchmark items."""
    return benchmark_overlaps(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
