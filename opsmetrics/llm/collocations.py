"""Find the fixed phrases of each language: words that stand together more often than chance allows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsmetrics.llm.phrase_trie import PhraseTrie
from opsmetrics.llm.tables import stored
from opsmetrics.llm.word_runs import Words, byte_set, equal_runs, find_words, shards
from opsmetrics.runtime import read_table

MIN_COUNT = 100
MAX_WORDS = 5
TOP_PHRASES = 2000
NO_LANG = "und"

_BREAK = byte_set((0x0A, 0x0D), *[(ord(c), ord(c)) for c in ".,;:!?"])
_WORD = ~(_BREAK | byte_set((0x09, 0x09), (0x20, 0x20)))
#: Text positions that a task counts at once.
_POSITIONS = 2_000_000


def _words_by_lang(shard: pa.RecordBatch) -> tuple[Words, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The shard's words, the language of each distinct (word, language), its first word, count, and each word's number."""
    words = find_words(shard["text"], _WORD)
    first, rank = equal_runs(words)
    lang = shard["lang"].dictionary_encode()
    n = len(lang.dictionary)
    keys, place, counts = np.unique(rank * n + lang.indices.to_numpy()[words.row], return_inverse=True, return_counts=True)
    return words, lang.dictionary.take(pa.array(keys % n)), first[keys // n], counts, place


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in shards(batches):
        words, langs, first, counts, _ = _words_by_lang(shard)
        yield pa.record_batch([langs, words.strings(first), pa.array(counts.astype(np.int64))], ["lang", "word", "n"])


def _number_words(vocabulary: Broadcast):
    """Turn texts into arrays of word numbers, with 0 for rare words and where a piece of text ends."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {pair: i for i, pair in enumerate(zip(*vocabulary.value, strict=True), 1)}
        for shard in shards(batches):
            words, langs, first, _, place = _words_by_lang(shard)
            if not len(place):
                continue
            pairs = zip(langs.to_pylist(), words.strings(first).to_pylist(), strict=True)
            own = np.fromiter((known.get(p, 0) for p in pairs), np.int32, len(first))[place]
            breaks = np.cumsum(_BREAK[words.data], dtype=np.int32)[words.start]
            new_row = np.diff(words.row, prepend=-1) != 0
            at = np.arange(len(own)) + np.cumsum(new_row | (np.diff(breaks, prepend=0) != 0))
            line = np.zeros(at[-1] + 2, np.int32)
            line[at] = own
            starts = at[new_row]
            # One 0 parts what stands apart; more would only take room.
            keep = (line != 0) | (np.append(line[1:], 0) != 0)
            size = np.add.reduceat(keep.astype(np.int64), starts)
            ends = np.concatenate(([0], np.cumsum(size + 1)))
            packed = np.zeros(ends[-1], np.int32)
            kept = np.flatnonzero(keep[starts[0] :]) + starts[0]
            packed[np.arange(len(kept)) + np.repeat(np.arange(len(size)), size)] = line[kept]
            offsets = (4 * ends).astype(np.int64)
            column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
            yield pa.record_batch([column.cast(pa.binary())], ["words"])

    return number


def _count_extensions(trie: Broadcast, n_words: int):
    """Count phrases of ``n_words`` words whose first and last ``n_words - 1`` words are phrases of the trie."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases: PhraseTrie = trie.value
        for batch in batches:
            line = np.frombuffer(b"".join(batch["words"].to_pylist()), np.int32)
            for at in range(0, len(line), _POSITIONS):
                word = line[at : at + _POSITIONS + n_words - 1]
                state = word
                # All positions take their next word together, one level of the trie at a time.
                for level in range(1, n_words - 1):
                    state = phrases.advance(state[:-1], word[level:])
                start = np.flatnonzero((state[:-1] > 0) & (state[1:] > 0))
                found, place = np.unique((state[start].astype(np.int64) << 32) | word[start + n_words - 1], return_inverse=True)
                yield pa.record_batch([pa.array(found), pa.array(np.bincount(place, minlength=len(found)).astype(np.int64))], ["phrase", "n"])

    return count


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """``(lang, phrase, words, n)``: phrases of 1 to ``max_words`` words that occur ``min_count`` times in their language.

    A row without a phrase holds the number of all words of the language. Phrases
    don't cross punctuation or line breaks. They are found by length: a phrase can only
    be frequent if the one without its last word and the one without its first are, so
    each pass over the numbered texts walks them through a broadcast trie of the
    shorter phrases and counts only what extends those on both sides. The tries
    hold at most one phrase for every ``min_count`` words of text and length, in
    about 30 bytes; for a larger corpus, raise ``min_count`` with it.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANG)).alias("lang"), F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n")).select("lang", F.lit(None).cast("string").alias("phrase"), F.lit(0).alias("words"), "n")

    words = counts.where(F.col("n") >= min_count).orderBy("lang", F.desc("n"), "word").toArrow()
    lang, phrase = words["lang"].to_pylist(), words["word"].to_pylist()
    found = [words.rename_columns(["lang", "phrase", "n"]).append_column("words", pa.array(np.ones(len(words), np.int32)))]
    trie = PhraseTrie(len(words))
    numbered = stored(texts.mapInArrow(_number_words(spark.sparkContext.broadcast((lang, phrase))), "words binary"), "numbered-texts")
    names = dict(enumerate(zip(lang, phrase, strict=True), 1))
    for n_words in range(2, max_words + 1):
        longer = numbered.mapInArrow(_count_extensions(spark.sparkContext.broadcast(trie), n_words), "phrase long, n long")
        longer = longer.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).toArrow()
        if not len(longer):
            break
        key = longer["phrase"].to_numpy()
        state, last = key >> 32, key & 0xFFFFFFFF
        texts_of = [(names[s][0], f"{names[s][1]} {phrase[w - 1]}") for s, w in zip(state.tolist(), last.tolist(), strict=True)]
        names = dict(zip(trie.add(state, last).tolist(), texts_of, strict=True))
        own_lang, own_phrase = map(list, zip(*texts_of, strict=True))
        found.append(pa.table({"lang": own_lang, "phrase": own_phrase, "n": longer["n"], "words": pa.array(np.full(len(longer), n_words, np.int32))}))
    schema = "lang string, phrase string, n long, words int"
    phrases = spark.createDataFrame(pa.concat_tables([t.cast(_ARROW) for t in found]), schema)
    return phrases.select("lang", "phrase", "words", "n").unionByName(totals)


_ARROW = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64()), ("words", pa.int32())])


def _exact_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """``floor(1000 * a * n / (left * right))`` in whole numbers of 38 digits."""
    a, n, left, right = (c.cast(f"decimal({digits},0)") for c, digits in ((a, 14), (n, 18), (left, 18), (right, 18)))
    return F.call_function("div", a * F.lit(1000).cast("decimal(4,0)") * n, left * right)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP_PHRASES) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's phrases that hold together best.

    A phrase of 2 to ``max_words`` words that occurs a times, at least ``min_count``,
    is cut in two where that scores lowest (ties: the first place). Its score is a
    thousand times how much more often the parts, found l and r times, meet than they
    would among n words by chance. Phrases that occur only inside a longer one
    are left out. The best ``top`` are returned, ties by a, then in byte order.

    NULL texts count as empty, NULL languages as 'und'; repeated rows count as often
    as they occur, other columns are ignored, and an empty table has no phrases.
    """
    known = stored(frequent_phrases(docs, min_count, max_words), "phrases")
    phrases = known.where("words > 0").drop("words")
    long = known.where("words > 1")
    parts = F.split("phrase", " ")
    shorter = [F.array_join(F.slice(parts, F.lit(at), F.col("words") - 1), " ") for at in (1, 2)]
    covered = long.select("lang", F.explode(F.array(*shorter)).alias("phrase"), "n").distinct()
    own = long.join(covered, ["lang", "phrase", "n"], "left_anti")
    cuts = own.select("lang", "phrase", F.col("n").alias("a"), parts.alias("parts"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang",
        "phrase",
        "a",
        "cut",
        F.array_join(F.slice("parts", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("parts", F.col("cut") + 1, F.col("words") - F.col("cut")), " ").alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    cuts = cuts.join(known.where("words = 0").select("lang", "n"), "lang")
    score = _exact_score(F.col("a"), F.col("n"), F.col("l"), F.col("r"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "n", "lowest.*").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fixed phrases of each language of the documents."""
    return collocations(read_table(spark, sf_dir, "documents"))
