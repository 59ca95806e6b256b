"""Compare the vocabularies of a corpus's sources, language by language.

Shows which sources write alike and which terms set a source apart, so that a
mislabelled, machine-written or scraped source is found before it is mixed in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsmetrics.llm.tables import stored
from opsmetrics.llm.word_runs import byte_set, equal_runs, find_words, shards
from opsmetrics.runtime import read_table

#: A term counts if so many documents of its language hold it,
MIN_DOCS = 3
#: and a source lists so many of the terms that set it apart.
TOP_TERMS = 200
#: Shares are whole numbers out of this many.
SCALE = 1_000_000_000
#: Terms of one language that a task compares at once over all sources.
BLOCK_TERMS = 4096

#: A-Z, a-z and every character beyond ASCII.
_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _shard_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in shards(batches):
        words = find_words(shard["text"], _LETTERS)
        first, rank = equal_runs(words)
        # Runs of equal words, then of equal words in one document, then in one group.
        rows = len(shard)
        in_row, n = np.unique(rank * rows + words.row, return_counts=True)
        group = _groups(shard)
        term, row = in_row // rows, in_row % rows
        n_groups = int(group.max()) + 1
        in_group, place = np.unique(term * n_groups + group[row], return_inverse=True)
        one_row = np.unique(group, return_index=True)[1]
        of = pa.array(one_row[in_group % n_groups])
        yield pa.record_batch(
            [
                shard["lang"].take(of),
                shard["source"].take(of),
                words.strings(first[in_group // n_groups]),
                pa.array(np.bincount(place, n, len(in_group)).astype(np.int64)),
                pa.array(np.bincount(place, minlength=len(in_group)).astype(np.int64)),
            ],
            ["lang", "source", "term", "n", "docs"],
        )


def _groups(shard: pa.RecordBatch) -> np.ndarray:
    """A number for each row's (lang, source)."""
    lang, source = (shard[c].dictionary_encode() for c in ("lang", "source"))
    pair = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    return np.unique(pair, return_inverse=True)[1]


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``(lang, source, term, n, total)`` for terms that ``min_docs`` documents of the language hold.

    n counts the term's occurrences in the source, total those in the language. NULL
    texts, languages and sources count as ''; each row is a document of its own.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = texts.mapInArrow(_shard_counts, "lang string, source string, term string, n long, docs long")
    by_source = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # A term has at most one row for each source here, however common it is.
    term = Window.partitionBy("lang", "term")
    marked = by_source.withColumns({"in_docs": F.sum("docs").over(term), "total": F.sum("n").over(term)})
    return marked.where(F.col("in_docs") >= min_docs).select("lang", "source", "term", "n", "total")


def _share(n: Column, all_n: Column, n_terms: Column) -> Column:
    """``1 + floor(SCALE * (n + 1) / (all_n + n_terms))`` in whole numbers of 38 digits."""
    whole = [c.cast("decimal(19,0)") for c in (n + 1, all_n + n_terms)]
    return F.lit(1).cast("long") + F.call_function("div", whole[0] * F.lit(SCALE).cast("decimal(10,0)"), whole[1])


def _block_distances(key: tuple, terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every source from every other, summed over one block of terms."""
    names = sources["source"].tolist()
    at = {name: i for i, name in enumerate(names)}
    place, columns = pd.factorize(terms["term"])
    share = np.repeat(sources["none"].to_numpy(np.int64)[:, None], len(columns), axis=1)
    share[[at[s] for s in terms["source"]], place] = terms["p"]
    found = []
    for i, name in enumerate(names):
        apart = share[i] - share
        value = (apart * apart // share).sum(axis=1)
        found += [(key[0], name, other, v) for other, v in zip(names, value.tolist(), strict=True) if other != name]
    return pd.DataFrame(found, columns=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what each source of a language diverges from.

    A source's share of a term is its smoothed part of all kept terms there, and the
    divergence of shares p from q is (p - q)^2 / q, in whole numbers. Part ``pair``
    lists the language's other sources with their divergence over all kept terms.
    Part ``term`` lists the ``top_terms`` terms that the source uses more than its
    language does. rank starts at 1 for each source and part, ties by item.

    NULL texts, languages and sources count as ''. A source without kept terms has no
    ``term`` rows; a language without any gives 0 for its pairs. Repeated rows count
    as often as they occur, other columns are ignored, and an empty table gives an
    empty result.
    """
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]
    counts = stored(term_counts(docs, min_docs), "term-counts")
    langs = counts.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.count_distinct("term").alias("n_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("source_n"))
    groups = docs.select(*keys).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.fillna(0, ["source_n", "lang_n", "n_terms"]), "sources")

    p, q = _share(F.col("n"), F.col("source_n"), F.col("n_terms")), _share(F.col("total"), F.col("lang_n"), F.col("n_terms"))
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q"), "n_terms")
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    # Terms are dealt to blocks; each block meets all sources of its language, used there or not.
    n_blocks = F.ceil(F.col("n_terms") / BLOCK_TERMS).cast("int")
    blocks = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), n_blocks).cast("int").alias("block"))
    unused = _share(F.lit(0), F.col("source_n"), F.col("n_terms")).alias("none")
    present = groups.where("n_terms > 0").select("lang", "source", unused, F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("block"))
    distances = (
        blocks.groupBy("lang", "block")
        .cogroup(present.groupBy("lang", "block"))
        .applyInPandas(_block_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item").join(distances, ["lang", "source", "item"], "left")
    pairs = pairs.fillna(0, ["value"]).withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(terms.withColumn("part", F.lit("term")).select(columns))


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of the documents diverge, and the terms that set each apart."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
