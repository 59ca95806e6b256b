"""Remove lines and sentences that repeat text found earlier in the corpus."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm.tables import stored
from opsmetrics.runtime import read_table

#: A line, or a sentence of it.
_UNIT = re.compile(r"[^\n]+?(?:[.!?](?=\s)|(?=\n)|\Z)")
_WORD = re.compile(r"\w+")
_SPANS = "array<struct<first:int,last:int>>"


def _units(text: str | None) -> Iterator[tuple[int, int, str]]:
    """Start, end and words in lower case of each unit of ``text`` that has words."""
    for unit in _UNIT.finditer(text or ""):
        if words := _WORD.findall(unit[0].lower()):
            yield unit.start(), unit.end(), " ".join(words)


def text_key() -> Column:
    """Tells rows apart that share a doc_id or have none."""
    return F.hash("text")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # A few texts at a time, as one may have very many units.
        rows, units, digests = [], [], []
        for row, text in enumerate(batch["text"]):
            own = [xxhash.xxh3_128_digest(words) for _, _, words in _units(text.as_py())]
            rows.append(np.full(len(own), row))
            units.append(np.arange(len(own), dtype=np.int32))
            digests += own
            if len(digests) > 200_000 or row == len(batch) - 1:
                of, pair = pa.array(np.concatenate(rows)), np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                place = [batch["doc_id"].take(of), batch["text_key"].take(of), pa.array(np.concatenate(units))]
                yield pa.record_batch([*place, pa.array(pair[:, 0].copy()), pa.array(pair[:, 1].copy())], ["doc_id", "text_key", "unit", "high", "low"])
                rows, units, digests = [], [], []


def unit_digests(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, unit, high, low)``: the numbered lines and sentences of each text, with a digest in two halves.

    The digest is that of the words in lower case, so case, spacing and punctuation
    don't count. Units without words are left out.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", text_key().alias("text_key"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_digests, f"doc_id {id_type}, text_key int, unit int, high long, low long")


def repeated_units(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, repeats)``: for each text, the numbers of its units that occur earlier.

    Of each digest the occurrence with the smallest doc_id stays, and the first in
    it; those without a doc_id come first. Rows with the same doc_id and text count
    as one document.
    """
    units = stored(unit_digests(docs), "units")
    place = F.struct("doc_id", "text_key", "unit")
    seen = units.groupBy("high", "low").agg(F.min(place).alias("kept"), F.count("*").alias("n"))
    # Written first: beside a plain table, Spark can split a digest that very many texts hold.
    repeated = stored(seen.where("n > 1").drop("n"), "repeated-units")
    later = units.join(repeated, ["high", "low"]).where(~place.eqNullSafe(F.col("kept")))
    return later.groupBy("doc_id", "text_key").agg(F.collect_set("unit").alias("repeats"))


def _without_units(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
    found = []
    for text, numbers in zip(texts, repeats, strict=True):
        if numbers is None:
            found.append((None, None))
            continue
        gone, parts, at, spans = set(numbers.tolist()), [], 0, []
        for is_gone, units in groupby(enumerate(_units(text)), lambda u: u[0] in gone):
            if is_gone:
                run = [(first, last) for _, (first, last, _) in units]
                spans.append({"first": run[0][0], "last": run[-1][1]})
                parts.append(text[at : run[0][0]])
                at = run[-1][1]
        found.append(("".join(parts) + text[at:], spans))
    return pd.DataFrame(found, columns=["text", "spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every line or sentence that occurs earlier cut out of ``text``.

    Space and punctuation between two cut neighbours go with them.
    A new last column, ``removed``, lists the cuts by their places in the original text, in
    code points, the end exclusive; it is NULL where nothing was cut, and replaces
    a column of that name. Every row is kept, also one whose text is NULL, empty or cut
    away whole. Repeated rows, and rows without a doc_id, are told apart by their
    texts; an empty table stays empty.
    """
    docs = docs.drop("removed")
    cuts = repeated_units(docs).select(F.col("doc_id").alias("_of_id"), F.col("text_key").alias("_of_text"), F.col("repeats").alias("_repeats"))
    joined = docs.join(cuts, docs["doc_id"].eqNullSafe(cuts["_of_id"]) & (text_key() == cuts["_of_text"]), "left")
    cut_units = F.pandas_udf(_without_units, f"text string, spans {_SPANS}")
    cut = joined.withColumn("_cut", cut_units(F.when(F.col("_repeats").isNotNull(), F.col("text")), "_repeats"))
    text = F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(F.col("_cut.text"))
    return cut.withColumns({"text": text, "removed": F.col("_cut.spans")}).select(*docs.columns, "removed")


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier document, or an earlier part of it, holds too."""
    return without_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
