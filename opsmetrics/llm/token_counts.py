"""Count tokens of whole texts without building their id sequences."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opsmetrics.runtime import read_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: Distinct pre-tokens whose counts a task remembers before it starts afresh.
MAX_KNOWN = 500_000
#: Longer pre-tokens, such as whole texts without spaces, are counted each time, so what a task remembers stays small.
LONGEST_KNOWN = 100

#: A single space between two other characters always opens a new pre-token, which no merge crosses.
_CUT = re.compile(r"(?<=\S) (?=\S)")


def _spec(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    before = Tokenizer.from_str(spec).pre_tokenizer
    if type(before).__name__ != "ByteLevel" or before.add_prefix_space:
        raise ValueError(f"{path} is not a byte-level vocabulary without prefix space; its texts can't be counted in pieces")
    return spec


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``n_tokens``, as the tokenizer file counts the whole text.

    Cuts texts into pre-tokens, counts the pieces of each distinct one once, and
    sums those counts over the text. A string of a special token inside a text is
    that token; no begin or end tokens are added. NULL and empty texts have none.
    The vocabulary is read once here and sent to the tasks, so it needs to exist on
    this machine only. Every row and column is kept, but for an earlier ``n_tokens``.
    """
    spec = docs.sparkSession.sparkContext.broadcast(_spec(vocabulary))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = Tokenizer.from_str(spec.value)
        pieces: dict[str, int] = {}
        for texts in batches:
            counts = []
            for text in texts:
                first, *rest = _CUT.split(text or "")
                new = [p for p in {first, *(" " + r for r in rest)} if p not in pieces]
                if len(pieces) + len(new) > MAX_KNOWN:
                    pieces.clear()
                    new = list({first, *(" " + r for r in rest)})
                for piece in new:
                    pieces[piece] = len(tokenizer.encode(piece, add_special_tokens=False))
                counts.append(pieces[first] + sum([pieces[" " + r] for r in rest]))
                for piece in new:
                    if len(piece) > LONGEST_KNOWN:
                        del pieces[piece]
            yield pd.Series(counts, dtype="int64")

    return docs.withColumn("n_tokens", tokens("text"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
