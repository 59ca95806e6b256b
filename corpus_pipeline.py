"""Prepare a training corpus from raw documents, one filter after another.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps,
with the columns it got; the last returns them in training order. ``run`` writes
every stage's result as Parquet and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.llm import decontamination, mixing, secret_scan, simhash, toxicity
from opsmetrics.llm.tables import stored
from opsmetrics.runtime import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that score as toxic; the model learns from labelled ones.

    NULL and empty texts are scored like any other; every other row and column stays.
    """
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(read_table(spark, sf_dir, "labels")))
    return docs.where(model.score(F.col("text")) < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate class.

    Rows without an id belong to no class and stay. Rows that share an id are
    told apart by their texts; of rows with the same id and text one stays.
    """
    named = docs.where(F.col("doc_id").isNotNull()).select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")
    rows = simhash.near_duplicates(named, simhash.SHINGLE_WORDS, simhash.MAX_BITS).groupBy("doc_id").agg(
        F.count("*").alias("n"), F.any_value("component_id").alias("kept")
    )
    is_copy = F.col("doc_id") != F.col("kept")
    surplus = stored(rows.where(is_copy | (F.col("n") > 1)).select("doc_id.*", is_copy.alias("is_copy")), "copies")
    repeated = surplus.where(~F.col("is_copy"))

    def listed(table: DataFrame) -> Column:
        return (docs["doc_id"] == table["doc_id"]) & (F.xxhash64(docs["text"]) == table["text_hash"])

    kept = docs.join(surplus, listed(surplus), "left_anti")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, listed(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that quote a benchmark item, but no other row with the same id."""
    row_key = F.xxhash64(docs["doc_id"], docs["text"])
    leaks = decontamination.benchmark_overlaps(docs.select(row_key.alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("row_key")).distinct()
    return docs.join(leaks, row_key == leaks["row_key"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document, with its secrets replaced and its length brought up to date."""
    secrets = "secrets"
    while secrets in docs.columns:
        secrets += "_"
    found = secret_scan.scan_secrets(docs, redact=True, column=secrets)
    new = {"text": F.col(secrets)["text"]}
    if "n_chars" in docs.columns:
        changed = F.size(F.col(secrets)["spans"]) > 0
        new["n_chars"] = F.when(changed, F.length(new["text"])).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return found.withColumns(new).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each time the mix takes a document, ordered by position in the run.

    Documents without words have a place like any other; those without a source are a
    source of their own.
    """
    return mixing.training_order(mixing.assign_positions(docs, mixing.weight_schedule(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each reads what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
