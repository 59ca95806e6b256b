"""Fingerprint documents so that two versions tell how many paragraphs differ.

A fingerprint is an invertible Bloom lookup table over paragraph digests: every
digest is added to one cell in each of three rows, as a count, an xor of digests
and an xor of their checksums. Subtracting two tables cancels what the versions
share. A cell left with a single digest gives it away; taking that out of its
other cells uncovers more, until all differences are known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmetrics.llm.tables import stored

ROWS = 3
#: Cells in each row of a document's stored fingerprint.
WIDTH = 4
#: Passes over a subtracted table before it counts as failed.
PASSES = 12
#: A line break, white space after a sentence, or the end of one in a script that puts no space there.
_PARAGRAPH_END = (
    r"""\s*\n\s*|\s(?<=[.!?…]["'”’»)\]]{0,3}\s)\s*|(?<=[。！？])(?=[^。！？」』”’）])|(?<=[。！？][」』”’）])(?=[^」』”’）])"""
)


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct paragraphs of ``text``: its lines, cut at every sentence end.

    A sentence ends with its closing quotes and brackets. The cuts depend only on the
    text around them, so both versions of a line are cut alike.
    """
    parts = F.split(F.coalesce(text, F.lit("")), _PARAGRAPH_END)
    return F.array_distinct(F.transform(F.filter(parts, lambda p: F.trim(p) != ""), lambda p: F.xxhash64(p)))


def _cells(digest: Column, width: Column) -> list[Column]:
    """The digest's cell in each row, counted through the whole table."""
    bits = [F.pmod(F.call_function("shiftrightunsigned", digest, F.lit(21 * row)), width).cast("int") for row in range(ROWS)]
    return [place + row * width for row, place in enumerate(bits)]


def _added(digests: DataFrame, keys: list[str], width: Column) -> DataFrame:
    """Tables of ``digests (*keys, sign, digest)``: one row for each cell in use."""
    placed = digests.select(*keys, "sign", "digest", F.explode(F.array(*_cells(F.col("digest"), width))).alias("cell"))
    return placed.groupBy(*keys, "cell").agg(
        F.sum("sign").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor(F.hash("digest")).alias("check")
    )


def _peeled(table: DataFrame, keys: list[str], row: int) -> DataFrame:
    """One pass over one row of the table: digests that stand alone in a cell leave all their cells.

    A digest has one cell in a row, so it is taken out once. What was found is
    counted in an extra cell, number -1.
    """
    own_row = F.floor(F.col("cell") / F.col("width")) == row
    alone = own_row & (F.abs("n") == 1) & (F.hash("digest") == F.col("check"))

    def entry(cell: Column, n: Column, digest: Column, check: Column, found: Column) -> Column:
        return F.struct(cell.alias("cell"), n.alias("n"), digest.alias("digest"), check.alias("check"), found.alias("found"))

    kept = entry(*map(F.col, ("cell", "n", "digest", "check", "found")))
    cells = _cells(F.col("digest"), F.col("width"))
    taken = [entry(cells[r], -F.col("n"), F.col("digest"), F.col("check"), F.lit(0)) for r in range(ROWS) if r != row]
    counted = entry(F.lit(-1), F.lit(0).cast("long"), F.lit(0).cast("long"), F.lit(0), F.lit(1))
    entries = table.select(*keys, F.explode(F.when(alone, F.array(*taken, counted)).otherwise(F.array(kept))).alias("e")).select(*keys, "e.*")
    left = entries.groupBy(*keys, "cell").agg(
        F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"), F.sum("found").cast("int").alias("found")
    )
    return left.where("n <> 0 or digest <> 0 or cell = -1")


def _dealt(df: DataFrame) -> DataFrame:
    """``df`` by row, in parts small enough for the many cells that each row becomes."""
    return df.repartition(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row_id")


def count_differences(digested: DataFrame, name: str, others: list[str]) -> DataFrame:
    """``(row_id, pair, differences)``: how many digests only one of two sets holds.

    ``digested`` has row_id and arrays of distinct digests; the one called ``name``
    is compared with each of ``others``, which ``pair`` names. The first tables have two cells for
    each; pairs whose peeling gets stuck are tried again with twice as many, until
    none is left. All passes of a try work on one document's cells in place, so the
    digests are shuffled once a try.
    """
    done: list[DataFrame] = []
    keys, factor = ["row_id", "pair", "width"], 2
    rows = digested.select("row_id", name, *others, F.array(*map(F.lit, others)).alias("open"))
    while True:
        sides = F.array(*[F.struct(F.lit(o).alias("pair"), F.col(o).alias("b")) for o in others])
        open_pairs = (
            _dealt(rows)
            .select("row_id", F.col(name).alias("a"), "open", F.explode(sides).alias("side"))
            .select("row_id", "a", "open", "side.*")
            .where(F.array_contains("open", F.col("pair")))
        )
        width = F.ceil((F.size("a") + F.size("b")) * F.lit(factor / ROWS)).cast("int") + 2
        signed = F.concat(_signed("a", 1), _signed("b", -1))
        digests = open_pairs.select("row_id", "pair", width.alias("width"), F.explode(signed).alias("d")).select(*keys, "d.*")
        table = _added(digests, keys, F.col("width")).where("n <> 0 or digest <> 0").withColumn("found", F.lit(0))
        table = reduce(lambda t, i: _peeled(t, keys, i % ROWS), range(PASSES), table)
        stuck = F.bool_or((F.col("n") != 0) | (F.col("digest") != 0))
        counted = stored(table.groupBy("row_id", "pair").agg(F.sum("found").alias("differences"), stuck.alias("stuck")), "differences")
        done.append(counted.where(~F.col("stuck")).drop("stuck"))
        again = stored(counted.where("stuck").groupBy("row_id").agg(F.collect_list("pair").alias("open")), "stuck")
        if again.isEmpty():
            return reduce(DataFrame.unionByName, done)
        rows, factor = digested.select("row_id", name, *others).join(again, "row_id"), factor * 2


def _signed(side: str, sign: int) -> Column:
    return F.transform(side, lambda d: F.struct(F.lit(sign).alias("sign"), d.alias("digest")))


def fingerprints(digested: DataFrame, names: list[str]) -> DataFrame:
    """``digested`` reduced to row_id and, for each digest array in ``names``, its fingerprint as a string."""
    versions = F.concat(*map(_named, names))
    digests = _dealt(digested.select("row_id", *names)).select("row_id", F.explode(versions).alias("d")).select("row_id", "d.*")
    cells = _added(digests, ["row_id", "version"], F.lit(WIDTH))
    text = F.concat_ws(":", "cell", "n", F.hex("digest"), F.hex("check"))
    by_version = [F.array_join(F.array_sort(F.collect_list(F.when(F.col("version") == n, text))), " ").alias(n) for n in names]
    return cells.groupBy("row_id").agg(*by_version)


def _named(name: str) -> Column:
    return F.transform(name, lambda d: F.struct(F.lit(name).alias("version"), F.lit(1).alias("sign"), d.alias("digest")))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of ``versions (doc_id, text, edited, next_text)`` and how alike they are.

    Returns one row for each document: length and fingerprint of its text, digest
    and fingerprint of the edited version, and the text's likeness to the edited
    version and to the next document: paragraphs in both as a part of paragraphs in
    either, 1 for two texts without any. NULL texts count as empty, whose
    fingerprint is the empty string. Rows may share a doc_id or have none.
    """
    arrays = {"own": "text", "new": "edited", "next": "next_text"}
    texts = versions.select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        *[paragraph_digests(F.col(column)).alias(name) for name, column in arrays.items()],
    )
    digested = stored(texts.withColumns({f"{name}_size": F.size(name) for name in arrays}), "digests")
    found = count_differences(digested, "own", ["new", "next"]).groupBy("row_id").agg(
        *[F.max(F.when(F.col("pair") == n, F.col("differences"))).alias(f"{n}_differences") for n in ("new", "next")]
    )

    def likeness(name: str) -> Column:
        size, differences = F.col("own_size") + F.col(f"{name}_size"), F.coalesce(f"{name}_differences", F.lit(0))
        return F.when(size == 0, F.lit(1.0)).otherwise((size - differences) / (size + differences))

    prints = fingerprints(digested, ["own", "new"]).withColumnsRenamed({"own": "fingerprint", "new": "edited_fingerprint"})
    return (
        digested.join(found, "row_id", "left")
        .join(prints, "row_id", "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            F.coalesce("fingerprint", F.lit("")).alias("fingerprint"),
            F.coalesce("edited_fingerprint", F.lit("")).alias("edited_fingerprint"),
            likeness("new").alias("near_edited"),
            likeness("next").alias("near_next"),
        )
    )
