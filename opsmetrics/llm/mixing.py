"""Mix document sources to target weights that change over the training run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsmetrics.llm.tables import stored
from opsmetrics.runtime import read_table

#: Documents of a source are dealt to so many chunks, whose sums give each its running total.
CHUNKS = 4096
#: Relative weights of the sources in order of name, repeating.
WEIGHT_CYCLE = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _key(source: Column) -> Column:
    """A join key under which NULL is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, schedule: DataFrame, total_share: float, max_repeats: int) -> DataFrame:
    """Words to take from each source: ``(key, source_size, target, knots)``.

    ``schedule (source, at, weight)`` holds each source's weight at points of the
    run from 0 to 1, linear in between. A source's share is the integral of its
    weight. No target exceeds ``max_repeats`` times the source's size; what is
    left over goes to the other sources by weight. ``knots`` holds the integral
    up to each point.
    """
    curve = Window.partitionBy("key").orderBy("at")
    step = F.coalesce((F.col("at") - F.lag("at").over(curve)) * (F.col("weight") + F.lag("weight").over(curve)) / 2, F.lit(0.0))
    knots = (
        schedule.select(_key(F.col("source")).alias("key"), F.col("at").cast("double"), F.col("weight").cast("double"))
        .withColumn("area", step)
        .withColumn("area", F.sum("area").over(curve))
        .groupBy("key")
        .agg(F.max("area").alias("weight"), F.array_sort(F.collect_list(F.struct("at", "area", "weight"))).alias("knots"))
    )
    sources = sizes.join(knots, "key").withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    # Sources reach their caps in this order as the common rate of words per weight rises.
    order = Window.orderBy(F.col("cap") / F.nullif("weight", F.lit(0.0)), "key")
    filled = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(total_share)
    return (
        sources.withColumn("rate", (total - filled) / F.nullif(open_weight, F.lit(0.0)))
        .withColumn("rate", F.max("rate").over(Window.partitionBy()))
        .select("key", "source_size", F.coalesce(F.least("cap", F.col("rate") * F.col("weight")), F.lit(0.0)).alias("target"), "knots")
    )


def _time_of(share: Column) -> Column:
    """When the integral of the source's weight reaches ``share`` of its total."""
    area = share * F.element_at("knots", -1)["area"]
    pieces = F.arrays_zip(F.slice("knots", 1, F.size("knots") - 1).alias("a"), F.slice("knots", 2, F.size("knots") - 1).alias("b"))

    def within(so_far: Column, piece: Column) -> Column:
        k, after = piece["a"], piece["b"]
        rest = area - k["area"]
        slope = (after["weight"] - k["weight"]) / (after["at"] - k["at"])
        root = F.sqrt(F.greatest(k["weight"] * k["weight"] + 2 * slope * rest, F.lit(0.0)))
        at = F.least(k["at"] + F.coalesce(F.try_divide(2 * rest, k["weight"] + root), F.lit(0.0)), after["at"])
        return F.when(rest >= 0, at).otherwise(so_far)

    return F.aggregate(pieces, F.lit(0.0), within)


def assign_positions(
    docs: DataFrame, schedule: DataFrame, total_share: float = TOTAL_SHARE, max_repeats: int = MAX_REPEATS, size: Column | None = None
) -> DataFrame:
    """``docs`` with ``mix``: size, source_size, target, taken and positions.

    ``size`` gives a document's size where ``docs`` comes without texts, so that they need not be moved; by default
    the words of its text are counted. A column named ``mix`` is replaced.

    A source's documents form a line in the order of a hash of their ids, walked
    once for each repeat. Those whose middle lies before the source's target are
    taken, and the place of that middle, put through the inverse of the source's
    cumulative demand, is its position in the run (0 to 1). ``positions`` has one
    entry for each time the document is taken.

    Running totals come from the sums of small chunks, so no task holds a source.
    NULL is a source like any other; a source without a schedule gets no words.
    A NULL or empty text has size 0 and position of its place. Equal ids keep
    their own rows. All other columns pass through.
    """
    docs = docs.drop("mix")
    # A bit of the hash beyond the chunk number orders the documents inside a chunk.
    place = F.xxhash64(F.col("doc_id"), F.lit("mix"))
    sized = docs.select(
        F.struct(*docs.columns).alias("doc"),
        _key(F.col("source")).alias("key"),
        F.pmod(place, F.lit(CHUNKS)).alias("chunk"),
        place.alias("place"),
        (word_count(F.col("text")) if size is None else size).alias("size"),
    )
    chunks = stored(sized.groupBy("key", "chunk").agg(F.sum("size").alias("chunk_size")), "mix-chunks")
    targets = source_targets(chunks.groupBy("key").agg(F.sum("chunk_size").alias("source_size")), schedule, total_share, max_repeats)
    before = F.sum("chunk_size").over(Window.partitionBy("key").orderBy("chunk")) - F.col("chunk_size")
    offsets = chunks.withColumn("before", before).drop("chunk_size")
    totals = chunks.groupBy("key").agg(F.sum("chunk_size").alias("source_size"))
    plan = offsets.join(totals, "key").join(targets.drop("source_size"), "key", "left")
    inside = Window.partitionBy("key", "chunk").orderBy("place", "doc.doc_id", "size")
    middle = F.col("before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    reached = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda n: F.col("middle") + n * F.col("source_size")),
        lambda at: at < F.col("target"),
    )
    return (
        sized.join(plan, ["key", "chunk"])
        .withColumn("middle", middle)
        .withColumn("target", F.coalesce("target", F.lit(0.0)))
        .withColumn("reached", reached)
        .withColumn(
            "mix",
            F.struct(
                "size",
                "source_size",
                "target",
                (F.size("reached") * F.col("size")).alias("taken"),
                F.transform("reached", lambda at: _time_of(F.try_divide(at, F.col("target")))).alias("positions"),
            ),
        )
        .select("doc.*", "mix")
    )


def training_order(assigned: DataFrame) -> DataFrame:
    """One row for each time a document is taken, range-sorted by ``position``, which replaces a column of that name."""
    taken = assigned.withColumn("position", F.explode("mix.positions")).drop("mix")
    return taken.orderBy("position", "doc_id")


def weight_schedule(docs: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE) -> DataFrame:
    """A schedule for every source of ``docs``: weights repeat in order of name, NULL last.

    Every other source starts at one and a half times its weight and ends at half
    of it, and the rest do the reverse, so the mean weight is the one given.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in cycle]), (F.pmod("rank", F.lit(len(cycle))) + 1).cast("int"))
    tilt = F.when(F.pmod("rank", F.lit(2)) == 0, 0.5).otherwise(-0.5)
    return (
        docs.select("source")
        .distinct()
        .withColumn("rank", rank)
        .select("source", F.explode(F.array(F.struct(F.lit(0.0).alias("at"), (weight * (1 + tilt)).alias("weight")), F.struct(F.lit(1.0).alias("at"), (weight * (1 - tilt)).alias("weight")))).alias("knot"))
        .select("source", "knot.*")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes of every document, in training order."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = assign_positions(docs, weight_schedule(docs), size=F.col("words"))
    return mixed.select("doc_id", "mix.*").orderBy("positions", "doc_id")
