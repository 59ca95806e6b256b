"""Council enrichment: tag four council lists with their council type and
attach each council's average house price and sales volume from two lookup
tables keyed by local-authority name.

Matching is exact by default (case, spaces and Unicode as stored); repeated
lookup names multiply rows and misses stay NULL. A case- and space-blind
variant and the diagnostics around unmatched names are provided too.

The lookups grow with the data like the lists do, so joins are plain left
joins: Spark broadcasts a side when its measured size is under the broadcast
threshold and otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.functions import money_sum
from opsmetrics.operators import tag_union
from opsmetrics.runtime import read_table, use_utc, work_dir
from opsmetrics.operators.ranking import fill_missing
from opsmetrics.sources import csv_scan, csv_sink, parquet_sink
from opsmetrics.sources.files import CSV_FORMAT

# Council type named by each list.
COUNCIL_TYPES = {
    "district_councils": "District Council",
    "london_boroughs": "London Borough",
    "metropolitan_districts": "Metropolitan District",
    "unitary_authorities": "Unitary Authority",
}
ENRICHED_COLUMNS = ["council", "county", "council_type", "avg_price_nov_2019", "sales_volume_sep_2019"]
COUNCIL_SCHEMA = "council string, county string"
PRICE_SCHEMA = (
    "local_authority string, avg_price_nov_2019 double, avg_price_nov_2018 double, difference string"
)
VOLUME_SCHEMA = "local_authority string, sales_volume_sep_2019 int, sales_volume_sep_2018 int"


def load_councils(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored council lists."""
    return read_table(spark, data_dir, "council_rows")


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored average-price lookup."""
    return read_table(spark, data_dir, "property_prices")


def load_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sales-volume lookup."""
    return read_table(spark, data_dir, "sales_volumes")


def normalized_name(name: Column) -> Column:
    """A name with surrounding white space of any script removed, lower-cased."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def council_type(list_name: Column) -> Column:
    """The council type named by a list name (NULL for an unknown list)."""
    expr = None
    for key, label in COUNCIL_TYPES.items():
        expr = F.when(list_name == key, label) if expr is None else expr.when(list_name == key, label)
    return expr


def tag_councils(councils: DataFrame) -> DataFrame:
    """council, county and the council type named by each row's list."""
    return councils.select("council", "county", council_type(F.col("list_name")).alias("council_type"))


def council_union_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four council lists in one table, each row tagged with its council type."""
    return tag_councils(load_councils(spark, data_dir))


_TYPE_SQL = """CASE list_name WHEN 'district_councils' THEN 'District Council'
                  WHEN 'london_boroughs' THEN 'London Borough'
                  WHEN 'metropolitan_districts' THEN 'Metropolitan District'
                  WHEN 'unitary_authorities' THEN 'Unitary Authority' END"""

COUNCIL_UNION_TAGGED_SQL = f"SELECT council, county, {_TYPE_SQL} AS council_type FROM council_rows"


def enrich(tagged: DataFrame, prices: DataFrame, volumes: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Left-join each tagged council to every matching price row, then every
    matching volume row. ``ignore_case`` matches names after trimming and
    lower-casing both sides."""
    price = prices.select(F.col("local_authority").alias("_pk"), "avg_price_nov_2019")
    volume = volumes.select(F.col("local_authority").alias("_vk"), "sales_volume_sep_2019")
    key = normalized_name(F.col("council")) if ignore_case else F.col("council")
    if ignore_case:
        price = price.withColumn("_pk", normalized_name(F.col("_pk")))
        volume = volume.withColumn("_vk", normalized_name(F.col("_vk")))
    base = tagged.withColumn("_key", key)
    joined = base.join(price, base["_key"] == price["_pk"], "left").join(
        volume, F.col("_key") == volume["_vk"], "left"
    )
    return joined.select(*ENRICHED_COLUMNS)


def council_enrichment(spark: SparkSession, data_dir: str, ignore_case: bool = False) -> DataFrame:
    """Tagged councils with prices and volumes, exact or case-blind matching."""
    return enrich(
        tag_councils(load_councils(spark, data_dir)),
        load_prices(spark, data_dir), load_volumes(spark, data_dir), ignore_case,
    )


def council_enrichment_ignore_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment with names matched after trimming and lower-casing."""
    return council_enrichment(spark, data_dir, ignore_case=True)


def _enrichment_sql(norm: bool) -> str:
    def k(x: str) -> str:
        return f"lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))" if norm else x

    return f"""
SELECT c.council, c.county, {_TYPE_SQL.replace('list_name', 'c.list_name')} AS council_type,
       p.avg_price_nov_2019, v.sales_volume_sep_2019
FROM council_rows c
LEFT JOIN property_prices p ON {k('p.local_authority')} = {k('c.council')}
LEFT JOIN sales_volumes v ON {k('v.local_authority')} = {k('c.council')}
"""


COUNCIL_ENRICHMENT_SQL = _enrichment_sql(False)
COUNCIL_ENRICHMENT_IGNORE_CASE_SQL = _enrichment_sql(True)


def fill_prices(enriched: DataFrame) -> DataFrame:
    """Give rows without a price the mean price of their county, and name each price's source.

    The mean counts every row of the county that has a price of its own. Where there
    is none, the price is NaN.
    """
    price = F.col("avg_price_nov_2019")
    means = enriched.where(price.isNotNull()).groupBy("county").agg(F.avg(price).alias("county_price"))
    source = F.when(price.isNotNull(), "own").when(F.col("county_price").isNotNull(), "county").otherwise("none")
    filled = enriched.join(means, "county", "left").withColumns(
        {"price_source": source, "avg_price_nov_2019": F.coalesce(price, "county_price")}
    )
    return fill_missing(filled, float("nan"), ["avg_price_nov_2019"]).select(
        "council", "county", "council_type", "avg_price_nov_2019", "price_source", "sales_volume_sep_2019"
    )


def council_price_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched councils, each with a price and where it comes from."""
    return fill_prices(council_enrichment(spark, data_dir))


COUNCIL_PRICE_FILL_SQL = f"""
WITH e AS ({COUNCIL_ENRICHMENT_SQL}),
m AS (SELECT county, avg(avg_price_nov_2019) AS mean FROM e WHERE county IS NOT NULL GROUP BY county)
SELECT council, e.county, council_type, coalesce(avg_price_nov_2019, mean, 'nan'::DOUBLE) AS avg_price_nov_2019,
       CASE WHEN avg_price_nov_2019 IS NOT NULL THEN 'own' WHEN mean IS NOT NULL THEN 'county' ELSE 'none' END AS price_source,
       sales_volume_sep_2019
FROM e LEFT JOIN m ON m.county = e.county
"""


def land_council_csvs(councils: DataFrame, prices: DataFrame, volumes: DataFrame, base: str) -> dict[str, str]:
    """Write the council lists (one ``list_name=...`` directory per list) and
    both lookups as header CSV files, the form the enrichment job reads.
    Returns the path of each input."""
    (
        councils.write.mode("overwrite").partitionBy("list_name")
        .options(**CSV_FORMAT, emptyValue='""')
        .csv(f"{base}/lists")
    )
    csv_sink(prices, f"{base}/prices")
    csv_sink(volumes, f"{base}/volumes")
    return {"lists": f"{base}/lists", "prices": f"{base}/prices", "volumes": f"{base}/volumes"}


def run_enrichment(spark: SparkSession, inputs: dict[str, str], out_path: str) -> DataFrame:
    """Read the council lists and two lookups as header CSV (a UTF-8
    byte-order mark is dropped by the reader), name each council's type from
    the list it came from, type the measures, enrich and write the table.
    Returns the written table."""
    use_utc(spark)
    lists = csv_scan(spark, inputs["lists"], schema=COUNCIL_SCHEMA + ", list_name string")
    prices = csv_scan(spark, inputs["prices"], schema=PRICE_SCHEMA)
    volumes = csv_scan(spark, inputs["volumes"], schema=VOLUME_SCHEMA)
    parquet_sink(enrich(tag_councils(lists), prices, volumes), out_path)
    return spark.read.parquet(out_path)


def council_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the lists and lookups as CSV, enrich from them and write the table; returns the
    table as written."""
    base = work_dir(spark, "councils")
    inputs = land_council_csvs(
        load_councils(spark, data_dir), load_prices(spark, data_dir), load_volumes(spark, data_dir), base
    )
    return run_enrichment(spark, inputs, f"{base}/enriched")


# ---------------------------------------------------------------------------
# Diagnostics of unmatched names
# ---------------------------------------------------------------------------

def _names(df: DataFrame, col: str, alias: str, norm: bool) -> DataFrame:
    expr = normalized_name(F.col(col)) if norm else F.col(col)
    return df.select(expr.alias(alias)).distinct().withColumn(f"{alias}_hit", F.lit(True))


def unmatched_councils(councils: DataFrame, prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Distinct councils lacking an exact price or volume name, and whether a
    name differing only by case or surrounding spaces exists."""
    names = councils.select("council").distinct().withColumn("_n", normalized_name(F.col("council")))
    joined = (
        names.join(_names(prices, "local_authority", "_pe", False), F.col("council") == F.col("_pe"), "left")
        .join(_names(volumes, "local_authority", "_ve", False), F.col("council") == F.col("_ve"), "left")
        .join(_names(prices, "local_authority", "_pn", True), F.col("_n") == F.col("_pn"), "left")
        .join(_names(volumes, "local_authority", "_vn", True), F.col("_n") == F.col("_vn"), "left")
    )
    missing_price = F.col("_pe_hit").isNull()
    missing_volume = F.col("_ve_hit").isNull()
    out = joined.select(
        "council",
        missing_price.alias("missing_price"),
        missing_volume.alias("missing_volume"),
        (missing_price & F.col("_pn_hit").isNotNull()).alias("near_price"),
        (missing_volume & F.col("_vn_hit").isNotNull()).alias("near_volume"),
    )
    return out.where(F.col("missing_price") | F.col("missing_volume"))


def councils_without_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Councils lacking an exact price or volume name, with near-miss flags."""
    return unmatched_councils(load_councils(spark, data_dir), load_prices(spark, data_dir), load_volumes(spark, data_dir))


_NORM = "lower(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))"

COUNCILS_WITHOUT_LOOKUP_SQL = f"""
WITH c AS (SELECT DISTINCT council FROM council_rows),
f AS (
  SELECT council,
         NOT EXISTS (SELECT 1 FROM property_prices p WHERE p.local_authority = c.council) AS missing_price,
         NOT EXISTS (SELECT 1 FROM sales_volumes v WHERE v.local_authority = c.council) AS missing_volume,
         EXISTS (SELECT 1 FROM property_prices p
                 WHERE {_NORM.format('p.local_authority')} = {_NORM.format('c.council')}) AS np,
         EXISTS (SELECT 1 FROM sales_volumes v
                 WHERE {_NORM.format('v.local_authority')} = {_NORM.format('c.council')}) AS nv
  FROM c)
SELECT council, missing_price, missing_volume, missing_price AND np AS near_price,
       missing_volume AND nv AS near_volume
FROM f WHERE missing_price OR missing_volume
"""


def unmatched_lookup_rows(councils: DataFrame, prices: DataFrame, volumes: DataFrame) -> DataFrame:
    """Lookup rows (repeats kept) whose name equals no council exactly, with
    a flag when it matches one after trimming and lower-casing."""
    exact = councils.select(F.col("council").alias("_c")).distinct()
    near = councils.select(normalized_name(F.col("council")).alias("_cn")).distinct().withColumn(
        "near_match", F.lit(True)
    )
    rows = tag_union(
        {
            "property_prices": prices.select("local_authority"),
            "sales_volumes": volumes.select("local_authority"),
        },
        "source",
    )
    unmatched = rows.join(exact, rows["local_authority"] == exact["_c"], "left_anti")
    flagged = unmatched.join(near, normalized_name(unmatched["local_authority"]) == near["_cn"], "left")
    return flagged.select("source", "local_authority", F.coalesce("near_match", F.lit(False)).alias("near_match"))


def lookup_rows_without_council(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup rows matching no council, with a near-miss flag."""
    return unmatched_lookup_rows(load_councils(spark, data_dir), load_prices(spark, data_dir), load_volumes(spark, data_dir))


LOOKUP_ROWS_WITHOUT_COUNCIL_SQL = f"""
WITH r AS (SELECT 'property_prices' AS source, local_authority FROM property_prices
           UNION ALL SELECT 'sales_volumes', local_authority FROM sales_volumes)
SELECT source, local_authority,
       EXISTS (SELECT 1 FROM council_rows c
               WHERE {_NORM.format('c.council')} = {_NORM.format('r.local_authority')}) AS near_match
FROM r WHERE NOT EXISTS (SELECT 1 FROM council_rows c WHERE c.council = r.local_authority)
"""


def county_summary(enriched: DataFrame) -> DataFrame:
    """Per county: distinct councils, priced rows, mean price, total volume."""
    return enriched.groupBy("county").agg(
        F.count_distinct("council").alias("councils"),
        F.count("avg_price_nov_2019").alias("priced"),
        (money_sum(F.col("avg_price_nov_2019")) / F.count("avg_price_nov_2019")).alias("mean_price"),
        F.sum("sales_volume_sep_2019").cast("long").alias("total_volume"),
    )


def county_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county: councils, priced rows, mean price and total volume."""
    return county_summary(council_enrichment(spark, data_dir))


COUNTY_PRICE_SUMMARY_SQL = f"""
WITH e AS ({COUNCIL_ENRICHMENT_SQL})
SELECT county, count(DISTINCT council)::BIGINT AS councils, count(avg_price_nov_2019)::BIGINT AS priced,
       (sum(avg_price_nov_2019::DECIMAL(38,6))::DOUBLE / count(avg_price_nov_2019)) AS mean_price, sum(sales_volume_sep_2019)::BIGINT AS total_volume
FROM e GROUP BY county
"""


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the frame's row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def enrichment_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the enriched council table."""
    return table_shape(council_enrichment(spark, data_dir))


ENRICHMENT_TABLE_SHAPE_SQL = f"""
SELECT count(*)::BIGINT AS row_count, 5::INTEGER AS column_count FROM ({COUNCIL_ENRICHMENT_SQL})
"""

# A signed decimal number followed by a percent sign, spaces around allowed.
PERCENT_PATTERN = r"^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*%\s*$"
CONSISTENT_WITHIN = 0.005


def price_differences(prices: DataFrame) -> DataFrame:
    """The stored percentage text parsed, the change computed from the two
    prices, and whether they agree within half a hundredth of a percent."""
    text = F.col("difference")
    parsed = F.when(text.rlike(PERCENT_PATTERN), F.regexp_extract(text, PERCENT_PATTERN, 1).cast("double"))
    new, old = F.col("avg_price_nov_2019"), F.col("avg_price_nov_2018")
    computed = F.when(old != 0, F.lit(100.0) * (new - old) / old)
    out = prices.select("local_authority", parsed.alias("difference_pct"), computed.alias("computed_pct"))
    consistent = F.when(
        F.col("difference_pct").isNotNull() & F.col("computed_pct").isNotNull(),
        F.abs(F.col("difference_pct") - F.col("computed_pct")) <= CONSISTENT_WITHIN,
    )
    return out.withColumn("consistent", consistent)


def price_difference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored percentage text against the change computed from the two prices."""
    return price_differences(load_prices(spark, data_dir))


PRICE_DIFFERENCE_CHECK_SQL = r"""
WITH p AS (
  SELECT local_authority,
         CASE WHEN regexp_full_match(difference, '\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*%\s*')
              THEN CAST(regexp_extract(difference, '([+-]?(\d+(\.\d*)?|\.\d+))', 1) AS DOUBLE) END
           AS difference_pct,
         CASE WHEN avg_price_nov_2018 <> 0
              THEN 100.0 * (avg_price_nov_2019 - avg_price_nov_2018) / avg_price_nov_2018 END
           AS computed_pct
  FROM property_prices)
SELECT *, CASE WHEN difference_pct IS NOT NULL AND computed_pct IS NOT NULL
               THEN abs(difference_pct - computed_pct) <= 0.005 END AS consistent
FROM p
"""
