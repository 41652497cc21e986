"""Data-quality gate: rules that a new snapshot's rows must pass before they are processed.

Every raw table is written with the rules each row breaks, failing rows in a
folder of their own, so that later jobs read the accepted rows alone. A rerun
replaces both. Null values pass every rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.plans.base import Snapshot
from staylens.sources.tables import read_stage, write_stage

NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def mark(rows: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``broken_rules``, the names of the rules whose condition is true, and ``quarantined``."""
    broken = F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in rules.items()]))
    return rows.withColumn("broken_rules", broken).withColumn("quarantined", F.size("broken_rules") > 0)


def is_unknown(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """Add ``__unknown``: true when the column's value is not among those of ``known``."""
    values = known.select(F.col(known.columns[0]).alias("__value")).distinct()
    joined = rows.join(values, F.col(column) == F.col("__value"), "left")
    return joined.withColumn("__unknown", F.col(column).isNotNull() & F.col("__value").isNull()).drop("__value")


def check_listings(listings: DataFrame, neighbourhoods: DataFrame) -> tuple[DataFrame, list[str]]:
    price = F.translate("price", "$,", "")
    readable = price.rlike(NUMBER)
    rules = {
        "unreadable_price": ~readable,
        "negative_price": readable & (price.try_cast("double") < 0),
        "bad_coordinates": ~F.col("latitude").between(-90, 90) | ~F.col("longitude").between(-180, 180),
        "unknown_neighbourhood": F.col("__unknown"),
    }
    rows = is_unknown(listings, "neighbourhood_cleansed", neighbourhoods.select("neighbourhood"))
    return mark(rows, rules).drop("__unknown"), list(rules)


def check_calendar(calendar: DataFrame, listings: DataFrame) -> tuple[DataFrame, list[str]]:
    rows = is_unknown(calendar, "listing_id", listings.select("id"))
    return mark(rows, {"orphan_calendar": F.col("__unknown")}).drop("__unknown"), ["orphan_calendar"]


def check_reviews(reviews: DataFrame, listings: DataFrame) -> tuple[DataFrame, list[str]]:
    """Of reviews with the same id, the first by listing and date passes."""
    copy = F.row_number().over(Window.partitionBy("id").orderBy("listing_id", "date"))
    rules = {"orphan_review": F.col("__unknown"), "repeated_review": F.col("id").isNotNull() & (F.col("__copy") > 1)}
    rows = is_unknown(reviews, "listing_id", listings.select("id")).withColumn("__copy", copy)
    return mark(rows, rules).drop("__unknown", "__copy"), list(rules)


def failures(checked: DataFrame, table: str, rules: list[str]) -> DataFrame:
    counts = checked.agg(F.count(F.lit(1)).alias("n_rows"),
                         *[F.count_if(F.array_contains("broken_rules", rule)).alias(rule) for rule in rules])
    per_rule = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.col("n_rows"),
                                  F.col(rule).alias("n_failed")) for rule in rules])
    return counts.select(F.inline(per_rule))


def snapshot_quality_gate(spark: SparkSession, base: str) -> DataFrame:
    """Write each table's accepted and quarantined rows and count the failures of every rule."""
    snap = Snapshot(spark, base)
    neighbourhoods = snap.raw("neighbourhoods")
    checks = {
        "listings": check_listings(snap.listings, neighbourhoods),
        "calendar": check_calendar(snap.calendar, snap.listings),
        "reviews": check_reviews(snap.reviews, snap.listings),
        "neighbourhoods": (mark(neighbourhoods, {"none": F.lit(False)}), []),
    }
    reports = []
    for table, (marked, rules) in checks.items():
        checked = write_stage(marked, spark, f"checked_{table}", base, "quarantined")
        if rules:
            reports.append(failures(checked, table, rules))
    return reduce(DataFrame.unionByName, reports)


def _checked(spark: SparkSession, base: str, table: str, quarantined: bool) -> DataFrame:
    rows = read_stage(spark, f"checked_{table}", base)
    return rows.filter(F.col("quarantined") == F.lit(str(quarantined).lower())).drop("quarantined")


def accepted_rows(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The rows of a checked table that broke no rule."""
    return _checked(spark, base, table, False).drop("broken_rules")


def quarantined_rows(spark: SparkSession, base: str, table: str) -> DataFrame:
    """The rows of a checked table that broke a rule, with the rules' names."""
    return _checked(spark, base, table, True)


# --- reference SQL (DuckDB) -------------------------------------------------------

SNAPSHOT_QUALITY_GATE_SQL = r"""
WITH t AS (SELECT *, replace(replace(price, '$', ''), ',', '') AS x FROM listings),
p AS (SELECT *, regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?') AS readable FROM t)
SELECT 'unreadable_price' AS rule, 'listings' AS table_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT readable) AS n_failed FROM p
UNION ALL SELECT 'negative_price', 'listings', count(*), count(*) FILTER (WHERE readable AND TRY_CAST(x AS DOUBLE) < 0) FROM p
UNION ALL SELECT 'bad_coordinates', 'listings', count(*),
       count(*) FILTER (WHERE latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180) FROM p
UNION ALL SELECT 'unknown_neighbourhood', 'listings', count(*), count(*) FILTER (WHERE neighbourhood_cleansed IS NOT NULL
       AND neighbourhood_cleansed NOT IN (SELECT neighbourhood FROM neighbourhoods WHERE neighbourhood IS NOT NULL)) FROM p
UNION ALL SELECT 'orphan_calendar', 'calendar', count(*), count(*) FILTER (WHERE listing_id IS NOT NULL
       AND listing_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL)) FROM calendar
UNION ALL SELECT 'orphan_review', 'reviews', count(*), count(*) FILTER (WHERE listing_id IS NOT NULL
       AND listing_id NOT IN (SELECT id FROM listings WHERE id IS NOT NULL)) FROM reviews
UNION ALL SELECT 'repeated_review', 'reviews', count(*), count(id) - count(DISTINCT id) FROM reviews
"""
