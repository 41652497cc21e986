"""Feature engineering for the price models.

Category levels (the common property types, the room types) are small lists
learned from the data; they are returned with the features so later scoring
builds exactly the same indicator columns.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.columns import amenity_count
from staylens.operators.joins import join_small

OTHER = "Other"
# Columns of the feature table that are identifiers or the target, not features.
NON_FEATURES = ["listing_id", "host_id", "neighbourhood", "amenities", "price_missing", "price"]


@dataclass(frozen=True)
class FeatureLevels:
    """What features take from other rows than their own: category levels and the median rating."""
    room_types: list[str]
    common_types: list[str]  # property types with an indicator of their own
    rare_types: list[str]  # those that count as OTHER
    property_types: list[str]  # the common ones, and OTHER where it occurs
    rating_median: float | None

    def indicator_names(self) -> list[str]:
        return ([f"room_{v}" for v in sorted(self.room_types)[1:]]
                + [f"prop_{v}" for v in sorted(self.property_types)[1:]])


def commonest(counts: dict[str, int], keep: int) -> list[str]:
    """The ``keep`` most frequent values, sorted; of equally frequent ones the first in order."""
    return sorted(sorted(counts, key=lambda v: (-counts[v], v))[:keep])


def learn_levels(rows: DataFrame, keep_types: int = 10) -> FeatureLevels:
    """Levels of ``feature_rows``, from one grouped count of the category columns."""
    counts = rows.groupBy("property_type", "room_type").count().collect()
    types, rooms, missing = Counter(), set(), False
    for r in counts:
        missing |= r["property_type"] is None
        if r["property_type"] is not None:
            types[r["property_type"]] += r["count"]
        if r["room_type"] is not None:
            rooms.add(r["room_type"])
    common = commonest(types, keep_types)
    rare = sorted(types.keys() - set(common))
    return FeatureLevels(sorted(rooms), common, rare, sorted({*common, OTHER}) if rare or missing else common,
                         rows.agg(F.median("review_scores_rating")).first()[0])


def group_rare(levels: FeatureLevels, col: str = "property_type") -> Column:
    """Common values as they are, rare ones and null as OTHER, and null for values that were never seen."""
    value = F.col(col)
    return F.when(value.isin(levels.common_types), value).when(value.isNull() | value.isin(levels.rare_types), F.lit(OTHER))


def one_hot(df: DataFrame, col: str, prefix: str, levels: list[str]) -> DataFrame:
    """Indicator columns ``<prefix>_<level>`` for every level but the alphabetically first."""
    return df.withColumns({
        f"{prefix}_{v}": F.coalesce(F.col(col) == F.lit(v), F.lit(False)) for v in sorted(levels)[1:]
    })


def feature_rows(master: DataFrame, dim_host: DataFrame) -> DataFrame:
    """Valid listings with a neighbourhood, joined to every host-dimension row of their host.

    The property and neighbourhood dimensions hold one row per listing and
    per neighbourhood value, so their columns are read from the master row
    itself; only the host dimension can fan a listing out.
    """
    rows = own_columns(master.filter(F.col("price_clean").isNotNull() & ~F.col("price_likely_artifact")
                                     & F.col("neighbourhood_cleansed").isNotNull()))
    hosts = dim_host.select("host_id", "host_is_superhost")
    return join_small(rows, hosts, "host_id", "inner")


def own_columns(master: DataFrame, *more: str) -> DataFrame:
    """The columns that features are made of, under their names in the feature table."""
    return master.select(
        F.col("id").alias("listing_id"), "host_id",
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        "amenities", "price_missing", F.col("price_clean").alias("price"),
        "occupancy_rate_pct", "review_scores_rating", "number_of_reviews", "has_reviews",
        "neighbourhood_median_price", "accommodates", "bedrooms", "bathrooms", "beds",
        "availability_365", "calculated_host_listings_count", "property_type", "room_type", *more,
    )


FEATURE_ORDER = [
    "listing_id", "host_id", "neighbourhood", "amenities", "price_missing", "price",
    "occupancy_rate_pct", "review_scores_rating", "number_of_reviews", "has_reviews",
    "neighbourhood_median_price", "accommodates", "bedrooms", "bathrooms", "beds",
    "host_is_superhost", "availability_365", "calculated_host_listings_count",
    "amenities_count", "accommodates_x_bedrooms",
]


def apply_levels(rows: DataFrame, levels: FeatureLevels) -> DataFrame:
    """The feature table of any rows like ``feature_rows``; values that ``levels`` doesn't know set no indicator."""
    rows = rows.withColumns({
        "amenities_count": amenity_count("amenities"),
        "accommodates_x_bedrooms": F.col("accommodates").cast("double") * F.col("bedrooms"),
        "review_scores_rating": F.coalesce("review_scores_rating", F.lit(levels.rating_median).cast("double")),
        "property_type": group_rare(levels),
    })
    rows = one_hot(rows, "room_type", "room", levels.room_types)
    rows = one_hot(rows, "property_type", "prop", levels.property_types)
    return rows.select(*FEATURE_ORDER, *levels.indicator_names())


def build_features(master: DataFrame, dim_host: DataFrame, keep_types: int = 10) -> tuple[DataFrame, FeatureLevels]:
    """The feature table and what it learned from all of its rows."""
    rows = feature_rows(master, dim_host)
    levels = learn_levels(rows, keep_types)
    return apply_levels(rows, levels), levels


def distinct_values(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct non-null values of a category column (a short list)."""
    return sorted(r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().collect())


def feature_names(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in NON_FEATURES]


def model_matrix(features: DataFrame, names: list[str] | None = None) -> DataFrame:
    """listing_id, label = ln(1 + price), features as array<double> and their names.

    Booleans become 1.0 / 0.0; rows with a null feature are dropped.
    """
    names = names or feature_names(features)
    as_double = [F.col(f"`{c}`").cast("double") for c in names]
    complete = F.lit(True)
    for c in as_double:
        complete = complete & c.isNotNull()
    return features.filter(complete).select(
        "listing_id",
        F.log1p(F.col("price")).alias("label"),
        F.array(*as_double).alias("features"),
        F.array(*[F.lit(c) for c in names]).alias("feature_names"),
    )


def incomplete_rows(features: DataFrame, names: list[str] | None = None) -> DataFrame:
    names = names or feature_names(features)
    any_null = F.lit(False)
    for c in names:
        any_null = any_null | F.col(f"`{c}`").isNull()
    return features.filter(any_null)


def standardize(df: DataFrame, cols: list[str], prefix: str = "z_") -> DataFrame:
    """z-scores with the population deviation; a zero deviation divides by 1."""
    stats = df.select(F.struct(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c)
                                 for c in cols])).scalar()
    out = {}
    for c in cols:
        m, s = stats.getField(c).getField("m"), stats.getField(c).getField("s")
        out[f"{prefix}{c}"] = (F.col(c) - m) / F.when(s == 0, F.lit(1.0)).otherwise(s)
    return df.withColumns(out)


def align_features(df: DataFrame, names: list[str], *keep: str) -> DataFrame:
    """``keep`` and features in ``names`` order; a missing column or null value becomes 0."""
    present = set(df.columns)
    vals = [F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)) if c in present else F.lit(0.0) for c in names]
    return df.select("listing_id", *keep, F.array(*vals).alias("features"))
