"""Shared plumbing for the jobs: lazy access to one snapshot's tables."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staylens.operators import cleaning, warehouse
from staylens.sources.tables import read_table

log = logging.getLogger("staylens")


class Snapshot:
    """Lazy DataFrames of one snapshot folder and the tables derived from it.

    Nothing is computed until an action runs; every property is a plan that
    Catalyst prunes to the columns the caller uses.
    """

    def __init__(self, spark: SparkSession, base: str, artifact_quantile: float = cleaning.ARTIFACT_QUANTILE):
        self.spark = spark
        self.base = base
        self.q = artifact_quantile

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def listings(self) -> DataFrame:
        return self.raw("listings")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.raw("calendar")

    @cached_property
    def reviews(self) -> DataFrame:
        return self.raw("reviews")

    @cached_property
    def priced(self) -> DataFrame:
        """Raw listings with ``price_clean``, ``price_missing`` and ``price_likely_artifact``."""
        return cleaning.price_flags(self.listings, self.q)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_listings(self.listings, self.q)

    @cached_property
    def occupancy(self) -> DataFrame:
        return warehouse.calendar_occupancy(self.calendar)

    @cached_property
    def master(self) -> DataFrame:
        return warehouse.enrich_listings(self.clean, self.occupancy)

    @cached_property
    def star(self) -> dict[str, DataFrame]:
        return warehouse.star_tables(self.master)

    @property
    def fact(self) -> DataFrame:
        return self.star["fact_listings"]

    @property
    def dim_property(self) -> DataFrame:
        return self.star["dim_property"]

    @property
    def dim_host(self) -> DataFrame:
        return self.star["dim_host"]

    @property
    def dim_neighbourhood(self) -> DataFrame:
        return self.star["dim_neighbourhood"]

    def priced_with_occupancy(self) -> DataFrame:
        """Price-flagged listings with their calendar occupancy (null without rows)."""
        occ = self.occupancy.select("listing_id", "occupancy_rate_pct")
        return self.priced.join(occ, self.priced["id"] == occ["listing_id"], "left")


def observed(df: DataFrame, name: str, **metrics) -> tuple[DataFrame, Observation]:
    """Attach named metrics that Spark computes while the DataFrame is written."""
    obs = Observation(name)
    return df.observe(obs, *[m.alias(k) for k, m in metrics.items()]), obs


def report(name: str, values: dict) -> None:
    log.info("%s: %s", name, ", ".join(f"{k}={v}" for k, v in values.items()))


def valid(df: DataFrame, price: str = "price_clean", flag: str = "price_likely_artifact") -> DataFrame:
    """Priced and not flagged."""
    return df.filter(F.col(price).isNotNull() & ~F.col(flag))


def unflagged(df: DataFrame, flag: str = "price_likely_artifact") -> DataFrame:
    """Not flagged; rows without a price are kept."""
    return df.filter(~F.col(flag))
