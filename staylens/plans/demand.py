"""Forecasts of monthly demand per neighbourhood, with reviews as its measure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.plans.base import Snapshot
from staylens.sources.tables import write_stage

YEAR = 12


def monthly_demand(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews per neighbourhood and month (months since year 0); reviews of unknown listings are left out."""
    month = F.year("date") * YEAR + F.month("date") - 1
    per_listing = reviews.groupBy("listing_id", month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
    homes = listings.select(F.col("id").alias("listing_id"), F.col("neighbourhood_cleansed").alias("neighbourhood"))
    return per_listing.join(homes, "listing_id").groupBy("neighbourhood", "month").agg(F.sum("n").alias("n"))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def forecasts(own: Column, city: Column) -> Column:
    """Alternative forecasts of the next twelve months, an array of arrays.

    ``own`` and ``city`` hold the counts of the 24 months before, of the
    neighbourhood and of all. The first alternative repeats the last year. The others
    spread the neighbourhood's yearly total by the city's seasons, follow its
    or the city's growth (at most a doubling or halving), or take the middle way.
    """
    before, last = F.slice(own, 1, YEAR), F.slice(own, YEAR + 1, YEAR)
    city_before, city_last = F.slice(city, 1, YEAR), F.slice(city, YEAR + 1, YEAR)
    bounded = lambda x: F.greatest(F.lit(0.5), F.least(F.lit(2.0), x))
    # a year's worth of reviews is added on both sides, so that small neighbourhoods hardly grow
    growth = bounded((_total(last) + YEAR) / (_total(before) + YEAR))
    city_growth = bounded((_total(city_last) + YEAR) / (_total(city_before) + YEAR))
    seasons = F.zip_with(city_before, city_last, lambda a, b: F.coalesce(F.try_divide(a + b, _total(city)), F.lit(0.0)))
    seasonal = F.transform(seasons, lambda s: s * _total(last))
    scaled = lambda values, by: F.transform(values, lambda x: x * by)
    return F.array(last, seasonal, scaled(seasonal, growth), scaled(seasonal, city_growth), scaled(last, growth),
                   scaled(last, city_growth), F.zip_with(last, seasonal, lambda a, b: (a + b) / 2))


def forecast_demand(demand: DataFrame) -> DataFrame:
    """Twelve monthly forecasts per neighbourhood from the last month in ``demand`` on, which may be incomplete.

    Every alternative of ``forecasts`` is tried on the twelve months before,
    from earlier months alone, and each neighbourhood gets the one with the
    smallest mean absolute error there. ``backtest_mae`` is that error; being the
    smallest of several, it is somewhat optimistic. ``baseline_mae`` is the error
    of repeating the year before.
    """
    end = demand.agg(F.max("month")).first()[0] or 0
    months = F.array(*[F.coalesce(F.sum(F.when(F.col("month") == end - i, F.col("n"))), F.lit(0)).cast("double")
                       for i in range(3 * YEAR, 0, -1)])
    past = demand.where(F.col("month") < end)
    city = past.select(months).scalar()
    rows = past.groupBy("neighbourhood").agg(months.alias("own")).withColumn("city", city)
    actual = F.slice("own", 2 * YEAR + 1, YEAR)
    error = lambda guess: _total(F.zip_with(guess, actual, lambda a, b: F.abs(a - b))) / YEAR
    tried = F.transform(forecasts(F.slice("own", 1, 2 * YEAR), F.slice("city", 1, 2 * YEAR)), error)
    rows = rows.withColumn("tried", tried).withColumn("best", F.array_min("tried"))
    chosen = F.get(forecasts(F.slice("own", YEAR + 1, 2 * YEAR), F.slice("city", YEAR + 1, 2 * YEAR)),
                   (F.array_position("tried", F.col("best")) - 1).cast("int"))
    month = F.lit(end) + F.col("step")
    return (rows.select("neighbourhood", "tried", "best", actual.alias("actual"), F.posexplode(chosen).alias("step", "forecast"))
            .select("neighbourhood", F.format_string("%04d-%02d", F.floor(month / YEAR), month % YEAR + 1).alias("year_month"), "forecast",
                    F.get("actual", F.col("step")).cast("bigint").alias("last_year"),
                    F.col("best").alias("backtest_mae"), F.get("tried", F.lit(0)).alias("baseline_mae")))


def demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Expected reviews per neighbourhood for each of the next twelve months, with backtest errors."""
    snap = Snapshot(spark, base)
    return forecast_demand(write_stage(monthly_demand(snap.listings, snap.reviews), spark, "monthly_demand", base))
