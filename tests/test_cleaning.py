"""Column functions and cleaning steps on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from staylens.functions.columns import amenity_count, clean_flag, clean_money, round_half_away, strict_date
from staylens.operators import cleaning


def test_clean_money_parses_and_keeps_missing(spark):
    df = spark.createDataFrame([("$1,234.00",), (None,), ("-$5.5",), ("$0.00",), ("$300,000.00",)], "price string")
    got = [r[0] for r in df.select(clean_money("price")).collect()]
    assert got == [1234.0, None, -5.5, 0.0, 300000.0]


@pytest.mark.parametrize("text", ["call me", "nan", "12d", "Infinity", "1e3", "", "1.2.3"])
def test_clean_money_fails_on_junk(spark, text):
    df = spark.createDataFrame([(text,)], "price string")
    with pytest.raises(PySparkException, match="unparseable price"):
        df.select(clean_money("price")).collect()


def test_clean_flag_accepts_only_t_and_f(spark):
    df = spark.createDataFrame([("t",), ("f",), ("T",), (None,), (" t",)], "x string")
    assert [r[0] for r in df.select(clean_flag("x")).collect()] == [True, False, None, None, None]


def test_strict_date(spark):
    df = spark.createDataFrame([("2025-05-19",), ("19/05/2025",), ("2025-05-19 10:00:00",), ("2025-02-30",),
                                (None,), ("not a date",)], "x string")
    got = [r[0] for r in df.select(strict_date("x")).collect()]
    assert got == [dt.date(2025, 5, 19), None, None, None, None, None]


def test_amenity_count(spark):
    rows = [('["Wifi", "TV, cable"]',), ("[]",), (None,), ('["Oven", " ", ""]',), ('["Kettle \\u2013 electric"]',)]
    df = spark.createDataFrame(rows, "a string")
    assert [r[0] for r in df.select(amenity_count("a")).collect()] == [3, 0, 0, 1, 1]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (-2.5,), (2.675,), (-0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [1.0, 0.13, -2.5, 2.68, -0.13, None]


def test_flag_above_quantile_is_strict_and_null_is_false(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "price_clean double")
    out = cleaning.flag_above_quantile(df, "price_clean", 0.99).orderBy(F.col("price_clean").asc_nulls_last())
    flags = [r["price_likely_artifact"] for r in out.collect()]
    assert flags == [False, False, False, True, False]
    cut = df.select(F.percentile("price_clean", F.lit(0.99))).first()[0]
    assert cut == pytest.approx(9.79)


def test_impute_group_median_uses_filled_column(spark):
    rows = [("a", 1.0), ("a", None), ("a", None), ("b", 5.0), ("b", 7.0), ("c", None)]
    df = spark.createDataFrame(rows, "room_type string, beds double")
    out = cleaning.impute_group_median(df, ["beds"], "room_type")
    got = sorted((r["room_type"], r["beds"]) for r in out.collect())
    assert got == [("a", 1.0), ("a", 1.0), ("a", 1.0), ("b", 5.0), ("b", 7.0), ("c", 1.0)]


def test_clean_listings_keeps_every_row(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/listings.parquet")
    clean = cleaning.clean_listings(raw)
    assert clean.count() == raw.count()
    dropped = set(cleaning.EMPTY_SOURCE_COLUMNS) & set(clean.columns)
    assert not dropped
    ppb = clean.filter(F.col("bedrooms") == 0).select("price_per_bedroom").distinct().collect()
    assert all(r[0] is None for r in ppb)
