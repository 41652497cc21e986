from __future__ import annotations

from pyspark.sql import functions as F

from staylens.functions.languages import language, letters, writing_system
from staylens.plans.reviews import review_language_mix

SENTENCES = [  # made up for the test
    ("The flat was lovely and we had a great stay near the station", "Latin", "en"),
    ("Great location, clean room, friendly host! Would stay again", "Latin", "en"),
    ("Die Wohnung war sehr schön und die Lage ist perfekt für uns", "Latin", "de"),
    ("Tolle Lage, super Gastgeber, gerne wieder! Saubere Zimmer", "Latin", "de"),
    ("L'appartement était très propre et nous avons adoré le quartier", "Latin", "fr"),
    ("El apartamento está muy limpio y la ubicación es perfecta", "Latin", "es"),
    ("Квартира очень чистая и уютная, спасибо", "Cyrillic", "ru"),
    ("ห้องสะอาดมากและเจ้าของใจดี", "Thai", "th"),
    ("东京的房子很干净", "Han", "zh"),
    ("東京駅近く清潔部屋でした", "Han", "ja"),
    ("部屋はとてもきれいでした", "Hiragana", "ja"),
    ("방이 정말 깨끗하고 좋았어요", "Hangul", "ko"),
    ("zzq qqx", "Latin", "und"), ("ab вг", "Cyrillic", "ru"), ("12 !!", "none", "und"), ("", "none", "und"), ("ᚠᚢᚦ", "other", "und"),
]


def test_writing_systems_and_languages(spark):
    rows = spark.createDataFrame(SENTENCES, "text string, system string, code string").withColumn("own", letters(F.col("text")))
    rows = rows.withColumn("found", writing_system(F.col("own"))).withColumn("told", language(F.col("text"), F.col("own"), F.col("found")))
    assert [(r["text"], r["found"], r["told"]) for r in rows.collect()] == SENTENCES


def test_shares_add_up(spark, data_dir):
    base = f"{data_dir}/odd"
    got = review_language_mix(spark, base).toPandas()
    assert got["n_reviews"].sum() == spark.read.parquet(f"{base}/reviews.parquet").count()
    assert all(abs(x - 100) < 1e-9 for x in got.groupby("year")["share_pct"].sum())
    systems = got.groupby(["year", "writing_system"])
    assert (abs(systems["share_pct"].sum() - systems["system_share_pct"].first()) < 1e-9).all()
    assert (systems["system_share_pct"].nunique() == 1).all()
