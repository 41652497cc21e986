"""The choice of the number of segments and the evidence behind divergent listings, against plain restatements."""

from __future__ import annotations

import numpy as np
import pytest

from staylens.operators import sentiment as SE


def mean_silhouette(x, labels):
    distance = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    found = []
    for i, own in enumerate(labels):
        means = {k: distance[i, labels == k].sum() / ((labels == k).sum() - (k == own) or 1) for k in set(labels)}
        inside, outside = means.pop(own), min(means.values())
        found.append(0.0 if (labels == own).sum() == 1 else (outside - inside) / max(inside, outside))
    return np.mean(found)


def test_evidence_is_the_newest_texts_of_each_extreme_listing(spark):
    # Made-up reviews: six per listing, every fourth without text, each second one repeated
    rows = [(i % 5, i, f"2025-01-{i % 28 + 1:02d}", i / 30, None if i % 4 == 0 else f"review {i} " * 40) for i in range(30)]
    reviews = spark.createDataFrame(rows + rows[::2], "listing_id long, id long, date string, score double, comments string")
    extremes = spark.createDataFrame([("high", 1), ("low", 1), ("low", 3), ("low", 99)], "side string, listing_id long")
    found = {(r["side"], r["listing_id"], r["id"], r["comment_excerpt"]) for r in SE.divergence_evidence(reviews, extremes).collect()}
    newest = {n: sorted((r for r in rows if r[0] == n and r[4]), key=lambda r: -r[1])[:3] for n in (1, 3)}
    assert found == {(side, n, r[1], r[4][:300]) for side, n in [("high", 1), ("low", 1), ("low", 3)] for r in newest[n]}
