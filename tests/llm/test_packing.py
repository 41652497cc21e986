from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from staylens.llm.byte_bpe import default_ranks, load_encoding
from staylens.llm.packing import best_lengths, count_tokens, pack
from tests.llm.rows import documents


def padding(histogram, lengths):
    return sum(n * (min(p for p in lengths if p >= x) - x) for x, n in histogram.items())


@pytest.mark.parametrize("seed", range(5))
def test_boundaries_are_optimal(seed):
    rng = np.random.default_rng(seed)
    histogram = {int(x): int(rng.integers(1, 50)) for x in rng.choice(100, 9, replace=False)}
    for k in (1, 2, 3, 4, 12):
        best = min(padding(histogram, [*c, max(histogram)]) for c in combinations(sorted(histogram)[:-1], min(k, 9) - 1))
        chosen = best_lengths(histogram, k)
        assert len(chosen) <= k and padding(histogram, chosen) == best


def test_batches_hold_every_token_within_the_budget(spark):
    docs = documents(spark)
    known = load_encoding(default_ranks()).encode_ordinary
    counts = count_tokens(docs, default_ranks())
    assert sorted(r["n_tokens"] for r in counts.collect()) == sorted(len(known(r["text"] or "")) for r in docs.collect())
    rows = pack(counts, max_length=500, buckets=3, budget=2_000).collect()
    assert sum(r["n_tokens"] for r in rows) == sum(r["n_tokens"] + 1 for r in counts.collect())
    batches = defaultdict(list)
    for r in rows:
        assert 0 < r["n_tokens"] <= r["padded_length"] <= 500
        batches[r["padded_length"], r["batch"]].append(r["position"])
    assert len({p for p, _ in batches}) <= 3
    for (padded, batch), positions in batches.items():
        assert sorted(positions) == list(range(len(positions))) and len(positions) * padded <= 2_000
        assert len(positions) == 2_000 // padded or (padded, batch + 1) not in batches


def test_empty_table_and_null_counts(spark):
    assert pack(count_tokens(documents(spark, []), default_ranks())).count() == 0
    assert [r["n_tokens"] for r in pack(spark.createDataFrame([(1, None)], "doc_id long, n_tokens long")).collect()] == [1]
    with pytest.raises(ValueError):
        pack(spark.createDataFrame([(1, None)], "doc_id long, n_tokens long"), budget=10)
