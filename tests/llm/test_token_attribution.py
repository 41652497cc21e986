from __future__ import annotations

import numpy as np

from staylens.llm.byte_bpe import default_ranks, load_encoding
from staylens.llm.token_attribution import section_tokens
from tests.llm.rows import documents


def slow_counts(text, sections):
    """Tokens by the character that holds their first byte, one token at a time."""
    encoding = load_encoding(default_ranks())
    at, starts = 0, []
    owner = [i for i, c in enumerate(text) for _ in c.encode()]
    for token in encoding.encode_ordinary(text):
        starts.append(owner[at])
        at += len(encoding.decode_single_token_bytes(token))
    return [sum(a <= s < b for s in starts) for a, b in sections]


def test_counts_follow_the_first_character(spark):
    docs = documents(spark)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in section_tokens(docs, default_ranks()).collect():
        text, spans = texts[r["doc_id"]], [(s["start"], s["end"]) for s in r["sections"]]
        assert "".join(text[a:b] for a, b in spans) == text
        assert sum(s["n_tokens"] for s in r["sections"]) == r["n_tokens"]
        if len(text) < 1_000:
            assert [s["n_tokens"] for s in r["sections"]] == slow_counts(text, spans)


def test_sections_with_gaps_and_crossing_tokens(spark):
    docs = spark.createDataFrame([(1, "Grüße, hello wonderful 日本 world")], "doc_id long, text string")
    cut = lambda text: (np.array([2, 9]), np.array([4, 15]))
    row = section_tokens(docs, default_ranks(), spans=cut).first()
    assert [s["n_tokens"] for s in row["sections"]] == slow_counts(docs.first()["text"], [(2, 4), (9, 15)])


def test_empty_table(spark):
    assert section_tokens(documents(spark, []), default_ranks()).count() == 0
