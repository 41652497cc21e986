from __future__ import annotations

import base64
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staylens.llm.byte_bpe import decode, default_ranks, encode, load_encoding, pre_token_edges
from tests.llm.rows import documents


@pytest.mark.parametrize("chunk,overlap", [(32_768, 2_048), (1_000, 20)])
def test_equals_encoding_the_whole_text(spark, chunk, overlap):
    docs = documents(spark)
    known = load_encoding(default_ranks()).encode_ordinary
    expected = Counter((r["doc_id"], tuple(known(r["text"] or ""))) for r in docs.collect())
    tokens = encode(docs, default_ranks(), chunk=chunk, overlap=overlap)
    assert Counter((r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in tokens.collect()) == expected
    texts = Counter((r["doc_id"], bytes(r["text_bytes"]).decode()) for r in decode(tokens, default_ranks()).collect())
    assert texts == Counter((r["doc_id"], r["text"] or "") for r in docs.collect())


def test_chunk_start_after_a_blank_line(spark, tmp_path):
    """White space is split by what follows it, so no piece may end in it."""
    # Made-up ranks: single bytes and runs of white space
    tokens = [bytes([b]) for b in range(256)] + [b"\n\n", b"\t\t", b" \n", b"\n\n\n"]
    ranks = tmp_path / "ranks.tiktoken"
    ranks.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    known = load_encoding(str(ranks)).encode_ordinary
    texts = [("word " * 20)[:100 - len(space)] + space + "Next one, " * 30 for space in ("\n\n", "\n\n\n", " \n", "\t\t")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in encode(docs, str(ranks), chunk=100, overlap=20).collect()}
    assert found == {i: known(t) for i, t in enumerate(texts)}


def test_empty_table(spark):
    assert decode(encode(documents(spark, []), default_ranks()), default_ranks()).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text("ab 1'st\n .", min_size=30, max_size=80), st.integers(1, 20))
def test_scans_go_on_alike_from_a_shared_boundary(text, start):
    whole, later = set(pre_token_edges(text, True).tolist()), {start + i for i in pre_token_edges(text[start:], True).tolist()}
    shared = whole & later
    assert {x for x in whole if x >= min(shared)} == {x for x in later if x >= min(shared)}
