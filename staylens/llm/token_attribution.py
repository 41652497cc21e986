"""Token counts of the sections of a text.

Encoding sections on their own gives other tokens than encoding the text they
are part of. Here each text is encoded once, whole; every token keeps the span
of characters it covers, and the spans are joined to the sections' spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.byte_bpe import in_slices, load_encoding, token_bytes

SECTION = "array<struct<start: int, end: int, n_tokens: int>>"


def paragraphs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the lines of ``text``; a line break belongs to the line it ends."""
    breaks = np.array([i + 1 for i, c in enumerate(text) if c == "\n"] if "\n" in text else [], np.int64)
    edges = np.unique(np.concatenate(([0], breaks, [len(text)])))
    return edges[:-1], edges[1:]


def count_in_spans(text: str, lengths: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tokens per span: a token belongs to the span that holds its first character.

    ``lengths`` are the tokens' lengths in bytes; spans are in characters,
    ascending and apart. A token that starts inside a multi-byte character
    counts as starting at that character.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    first = character[np.cumsum(lengths) - lengths]
    return np.searchsorted(first, ends) - np.searchsorted(first, starts)


def section_tokens(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                   spans: Callable[[str], tuple[np.ndarray, np.ndarray]] = paragraphs) -> DataFrame:
    """One row per document: its id, n_tokens of the whole text and its sections.

    ``spans`` names a text's sections by ascending character spans that don't
    overlap; they may leave gaps. Each section has start, end and n_tokens.
    A token that crosses a boundary counts where its first character lies, so
    sections that cover the text add up to n_tokens. Null and empty texts have
    no tokens and no sections.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    schema = rows.select(id_col, F.lit(0).cast("long").alias("n_tokens"), F.array().cast(SECTION).alias("sections")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoding(ranks_path).encode_ordinary
        sizes = np.array([len(t) for t in token_bytes(ranks_path)], np.int64)
        none = np.zeros(0, np.int64)
        for batch in in_slices(batches, "_text"):
            totals, found = [], []
            for text in batch["_text"].to_pylist():
                if not text:
                    totals.append(0)
                    found.append((none, none, none))
                    continue
                ids = np.array(encode(text), np.int64)
                starts, ends = spans(text)
                totals.append(len(ids))
                found.append((starts, ends, count_in_spans(text, sizes[ids], starts, ends)))
            offsets = np.cumsum([0, *(len(f[0]) for f in found)]).astype(np.int32)
            columns = [pa.array(np.concatenate([f[i] for f in found]).astype(np.int32)) for i in range(3)]
            sections = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, names=["start", "end", "n_tokens"]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), sections],
                                             names=[id_col, "n_tokens", "sections"])

    return rows.mapInArrow(run, schema)
