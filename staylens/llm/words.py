"""Splitting many texts into words at once, on byte arrays.

A translation table of 256 bytes says what a text consists of: a space ends a
word, a line feed ends a word and a piece of text, and anything else, letters
already lower-cased, is part of a word. Bytes of non-ASCII characters are left
alone, so words stay valid UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from staylens.llm.byte_bpe import in_slices

SPACE, FEED = 0x20, 0x0A
UPPER = bytes(range(0x41, 0x5B))


def word_table(spaces: bytes, feeds: bytes = b"") -> bytes:
    """A translation table that lower-cases A-Z; ``spaces`` end words and ``feeds`` end pieces as well."""
    return bytes.maketrans(UPPER + spaces + feeds, UPPER.lower() + b" " * len(spaces) + b"\n" * len(feeds))


@dataclass
class Words:
    """The words of several texts, in order."""
    codes: np.ndarray  # each word's place in the vocabulary
    text: np.ndarray  # which text each word is from
    piece: np.ndarray  # rises from piece to piece; no piece spans two texts
    vocabulary: pa.Array  # distinct words


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Split ``texts``; null counts as empty."""
    encoded = [(t or "").encode() for t in texts.to_pylist()]
    data = np.frombuffer(b"\n".join(encoded).translate(table), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != SPACE) & (data != FEED)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[inside[1:-1]])])
    coded = words.dictionary_encode()
    first = np.cumsum([0, *(len(t) + 1 for t in encoded[:-1])])
    return Words(codes=coded.indices.to_numpy().astype(np.int64), text=np.searchsorted(first, starts, "right") - 1,
                 piece=np.searchsorted(np.flatnonzero(data == FEED), starts), vocabulary=coded.dictionary)


def in_portions(batches: Iterator[pa.RecordBatch], column: str, most: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut or join batches so that each holds about ``most`` bytes of ``column``, or one longer row."""
    held, size = [], 0
    for part in in_slices(batches, column, most):
        held.append(part)
        size += part[column].nbytes
        if size >= most:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)
