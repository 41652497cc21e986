"""Compressing vectors to short codes by product quantisation.

Vectors are scaled to integers and cut into equal parts. Every part position
has a codebook of entries, and a vector's code names the nearest entry of each
part. Integer arithmetic makes codebooks and codes the same however the rows
are partitioned.

The nearest entry is found by equal-average search (Guan and Kamel, "Equal-average
hyperplane partitioning method for vector quantization of image data", 1992):
entries are sorted by the sum of their components. As the squared difference of
two sums, divided by the dimension, never exceeds the squared distance, the
search expands outward from the part's own sum and ends once that bound is
strictly greater than the best distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import store

FAR = np.int64(1 << 31)  # a sum gap beyond the last entry


def widest(width: int) -> int:
    """The largest integer component for which no square overflows 64 bits."""
    return (1 << 28) // width


def nearest_entries(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry, for ``parts`` (n, parts, width).

    ``books`` is (parts, entries, width). Ties go to the lower index.
    """
    n, positions, width = parts.shape
    sums = books.sum(axis=2)
    order = np.argsort(sums, axis=1, kind="stable")
    ranked = np.take_along_axis(sums, order, axis=1)
    own = parts.sum(axis=2)
    above = np.stack([np.searchsorted(ranked[p], own[:, p]) for p in range(positions)], axis=1).ravel()
    below = above - 1
    rows, own, where = parts.reshape(-1, width), own.ravel(), np.tile(np.arange(positions), n)
    best = np.full(len(rows), (1 << 60) // width)
    entry = np.full(len(rows), books.shape[1])
    live = np.arange(len(rows))
    while len(live):
        p, up, down = where[live], above[live], below[live]
        gap_up = np.where(up < ranked.shape[1], ranked[p, np.minimum(up, ranked.shape[1] - 1)] - own[live], FAR)
        gap_down = np.where(down >= 0, own[live] - ranked[p, np.maximum(down, 0)], FAR)
        upward = gap_up <= gap_down
        gap = np.where(upward, gap_up, gap_down)
        near = gap * gap <= best[live] * width
        live, p, upward = live[near], p[near], upward[near]
        found = order[p, np.where(upward, up[near], down[near])]
        distance = np.square(rows[live] - books[p, found]).sum(axis=1)
        better = (distance < best[live]) | ((distance == best[live]) & (found < entry[live]))
        best[live[better]], entry[live[better]] = distance[better], found[better]
        above[live[upward]] += 1
        below[live[~upward]] -= 1
    return entry.reshape(n, positions), best.reshape(n, positions)


def integer_vectors(rows: DataFrame, vector_col: str, parts: int, scale: int) -> tuple[DataFrame, int]:
    """Stored ``rows`` with _parts, floor(``scale`` * x) per component, and the width of a part.

    Rows whose vector is null or holds null or non-finite components are left
    out. Shorter vectors are filled up with zeros to a multiple of ``parts``.
    Components too large for exact 64-bit squares count as the largest that is not.
    """
    doubles = F.col(vector_col).cast("array<double>")
    fine = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.where(F.col(vector_col).isNotNull() & fine)
    width = max(-(-(kept.agg(F.max(F.size(vector_col))).first()[0] or 0) // parts), 1)
    most = float(widest(width))
    scaled = F.transform(doubles, lambda x: F.floor(F.greatest(F.least(x * F.lit(float(scale)), F.lit(most)), F.lit(-most))).cast("int"))
    filled = F.concat(scaled, F.array_repeat(F.lit(0), F.lit(width * parts) - F.size(vector_col)))
    return store(kept.withColumn("_parts", filled), "integer-vectors"), width


def _cut(batches: Iterator[pa.RecordBatch], parts: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of about two million components with their parts as an array."""
    rows = max((1 << 21) // (parts * width), 1)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            piece = batch.slice(at, rows)
            yield piece, piece["_parts"].flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)


def fit_codebooks(vectors: DataFrame, id_col: str, parts: int, width: int, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks (parts, entries, width) for the table of ``integer_vectors``.

    They start as the vectors with the smallest ids; rows without an id come
    last, and of equal ids the smaller vector is first. Each round assigns all
    parts and replaces every used entry by the mean of its parts, rounded down.
    Tasks return sums per entry, so what reaches Spark's driver has the size of
    the codebooks. With fewer rows than ``entries`` the codebooks are shorter.
    """
    seeds = vectors.orderBy(F.col(id_col).asc_nulls_last(), "_parts").limit(entries).select("_parts").collect()
    books = np.array([r[0] for r in seeds], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    size = books.shape[1]
    if not size:
        return books
    for _ in range(rounds):
        def sums(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            for _, cut in _cut(batches, parts, width):
                entry, _ = nearest_entries(cut, books)
                member = (entry[:, :, None] == np.arange(size)).astype(np.float64)
                # exact: a slice's sums stay far below 2**53
                total = np.einsum("npe,npw->pew", member, cut.astype(np.float64), optimize=True)
                count = np.repeat(member.sum(axis=0).ravel(), width)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel().astype(np.int64)),
                                                  pa.array(count.astype(np.int64))], names=["place", "total", "n"])

        merged = (vectors.select("_parts").mapInArrow(sums, "place long, total long, n long").where("n > 0")
                  .groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect())
        new = books.copy().reshape(-1)
        for r in merged:
            new[r["place"]] = int(r["total"]) // r["n"]
        new = new.reshape(books.shape)
        if (new == books).all():
            break
        books = new
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, code: str = "code", error: str = "error") -> DataFrame:
    """Replace _parts by ``code``, two hex digits a part, and ``error``, the squared distances summed over parts."""
    parts, _, width = books.shape
    kept = [c for c in vectors.columns if c not in ("_parts", code, error)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, cut in _cut(batches, parts, width):
            entry, distance = nearest_entries(cut, books)
            codes = [row.tobytes().hex() for row in entry.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*(piece[c] for c in kept), pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))],
                                             names=[*kept, code, error])

    rows = vectors.select(*kept, "_parts")
    return rows.mapInArrow(run, rows.select(*kept, F.lit("").alias(code), F.lit(0).cast("long").alias(error)).schema)


def compress_vectors(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``rows`` with code and error in place of their vector, and the codebooks (parts, entries, width).

    All other columns are kept, but for any named code, error or _parts. Rows
    whose vector is null or holds null or non-finite components are left out;
    an empty vector counts as zeros. ``entries`` is at most 256.
    """
    plain = rows.drop("_parts")
    vectors, width = integer_vectors(plain, vector_col, parts, scale)
    books = fit_codebooks(vectors, id_col, parts, width, entries, rounds)
    return encode_vectors(vectors.drop(vector_col), books), books


def codebook_text(books: np.ndarray) -> str:
    """All entries' components in decimal, by part, entry and position, joined by commas."""
    return ",".join(map(str, books.ravel().tolist()))
