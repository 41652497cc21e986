"""Document quality from the text and from where it was published.

1. A logistic regression on the shape of the text (repetition, symbols, case,
   word lengths) is fitted on a bounded sample of labelled documents and gives
   every document its evidence.
2. Sites and the sections within them get a posterior share of good documents:
   grouped means of the evidence over all documents, where a section is shrunk
   towards its site and a site towards the whole corpus. How strongly is
   estimated from the data: the less sites differ beyond chance, the more.
3. The section's posterior shifts the odds of its documents.

A site with few documents thus speaks through the corpus, a large one for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.byte_bpe import in_slices
from staylens.llm.membership import remove_ids
from staylens.llm.storage import name_rows, store

FEATURES = 16


def text_shape(text: str) -> list[float]:
    """``FEATURES`` numbers that describe the whole text, none of them its subject."""
    data = text.encode()
    size = max(len(data), 1)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=128)
    words = data.lower().split()
    n = max(len(words), 1)
    lines = data.split(b"\n")
    letters = counts[65:91].sum() + counts[97:123].sum()
    ends = [w[-1] for w in words]
    marked = sum(e < 128 and not chr(e).isalnum() for e in ends)
    return [
        np.log(n), np.log(len(set(words)) + 1) / np.log(n + 1), len(set(zip(words, words[1:]))) / n,
        len(set(zip(words, words[8:]))) / n, len(set(lines)) / len(lines), counts[65:91].sum() / max(letters, 1),
        counts[48:58].sum() / size, counts[33] / n, (counts[35:39].sum() + counts[42]) / n, counts[124] / n,
        (counts[60] + counts[62] + counts[123] + counts[125] + counts[92]) / n, marked / n, len(data) / n / 10,
        counts[44] / n, counts[46] / n, float(not words),
    ]


def describe(docs: DataFrame, kept: list[str], weights: np.ndarray | None = None) -> DataFrame:
    """The columns ``kept`` and the shape of _text, or with ``weights`` (intercept last) its log-odds, as _evidence."""
    rows = docs.select(*kept, "_text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "_text"):
            shapes = np.array([text_shape(t or "") for t in batch["_text"].to_pylist()])
            out = pa.array(list(shapes), pa.list_(pa.float64())) if weights is None else pa.array(shapes @ weights[:-1] + weights[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], out], names=[*kept, "_evidence"])

    kind = "array<double>" if weights is None else "double"
    return rows.mapInArrow(run, rows.select(*kept, F.lit(None).cast(kind).alias("_evidence")).schema)


def fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample: int) -> np.ndarray:
    """Weights of the regression, the intercept last, from at most ``sample`` labelled documents.

    The sample is chosen by a hash of the id. Without two classes among them
    the weights are zero and the intercept is the smoothed log-odds of the labels.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample))
    texts = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text"))
    labelled = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))  # at most `sample` short rows
    train = store(describe(labelled, ["_id", "_label"]), "labelled-shapes").withColumn("features", array_to_vector("_evidence"))
    seen = {r[0]: r[1] for r in train.groupBy("_label").count().collect()}
    if len(seen) < 2:
        good, bad = seen.get(1.0, 0), seen.get(0.0, 0)
        return np.array([0.0] * FEATURES + [np.log((good + 1) / (bad + 1))])
    model = LogisticRegression(labelCol="_label", regParam=1e-4, maxIter=100).fit(train.coalesce(4))
    return np.append(model.coefficients.toArray(), model.intercept)


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def posteriors(evidence: DataFrame) -> DataFrame:
    """Per (_site, _section): _shift, by how much the section moves the log-odds of its documents.

    ``evidence`` has _site, _section and _good, a probability.
    """
    def spread(groups: DataFrame, towards: Column) -> float:
        """Documents that the prior is worth: variance within groups over variance between them."""
        r = groups.agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("groups"),
                       F.sum(F.col("_squares") - F.col("_sum") ** 2 / F.col("_n")).alias("within"),
                       F.sum(F.col("_n") * (F.col("_sum") / F.col("_n") - towards) ** 2).alias("between")).first()
        if not r["n"] or r["n"] <= r["groups"]:
            return 100.0
        within = max(r["within"] / (r["n"] - r["groups"]), 1e-6)
        between = max((r["between"] - r["groups"] * within) / r["n"], within / 10_000)
        return within / between

    sums = [F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"), F.sum("_squares").alias("_squares")]
    sections = store(evidence.groupBy("_site", "_section").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_good").alias("_sum"), F.sum(F.col("_good") ** 2).alias("_squares")), "section-sums")
    total = sections.agg(F.sum("_sum") / F.sum("_n")).first()[0] or 0.5
    total = min(max(total, 1e-3), 1 - 1e-3)
    sites = sections.groupBy("_site").agg(*sums)
    worth = spread(sites, F.lit(total))
    sites = sites.select(F.col("_site").alias("_s"), ((F.col("_sum") + worth * total) / (F.col("_n") + worth)).alias("_site_good"))
    joined = sections.join(sites, F.col("_site").eqNullSafe(F.col("_s")))
    worth = spread(joined, F.col("_site_good"))
    good = (F.col("_sum") + worth * F.col("_site_good")) / (F.col("_n") + worth)
    shift = _log_odds(F.least(F.greatest(good, F.lit(1e-3)), F.lit(1 - 1e-3))) - float(np.log(total / (1 - total)))
    # Stored, so that joining it to documents broadcasts it while it is small and can split a hot site when not
    return store(joined.select("_site", "_section", shift.alias("_shift")), "section-shifts")


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
          section_col: str = "lang", label_col: str = "quality", sample: int = 20_000, least: float = 0.5,
          name_col: str | None = None) -> DataFrame:
    """One row per document: its id, text_score, site_shift, quality (a probability) and kept.

    ``labels`` marks some documents 1 (good) or 0 in ``label_col``; at most
    ``sample`` of them are used. Documents with quality under ``least`` are not
    kept. Null texts count as empty; null sites and sections are groups of
    their own. With ``name_col``, that column names the documents in the result
    instead of the id.
    """
    name_col = name_col or id_col
    weights = fit(docs, labels, id_col, text_col, label_col, sample)
    rows = docs.select(F.col(name_col).alias("_id"), F.col(site_col).alias("_site"), F.col(section_col).alias("_section"), F.col(text_col).alias("_text"))
    scored = store(describe(rows, ["_id", "_site", "_section"], weights), "evidence")
    probability = lambda odds: 1 / (1 + F.exp(-odds))
    shifts = posteriors(scored.withColumn("_good", probability(F.col("_evidence")))).select(
        F.col("_site").alias("_s"), F.col("_section").alias("_p"), "_shift")
    quality = probability(F.col("_evidence") + F.col("_shift"))
    return (scored.join(shifts, F.col("_site").eqNullSafe(F.col("_s")) & F.col("_section").eqNullSafe(F.col("_p")))
            .select(F.col("_id").alias(name_col), probability(F.col("_evidence")).alias("text_score"), F.col("_shift").alias("site_shift"),
                    quality.alias("quality"), (quality >= least).alias("kept")))


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                     section_col: str = "lang", **settings) -> DataFrame:
    """``docs`` without those that ``judge`` does not keep."""
    rows, row = name_rows(docs, [text_col, site_col, section_col])  # all that a document is judged by
    judged = judge(rows, labels, id_col, text_col, site_col, section_col, name_col=row, **settings)
    return remove_ids(rows, row, store(judged.where("not kept").select(row), "rejected")).drop(row)
