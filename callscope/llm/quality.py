"""Quality grades of documents by ordinal regression.

Ratings are ordered grades (0, 1, 2, ...). One weighted sum of hashed text
features places a document on a scale, and ordered thresholds cut the scale
into grades (a cumulative-link model): the chance of grade k or better is the
logistic function of the sum minus threshold k. That gives an expected grade
and the chance of being good enough, by which documents are selected.

Features are the shares of hashed three-byte sequences in the whole text, and
the share of words that repeat the word before. The model is fitted on at most
``rows`` rated documents of each grade and applied to every document. Texts
without a word, and null ones, get the lowest grade.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.labels import labelled_sample
from callscope.llm.text import BLOCK, each_batch, id_and_text, split_words, utf8

BUCKETS = 4096


class QualityModel(NamedTuple):
    """Grades in ascending order, a threshold below each but the lowest, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def _buckets(codes: np.ndarray) -> np.ndarray:
    """The bucket of each three-byte sequence."""
    c = codes.astype(np.uint32)
    h = c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA6B) + c[2:] * np.uint32(0xC2B2AE35)
    h ^= h >> np.uint32(15)
    return (h * np.uint32(0x27D4EB2F)) >> np.uint32(20)


def _repeats(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of words equal to the word before, and the number of words."""
    words = split_words(codes, offsets)
    same = np.append(0, np.cumsum(np.append(False, words.hashes[1:] == words.hashes[:-1])))
    first, last = words.offsets[:-1], words.offsets[1:]
    n = last - first
    return (same[last] - same[np.minimum(first + 1, last)]) / np.maximum(n, 1), n


def features(texts: pa.Array) -> np.ndarray:
    """A row of feature shares for each text."""
    codes, offsets = utf8(texts)
    out = np.zeros((len(texts), BUCKETS + 1), np.float32)
    for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
        for s in range(a, b - 2, BLOCK):
            out[i, :BUCKETS] += np.bincount(_buckets(codes[s:min(s + BLOCK + 2, b)]), minlength=BUCKETS)
        out[i] /= max(b - a - 2, 1)
    out[:, BUCKETS] = _repeats(codes, offsets)[0]
    return out


def fit_ordinal(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 250, rate: float = 0.05, ridge: float = 1e-3) -> QualityModel:
    """Fit shared weights and ordered thresholds by maximum likelihood (Adam, full batches)."""
    grades, place = np.unique(y, return_inverse=True)
    k = len(grades)
    if k < 2:
        return QualityModel(grades, np.zeros(0), np.zeros(x.shape[1]))
    # Weights are those of standardised features, but the features stay as they are: a copy would be large.
    centre = x.mean(axis=0, dtype=float)
    scale = 1 / (np.sqrt(np.maximum(np.einsum("ij,ij->j", x, x, dtype=float) / len(x) - centre**2, 0)) + 1e-4)
    weight = weight / weight.sum()
    below = np.cumsum(np.bincount(place, weight, k))[:-1]
    # The lowest threshold, then the logarithms of the steps up to the others.
    start = np.log(below / (1 - below))
    p = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    m, v = np.zeros_like(p), np.zeros_like(p)
    logistic = lambda z: 1 / (1 + np.exp(-np.clip(z, -40, 40)))
    for t in range(1, steps + 1):
        w, cuts = p[:x.shape[1]], p[x.shape[1]:]
        steps_up = np.exp(cuts[1:])
        edges = np.concatenate([[-np.inf], cuts[0] + np.append(0, np.cumsum(steps_up)), [np.inf]])
        score = x @ (w * scale).astype(x.dtype) - centre @ (w * scale)
        up, low = logistic(edges[place + 1] - score), logistic(edges[place] - score)
        chance = np.maximum(up - low, 1e-12)
        d_up, d_low = weight * up * (1 - up) / chance, weight * low * (1 - low) / chance
        by_edge = np.bincount(place + 1, d_up, k + 1) - np.bincount(place, d_low, k + 1)
        by_cut = by_edge[1:k]
        tail = np.cumsum(by_cut[::-1])[::-1]
        pull = d_up - d_low
        by_feature = (pull.astype(x.dtype) @ x - centre * pull.sum()) * scale
        gradient = np.concatenate([-by_feature - ridge * w, tail[:1], tail[1:] * steps_up])
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        p += rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    w, cuts = p[:x.shape[1]] * scale, p[x.shape[1]:]
    return QualityModel(grades, cuts[0] + np.append(0, np.cumsum(np.exp(cuts[1:]))) + centre @ w, w)


def fit_quality(docs: DataFrame, ratings: DataFrame, label: str = "quality", rows: int = 2000) -> QualityModel:
    """Fit the model on at most ``rows`` rated documents of each grade."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = features(batch["text"])
        used = [np.flatnonzero(r).astype(np.uint16) for r in rows]
        shares = [r[u].tobytes() for r, u in zip(rows, used)]
        return pa.record_batch({"label": batch["label"], "weight": batch["weight"], "used": pa.array([u.tobytes() for u in used], pa.binary()), "shares": pa.array(shares, pa.binary())})

    sample = labelled_sample(docs, ratings, label, rows).mapInArrow(each_batch(work), "label int, weight double, used binary, shares binary").toArrow()
    x = np.zeros((sample.num_rows, BUCKETS + 1), np.float32)
    for row, used, shares in zip(x, sample["used"], sample["shares"]):
        row[np.frombuffer(used.as_buffer(), np.uint16)] = np.frombuffer(shares.as_buffer(), np.float32)
    return fit_ordinal(x, sample["label"].to_numpy(), sample["weight"].to_numpy())


def grade_documents(docs: DataFrame, model: QualityModel, good: int | None = None) -> DataFrame:
    """Score every document: doc_id, expected_grade, good_probability.

    ``good_probability`` is the chance of grade ``good`` or better (by default
    the second lowest grade). Without ratings there is nothing to tell
    documents apart, and every one is good with probability 1.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    good = good if good is not None or len(model.grades) < 2 else int(model.grades[1])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        grades, cuts, weights = held.value
        codes, offsets = utf8(batch["text"])
        repeats, n_words = _repeats(codes, offsets)
        total = np.zeros(batch.num_rows)
        table = weights[:BUCKETS].astype(np.float32) if len(cuts) else np.zeros(BUCKETS, np.float32)
        for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
            for s in range(a, b - 2, BLOCK):
                total[i] += table[_buckets(codes[s:min(s + BLOCK + 2, b)])].sum(dtype=float)
        ids = {"doc_id": batch["doc_id"]}
        if not len(cuts):
            only = float(grades[0]) if len(grades) else 0.0
            return pa.record_batch(ids | {"expected_grade": np.full(batch.num_rows, only), "good_probability": np.ones(batch.num_rows)})
        score = total / np.maximum(np.diff(offsets) - 2, 1) + repeats * weights[BUCKETS]
        reach = 1 / (1 + np.exp(np.clip(cuts[None, :] - score[:, None], -40, 40)))
        reach[n_words == 0] = 0
        expected = grades[0] + reach @ np.diff(grades)
        at = int(np.searchsorted(grades, good))
        chance = np.ones(batch.num_rows) if at == 0 else np.zeros(batch.num_rows) if at == len(grades) else reach[:, at - 1]
        return pa.record_batch(ids | {"expected_grade": expected, "good_probability": chance})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(each_batch(work), f"doc_id {kind}, expected_grade double, good_probability double")


def keep_good(docs: DataFrame, ratings: DataFrame, label: str = "quality", at_least: float = 0.5) -> DataFrame:
    """The documents whose chance of being good reaches ``at_least``, with all their columns."""
    bad = grade_documents(docs, fit_quality(docs, ratings, label)).where(F.col("good_probability") < at_least)
    return docs.join(bad.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
