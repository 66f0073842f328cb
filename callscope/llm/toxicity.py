"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only whole documents are labelled, but a few sentences make a document toxic.
Each sentence gets a probability from the words it holds and how they begin,
and the document's is that of at least one toxic sentence (noisy-or). Fitting that to document
labels teaches the sentence scores, which then point at offending sentences.

The model is fitted on the whole texts of at most ``rows`` labelled documents of
each label. Tasks read them; only counts of features that tell the labels apart
leave the tasks. Every whole text is scored. A text without words, and a null
one, has the score 0. Repeated rows are scored alike, and other columns ignored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.labels import labelled_sample
from callscope.llm.text import IS_MARK, LOWER, U64, Words, each_batch, id_and_text, range_hashes, split_words, utf8
from callscope.session import ensure_checkpoint_dir

# Documents of the sample in which a word must occur to get a weight.
LEAST_DOCS = 3
# Standard errors by which a word's share of documents must differ between the labels.
LEAST_APART = 5
# Bytes at a word's beginning that also count as features, for inflected forms.
STEMS = (4, 6)

IS_END = np.zeros(256, bool)
IS_END[[ord(c) for c in ".!?\n"]] = True


class ToxicityModel(NamedTuple):
    """Ascending hashes of the weighted features, their weights, and the weight of any sentence."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


class Sentences(NamedTuple):
    """Words of a batch, a row of features for each, and where sentences and documents begin.

    ``starts`` has the first word of each sentence, ``offsets`` the first
    sentence of each document.
    """

    words: Words
    features: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def sentences(texts: pa.Array) -> Sentences:
    """Split texts at full stops, exclamation and question marks and line ends."""
    codes, offsets = utf8(texts)
    words = split_words(codes, offsets, lower=True, between=IS_MARK)
    ends = np.cumsum(IS_END[codes], dtype=np.int64)
    new = np.ones(len(words.starts), bool)
    at = ends[words.starts] if len(words.starts) else new
    new[1:] = at[1:] != at[:-1]
    new[words.offsets[:-1][words.offsets[:-1] < len(new)]] = True
    starts = np.flatnonzero(new)
    lower = LOWER[codes]
    stems = [range_hashes(lower, words.starts, np.minimum(words.starts + n, words.ends)) ^ U64(n) for n in STEMS]
    return Sentences(words, np.stack([words.hashes, *stems], axis=1), starts, np.searchsorted(starts, words.offsets))


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values))
    return total[ends] - total[starts]


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


class Sample(NamedTuple):
    """Labelled documents as sentences with known features.

    ``document`` and ``times`` are those of each kind of sentence: one that
    holds features stands for itself, and one row for all others of a document.
    ``sentence`` and ``feature`` go together, one pair for each feature of a
    sentence.
    """

    label: np.ndarray
    weight: np.ndarray
    document: np.ndarray
    times: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray


def fit_noisy_or(features: np.ndarray, sample: Sample, steps: int = 300, rate: float = 0.1) -> ToxicityModel:
    """Fit feature weights so that the noisy-or of sentences matches the documents' labels."""
    label, weight, document, times, row, column = sample
    n, n_docs, weight = len(document), len(label), weight / weight.sum()
    w, bias = np.zeros(len(features)), -4.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for t in range(1, steps + 1):
        p = _logistic(bias + np.bincount(row, w[column], n))
        clean = np.exp(np.bincount(document, times * np.log1p(-np.minimum(p, 1 - 1e-9)), n_docs))
        pull = np.where(label == 1, clean / np.maximum(1 - clean, 1e-6), -1.0) * weight
        by_sentence = p * pull[document]
        gradient = np.append(np.bincount(column, by_sentence[row], len(w)), (times * by_sentence).sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        step = rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-6)
        w, bias = w + step[:-1], bias + step[-1]
    return ToxicityModel(features, w, float(bias))


def _document_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """In how many documents of either label each feature occurs."""
    found, label = sentences(batch["text"]), batch["label"].to_numpy()
    vocabulary, place = np.unique(found.features.ravel(), return_inverse=True)
    document = np.repeat(np.arange(len(label)), np.diff(found.words.offsets) * found.features.shape[1])
    cells = np.unique(document * max(len(vocabulary), 1) + place)
    document, place = cells // max(len(vocabulary), 1), cells % max(len(vocabulary), 1)
    counts = [np.bincount(place[label[document] == k], minlength=len(vocabulary)) for k in (0, 1)]
    return pa.record_batch({"feature": vocabulary.view(np.int64), "clean": counts[0], "toxic": counts[1]})


def _telling_features(sample: DataFrame, n_clean: int, n_toxic: int) -> np.ndarray:
    """Features whose share of documents differs clearly between the labels; only these can tell them apart."""
    counts = sample.mapInArrow(each_batch(_document_counts), "feature long, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = (F.col("clean") + F.col("toxic")) / (n_clean + n_toxic)
    apart = F.abs(F.col("toxic") / n_toxic - F.col("clean") / n_clean) / F.sqrt(share * (1 - share) * (1 / n_clean + 1 / n_toxic) + 1e-12)
    found = counts.where((F.col("clean") + F.col("toxic") >= LEAST_DOCS) & (apart >= LEAST_APART)).select("feature").toArrow()
    return np.sort(found["feature"].to_numpy().view(U64))


def _hits(found: Sentences, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a sentence and a known feature that it holds, each once."""
    hashes = found.features.ravel()
    if not len(features) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    place = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    hit = np.flatnonzero(features[place] == hashes)
    sentence = np.searchsorted(found.starts, hit // found.features.shape[1], side="right") - 1
    cells = np.unique(sentence * len(features) + place[hit])
    return cells // len(features), cells % len(features)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 2000) -> ToxicityModel:
    """Fit the model on at most ``rows`` labelled documents of each label."""
    ensure_checkpoint_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, rows).select("text", "label", "weight").checkpoint()
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if not counts.get(0) or not counts.get(1):
        return ToxicityModel(np.zeros(0, U64), np.zeros(0), 40.0 if counts.get(1) else -40.0)
    features = _telling_features(sample, counts[0], counts[1])
    held = docs.sparkSession.sparkContext.broadcast(features)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = sentences(batch["text"])
        sentence, feature = _hits(found, held.value)
        cuts = np.searchsorted(sentence, found.offsets)
        own = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(sentence))
        return pa.record_batch({"label": batch["label"], "weight": batch["weight"], "sentences": pa.array(np.diff(found.offsets)), "sentence": own, "feature": pa.ListArray.from_arrays(own.offsets, pa.array(feature))})

    table = sample.mapInArrow(each_batch(work), "label int, weight double, sentences long, sentence array<long>, feature array<long>").toArrow()
    document = np.repeat(np.arange(table.num_rows), pc.list_value_length(table["sentence"]).to_numpy())
    pairs = np.stack([document, pc.list_flatten(table["sentence"]).to_numpy()])
    kinds, row = np.unique(pairs, axis=1, return_inverse=True)
    plain = table["sentences"].to_numpy() - np.bincount(kinds[0], minlength=table.num_rows)
    times = np.append(np.ones(kinds.shape[1]), plain)
    return fit_noisy_or(features, Sample(table["label"].to_numpy(), table["weight"].to_numpy(), np.append(kinds[0], np.arange(table.num_rows)), times, row.ravel(), pc.list_flatten(table["feature"]).to_numpy()))


def sentence_scores(found: Sentences, model: ToxicityModel) -> np.ndarray:
    """The probability of each sentence to be toxic."""
    sentence, feature = _hits(found, model.features)
    return _logistic(model.bias + np.bincount(sentence, model.weights[feature], len(found.starts)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, offending: float = 0.5) -> DataFrame:
    """Score every document: doc_id, score, sentences.

    ``sentences`` holds the text of each sentence whose own probability is at
    least ``offending``, in order.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = sentences(batch["text"])
        codes, _ = utf8(batch["text"])
        p = sentence_scores(found, held.value)
        score = 1 - np.exp(_sums(np.log1p(-np.minimum(p, 1 - 1e-12)), found.offsets[:-1], found.offsets[1:]))
        texts = [[] for _ in range(batch.num_rows)]
        last = np.append(found.starts[1:], len(found.words.starts)) - 1
        for i in np.flatnonzero(p >= offending):
            doc = int(np.searchsorted(found.offsets, i, side="right")) - 1
            texts[doc].append(codes[found.words.starts[found.starts[i]]:found.words.ends[last[i]]].tobytes().decode())
        return pa.record_batch({"doc_id": batch["doc_id"], "score": np.clip(score, 0, 1), "sentences": pa.array(texts, pa.list_(pa.string()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return id_and_text(docs).mapInArrow(each_batch(work), f"doc_id {kind}, score double, sentences array<string>")
