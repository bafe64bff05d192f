"""Grading documents by quality with two classifiers that teach each other.

One classifier reads the words: how they end, what symbols hang on them, how
often they repeat at once. The other never sees words, only what describes the
page: language, source, declared length, line layout and the mix of character
classes. Starting from a bounded sample of labelled documents, each labels the
unlabelled ones that it is sure of for the other to learn from, for a few
rounds. Labelled documents that neither was trained on calibrate both, and a
last regression combines them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.logistic import fit_logistic, predict_logistic
from cartwheel.llm.training import fit_in_task
from cartwheel.llm.words import SCORED_BYTES, split_words, text_slices

ENDINGS = 256
_NAMES = 16
_PRIOR_WORDS = 4
_CLASSES = {"upper": (65, 90), "lower": (97, 122), "digit": (48, 57), "space": (32, 32), "line": (10, 10), "other": (128, 255)}
_COLUMNS = ["text", "lang", "source", "n_chars"]


def content_view(texts: pa.Array) -> np.ndarray:
    """Shares of word endings (three bytes, hashed), of words that repeat the one before, and the mean word length."""
    words = split_words(texts, lower=False)
    sizes = np.diff(words.offsets)
    document = np.repeat(np.arange(len(sizes)), sizes)
    tails = pc.binary_slice(words.vocabulary.cast(pa.binary()), -3).fill_null(b"")
    tail_codes = tails.dictionary_encode()
    numbers = pd.util.hash_array(tail_codes.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False) % np.uint64(ENDINGS) if len(tails) else np.empty(0, np.uint64)
    ending = numbers.astype(np.int64)[tail_codes.indices.to_numpy(zero_copy_only=False)][words.codes]
    per_word = 1 / (sizes + _PRIOR_WORDS)[:, None]  # few words are weak evidence
    shares = np.bincount(document * ENDINGS + ending, minlength=len(sizes) * ENDINGS).reshape(-1, ENDINGS) * per_word
    repeats = np.zeros(len(document), bool)
    repeats[1:] = (words.codes[1:] == words.codes[:-1]) & (document[1:] == document[:-1])
    lengths = pc.binary_length(words.vocabulary).to_numpy(zero_copy_only=False)[words.codes]
    rest = np.column_stack([np.bincount(document, weights=repeats, minlength=len(sizes)), np.bincount(document, weights=lengths, minlength=len(sizes)) / 10])
    return np.concatenate([4 * shares, rest * per_word, 4 * per_word], axis=1)


def page_view(batch: pa.RecordBatch) -> np.ndarray:
    """Language and source (hashed), declared and real length, and shares of character classes."""
    texts = pc.fill_null(batch.column("text"), "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    size = np.diff(ends)
    filled = np.flatnonzero(size)
    shares = []
    for low, high in _CLASSES.values():
        found = np.zeros(len(size))
        if len(filled):  # texts follow each other, so each sum ends where the next text starts
            found[filled] = np.add.reduceat((data >= low) & (data <= high), ends[filled], dtype=np.int64)
        shares.append(found / (size + 6 * _PRIOR_WORDS))
    shares.append(size / (size + 6 * _PRIOR_WORDS) - np.sum(shares, axis=0))
    declared = pc.fill_null(batch.column("n_chars"), 0).to_numpy(zero_copy_only=False)
    numbers = [np.log1p(np.maximum(declared, 0)) / 10, np.log1p(size) / 10]
    names = []
    for column in ("lang", "source"):
        coded = batch.column(column).fill_null("").dictionary_encode()
        place = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False) % np.uint64(_NAMES)
        names.append(np.eye(_NAMES)[place.astype(np.int64)[coded.indices.to_numpy(zero_copy_only=False)]])
    return np.column_stack([*(4 * x for x in shares), *numbers, *names])


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


@dataclass
class QualityModel:
    """Weights of both views and of their combination."""

    content: np.ndarray
    page: np.ndarray
    combination: np.ndarray

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        both = [predict_logistic(content_view(batch.column("text")), self.content), predict_logistic(page_view(batch), self.page)]
        return predict_logistic(np.column_stack([_logit(p) for p in both]), self.combination)


def train_quality(labelled: pa.RecordBatch, labels: np.ndarray, unlabelled: pa.RecordBatch, rounds: int = 4, share: float = 0.1, sure: float = 0.95, seed: int = 0) -> QualityModel:
    """Co-train on rows with the columns text, lang, source and n_chars.

    In each round a view hands over at most `share` of the unlabelled rows per
    label, and only those it gives a probability of at least `sure`.
    """
    if len(set(labels.tolist())) < 2:
        raise ValueError("training needs documents of both labels")
    fit = np.random.default_rng(seed).random(len(labels)) >= 0.25
    if len(set(labels[~fit].tolist())) < 2:
        fit[:] = True
    views = [(content_view(labelled.column("text")), content_view(unlabelled.column("text"))), (page_view(labelled), page_view(unlabelled))]
    taught = [np.full(unlabelled.num_rows, -1), np.full(unlabelled.num_rows, -1)]  # label from the other view, -1: none
    weights = [np.empty(0), np.empty(0)]
    for round_ in range(rounds + 1):
        for k, (known, other) in enumerate(views):
            own = taught[k] >= 0
            weights[k] = fit_logistic(np.concatenate([known[fit], other[own]]), np.concatenate([labels[fit], taught[k][own]]), penalty=0.3)
        if round_ == rounds or not unlabelled.num_rows:
            break
        for k, (_, other) in enumerate(views):
            good = predict_logistic(other, weights[k])
            for label, certainty in ((1, good), (0, 1 - good)):
                free = np.flatnonzero((taught[1 - k] < 0) & (certainty >= sure))
                best = free[np.argsort(-certainty[free], kind="stable")[: int(share * unlabelled.num_rows)]]
                taught[1 - k][best] = label
    held = ~fit if not fit.all() else fit
    both = np.column_stack([_logit(predict_logistic(known[held], w)) for (known, _), w in zip(views, weights, strict=True)])
    return QualityModel(*weights, fit_logistic(both, labels[held], penalty=0.1))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> QualityModel | None:
    """Train on at most `sample` rows of `labels` (doc_id, quality) and as many unlabelled documents, chosen by a hash of the doc_id.

    Returns None where the labelled documents, empty tables included, don't
    hold both labels.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(sample)
    other = docs.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti").orderBy(F.xxhash64("doc_id")).limit(sample)
    chosen = known.unionByName(other, allowMissingColumns=True)
    rows = docs.select("doc_id", *_COLUMNS).join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(3 * sample)

    def train(batch: pa.RecordBatch) -> QualityModel | None:
        is_known = batch.column("quality").is_valid()
        quality = batch.column("quality").drop_null().to_numpy()
        if len(set(quality.tolist())) < 2:
            return None
        part = lambda mask: batch.select(_COLUMNS).filter(mask)
        return train_quality(part(is_known), quality, part(pc.invert(is_known)))

    return fit_in_task(rows, train)


def quality_score(model: QualityModel | None) -> Column:
    """Probability that a document is good, 0 to 1, from its columns text, lang, source and n_chars.

    Nulls count as empty or 0. Without a model every document scores 0.5.
    """
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(text: pa.Array, lang: pa.Array, source: pa.Array, n_chars: pa.Array) -> pa.Array:
        batches = text_slices(iter([pa.RecordBatch.from_arrays([text, lang, source, n_chars], names=_COLUMNS)]), "text", SCORED_BYTES)
        return pa.array(np.concatenate([model.score(batch) for batch in batches] or [np.empty(0)]))

    return score(*(F.col(name) for name in _COLUMNS))
