"""Scoring documents for toxicity with a recurrent network over windows of words.

Every word enters as a learned vector of its own, if it is known from
training, and as the mean of learned vectors of its three-byte pieces, which
also covers misspelt words. The network (see `recurrent`) reads windows that
overlap by half, so that whole texts are scored however long they are. The
highest window decides, adjusted for the number of windows.

Training uses a bounded sample of labelled documents. A label says nothing
about where a text is toxic, so each pass trains on the windows that the
network so far finds most toxic in every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.logistic import fit_logistic, predict_logistic
from cartwheel.llm.recurrent import DIRECTIONS, Adam, init_network, loss_gradients, window_logits
from cartwheel.llm.training import fit_in_task
from cartwheel.llm.words import SCORED_BYTES, Words, mix, split_words, text_slices

WINDOW = 32
STRIDE = 16
_WORD_SIZE, _PIECE_SIZE, _HIDDEN, _PIECES = 8, 8, 8, 4096
_AT_ONCE = 4096


def _pieces(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Three-byte pieces of every word with its ends marked: where each word's start, and their numbers."""
    marked = pc.binary_join_element_wise("<", vocabulary, ">", "")
    ends = np.frombuffer(marked.buffers()[1], np.int32)[marked.offset : marked.offset + len(marked) + 1].astype(np.int64)
    text = np.frombuffer(marked.buffers()[2], np.uint8).astype(np.uint64)
    grams = (text[:-2] << np.uint64(16)) | (text[1:-1] << np.uint64(8)) | text[2:]
    counts = np.diff(ends) - 2
    starts = np.concatenate([[0], np.cumsum(counts)])
    source = np.repeat(ends[:-1] - starts[:-1], counts) + np.arange(starts[-1])
    return starts, (mix(grams[source]) % np.uint64(_PIECES)).astype(np.int64)


def _windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and length of every window; the last one ends with its document."""
    sizes = np.diff(offsets)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    document = np.repeat(np.arange(len(sizes)), counts)
    order = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.minimum(order * STRIDE, np.maximum(sizes[document] - WINDOW, 0))
    return document, offsets[document] + start, np.minimum(sizes[document], WINDOW)


@dataclass
class ToxicityModel:
    """A trained scorer; small enough to travel with a task."""

    known: np.ndarray
    words: np.ndarray
    pieces: np.ndarray
    net: dict[str, np.ndarray]
    calibration: np.ndarray

    def vectors(self, words: Words) -> np.ndarray:
        """Input features per vocabulary entry."""
        starts, pieces = _pieces(words.vocabulary)
        if not len(pieces):
            return np.zeros((0, _WORD_SIZE + _PIECE_SIZE), np.float32)
        spelling = np.add.reduceat(self.pieces[pieces], starts[:-1]) / np.diff(starts)[:, None]
        return np.concatenate([self.words[self.places(words)], spelling], axis=1).astype(np.float32)

    def places(self, words: Words) -> np.ndarray:
        """Row of each vocabulary entry among the known words' vectors; 0 if it isn't known."""
        hashes = words.hashes()
        place = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[place] == hashes, place + 1, 0)

    def window_scores(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Document, first word, length and logit of every window."""
        document, start, length = _windows(words.offsets)
        vectors = self.vectors(words)
        projected = {way: vectors @ self.net[f"{way}_input"] + self.net[f"{way}_bias"] for way in DIRECTIONS}
        logits = np.empty(len(document), np.float32)
        whole = length == WINDOW
        for rows in (np.flatnonzero(whole), np.flatnonzero(~whole)):
            for k in range(0, len(rows), _AT_ONCE):
                some = rows[k : k + _AT_ONCE]
                step = np.arange(WINDOW)[:, None]
                filled = None if whole[some[0]] else step < length[some]
                at = start[some] + (step if filled is None else np.minimum(step, length[some] - 1))
                logits[some] = window_logits(self.net, projected, words.codes[at], filled)
        return document, start, length, logits

    def summaries(self, words: Words) -> np.ndarray:
        """Highest logit and logarithm of the number of windows per document; no words: a very low logit."""
        document, _, _, logits = self.window_scores(words)
        count = len(words.offsets) - 1
        highest = np.full(count, -20.0)
        np.maximum.at(highest, document, logits)
        return np.column_stack([highest, np.log1p(np.bincount(document, minlength=count))])

    def score(self, texts: pa.Array) -> np.ndarray:
        return predict_logistic(self.summaries(split_words(texts)), self.calibration)


def _sum_rows(target: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sum of the rows with the same target, for each of `count` targets."""
    return np.column_stack([np.bincount(target, weights=column, minlength=count) for column in rows.T]).astype(np.float32)


def _known_words(words: Words, labels: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words in several of the documents marked by `fit`, sorted, and how much likelier each is in a toxic one (log odds).

    Odds are drawn towards the average as if five more documents held the word.
    """
    document = np.repeat(np.arange(len(labels)), np.diff(words.offsets))
    seen = np.unique((words.codes.astype(np.int64) * len(labels) + document)[fit[document]])
    code, toxic = seen // len(labels), labels[seen % len(labels)]
    total = np.bincount(code, minlength=len(words.vocabulary))
    bad = np.bincount(code, weights=toxic, minlength=len(words.vocabulary))
    rate = labels.mean()
    odds = np.log((bad + 5 * rate) / (total - bad + 5 * (1 - rate))) - np.log(rate / (1 - rate))
    kept = np.flatnonzero((total >= 3) & (np.abs(odds) >= 1))
    hashes = words.hashes()[kept]
    order = np.argsort(hashes)
    return hashes[order], odds[kept][order]


def train_toxicity(texts: list[str | None], labels: np.ndarray, seed: int = 0, steps: int = 500, batch: int = 256) -> ToxicityModel:
    """Train on texts with labels 0 or 1; a fifth of them only serves to calibrate the scores."""
    labels = np.asarray(labels, np.float32)
    if len(set(labels.tolist())) < 2:
        raise ValueError("training needs documents of both labels")
    words = split_words(pa.array(texts, pa.string()))
    rng = np.random.default_rng(seed)
    fit = rng.random(len(labels)) >= 0.2
    known, odds = _known_words(words, labels, fit)
    vectors = 0.1 * rng.standard_normal((len(known) + 1, _WORD_SIZE))
    vectors[1:, 0] = np.clip(odds, -3, 3)
    model = ToxicityModel(known, vectors.astype(np.float32), (0.1 * rng.standard_normal((_PIECES, _PIECE_SIZE))).astype(np.float32), init_network(_WORD_SIZE + _PIECE_SIZE, _HIDDEN, seed), np.zeros(3))
    trained = model.net | {"words": model.words, "pieces": model.pieces}
    adam = Adam(trained, rate=0.01)
    places, (starts, pieces) = model.places(words), _pieces(words.vocabulary)
    strength = np.concatenate([[0], odds])[places]
    document, start, length = _windows(words.offsets)
    # before the network knows anything, a window is as suspicious as its worst word
    suspicion = np.maximum.reduceat(np.append(strength[words.codes], -9), np.column_stack([start, start + length]).ravel())[::2] if len(start) else np.empty(0)
    done = 0
    while done < steps:
        order = np.lexsort((-suspicion, document))
        rank = np.arange(len(order)) - np.searchsorted(document[order], document[order])
        chosen = order[(rank < np.where(labels[document[order]] == 1, 1, 3)) & fit[document[order]]]
        for _ in range(4):
            rng.shuffle(chosen)
            for k in range(0, len(chosen), batch):
                some = chosen[k : k + batch]
                step = np.arange(WINDOW)[:, None]
                filled = step < length[some]
                codes = words.codes[start[some] + np.minimum(step, length[some] - 1)]
                used, place = np.unique(codes, return_inverse=True)
                counts = np.diff(starts)[used]
                first = np.cumsum(counts) - counts
                parts = pieces[np.repeat(starts[used] - first, counts) + np.arange(counts.sum())]
                spelling = np.add.reduceat(model.pieces[parts], first) / counts[:, None]
                table = np.concatenate([model.words[places[used]], spelling], axis=1).astype(np.float32)
                toxic = labels[document[some]]
                _, grads, to_inputs = loss_gradients(model.net, table[place.reshape(codes.shape)], filled, toxic, np.where(toxic == 1, 3, 1).astype(np.float32))
                to_table = _sum_rows(place.ravel(), to_inputs.reshape(-1, table.shape[1]), len(used))
                to_words = _sum_rows(places[used], to_table[:, :_WORD_SIZE], len(model.words))
                to_pieces = _sum_rows(parts, np.repeat(to_table[:, _WORD_SIZE:] / counts[:, None], counts, axis=0), _PIECES)
                adam.update(grads | {"words": to_words, "pieces": to_pieces})
                done += 1
        suspicion = model.window_scores(words)[3]
    held = ~fit if len(set(labels[~fit].tolist())) == 2 else np.ones(len(labels), bool)
    model.calibration = fit_logistic(model.summaries(words)[held], labels[held], penalty=0.1)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> ToxicityModel | None:
    """Train on at most `sample` rows of `labels` (doc_id, toxic), chosen by a hash of the doc_id. Null texts count as empty.

    Returns None where the labelled documents, empty tables included, don't
    hold both labels.
    """
    chosen = labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text").select("text", "toxic").limit(2 * sample)

    def train(batch: pa.RecordBatch) -> ToxicityModel | None:
        toxic = batch.column("toxic").to_numpy()
        return train_toxicity(batch.column("text").to_pylist(), toxic) if len(set(toxic.tolist())) == 2 else None

    return fit_in_task(rows, train)


def toxicity_score(model: ToxicityModel | None, text: Column) -> Column:
    """Probability that a text is toxic, 0 to 1. Null and empty texts score close to 0; without a model every text scores 0."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        batches = text_slices(iter([pa.RecordBatch.from_arrays([text], names=["text"])]), "text", SCORED_BYTES)
        return pa.array(np.concatenate([model.score(batch.column("text")) for batch in batches] or [np.empty(0)]))

    return score(text)
