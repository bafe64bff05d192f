"""Scoring texts with a log-bilinear language model.

Every word that training saw often enough has vectors of its own, one as
context and one as target, so the vocabulary grows with the training texts.
These words are grouped by frequency into classes; the remaining words fall
into classes by their ending. The vectors of the last few tokens, weighted by
position, add up to a prediction. Its inner products with the class vectors
give the next token's class, those with the word vectors the word in its class:

    P(word | context) = P(class | context) * P(word | class, context)

A word without vectors has its smoothed share of its class's tokens instead:
(count + 1) / (class count + class words + 1).

Training uses noise-contrastive estimation, which tells real next classes and
words from drawn ones without summing over all of them. A number of streams,
which grows with the tokens, together read all documents; their results are
averaged by tokens, those of a word by its occurrences. For scoring, matrix products over batches of contexts
give normalised probabilities.

Word counts cover all training documents. Counts of frequent words travel with
the tasks, those of the remaining words are joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.words import SCORED_BYTES, Words, split_words, text_slices
from cartwheel.operators.lineage import checkpointed

ENDINGS = 96
CONTEXT, SIZE, NOISE, WORD_NOISE, BATCH = 4, 16, 64, 5, 2048
#: Words that occur so often in training have vectors of their own.
LEAST_COUNT = 10
#: Counts and vectors of at most this many words are sent to every task (about 150 bytes each).
SENT_WORDS = 400_000
#: Training runs in so many streams at least, and in more once each would read over STREAM_TOKENS.
#: A stream returns the vectors of all words that it met, so few long streams exchange less.
LEAST_STREAMS, STREAM_TOKENS = 12, 64_000_000
#: Rows of the model that travel together, as half-precision changes.
PART = 128
#: Text whose tokens are held and shuffled at a time in training.
TRAINED_BYTES = 4 << 20
#: Inner products held at a time in scoring, which fit a core's cache.
CELLS = 1 << 16
#: Tokens scored at a time.
BLOCK = 1 << 18
_END = np.uint64(0xE0D)  # hash of the token that ends every text


@dataclass
class Vocabulary:
    """Sorted word hashes with counts and units, as far as they are sent to tasks, and totals over all words.

    A unit is what has a context vector: first the endings, then the words with
    vectors of their own by falling frequency (-1 in `units`: none of its own).
    Class c < ENDINGS is an ending, every other one the units from first[c] on.
    """

    hashes: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    tokens: int
    words: int
    unit_tokens: np.ndarray
    ending_words: np.ndarray
    classes: np.ndarray
    first: np.ndarray
    sizes: np.ndarray

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not among the sent words) and unit per word."""
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        sent = self.hashes[place] == hashes
        return np.where(sent, self.counts[place], -1), np.where(sent & (self.units[place] >= 0), self.units[place], endings).astype(np.int32)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ending classes of the vocabulary, the end token last; codes of all tokens with ends; offsets."""
    tails = pc.binary_slice(words.vocabulary.cast(pa.binary()), -2).fill_null(b"").dictionary_encode()
    numbers = pd.util.hash_array(tails.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False) % np.uint64(ENDINGS) if len(tails) else np.empty(0, np.uint64)
    endings = numbers.astype(np.int64)[tails.indices.to_numpy(zero_copy_only=False)] if len(tails) else np.empty(0, np.int64)
    codes = np.insert(words.codes.astype(np.int64), words.offsets[1:], len(words.vocabulary))
    return np.append(words.hashes(), _END), np.append(endings, 0), codes, words.offsets + np.arange(len(words.offsets))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word and of the end token: word (hash), ending (class of words with that ending), n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            hashes, endings, codes, _ = _tokens(split_words(batch.column("text")))
            yield pa.RecordBatch.from_pydict({"word": hashes.view(np.int64), "ending": endings.astype(np.int32), "n": np.bincount(codes, minlength=len(hashes))})

    return docs.select("text").mapInArrow(count, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals over all words, and the frequent words themselves."""
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).toPandas()
    sent = sizes[sizes["count"].cumsum() <= SENT_WORDS]
    least = int(sent["n"].min()) if len(sent) else int(sizes["n"].max()) + 1 if len(sizes) else 1
    frequent = counts.where(F.col("n") >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    hashes, ending, n = frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["ending"].to_numpy(), frequent["n"].to_numpy()
    alone = (n >= LEAST_COUNT) | (hashes == _END)
    units = np.where(alone, ENDINGS + np.cumsum(alone) - 1, -1)
    grouped = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    tokens, words = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    tokens[grouped["ending"]], words[grouped["ending"]] = grouped["n"], grouped["words"]
    total, distinct = int(tokens.sum()), int(words.sum())
    np.subtract.at(tokens, ending[alone], n[alone])
    np.subtract.at(words, ending[alone], 1)
    # equal sums of square roots keep both the number of classes and the classes of frequent words small
    roots = np.sqrt(n[alone])
    parts = 64 + int(np.sqrt(len(roots)) / 2)
    group = np.unique(((np.cumsum(roots) - roots) / max(roots.sum(), 1) * parts).astype(np.int64), return_inverse=True)[1]
    classes = np.concatenate([np.arange(ENDINGS), ENDINGS + group]).astype(np.int32)
    sizes = np.bincount(classes)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], n[order], units[order], total, distinct, np.concatenate([tokens, n[alone]]), words, classes, np.cumsum(sizes) - sizes, sizes)


def init_model(vocabulary: Vocabulary, seed: int = 0) -> dict[str, np.ndarray]:
    """Vectors of units as context and as target, class vectors, position weights, and biases at the logarithm of the frequencies."""
    rng, units, classes = np.random.default_rng(seed), len(vocabulary.classes), len(vocabulary.sizes)
    class_tokens = np.bincount(vocabulary.classes, weights=vocabulary.unit_tokens + 1)
    return {
        "context": (0.1 * rng.standard_normal((units, SIZE))).astype(np.float32),
        "word": np.zeros((units, SIZE), np.float32),
        "word_bias": np.log((vocabulary.unit_tokens + 1) / class_tokens[vocabulary.classes]).astype(np.float32),
        "target": (0.1 * rng.standard_normal((classes, SIZE))).astype(np.float32),
        "bias": np.log(class_tokens / class_tokens.sum()).astype(np.float32),
        "position": np.repeat(np.float32(1) / np.arange(1, CONTEXT + 1, dtype=np.float32)[:, None], SIZE, axis=1),
    }


def contexts(units: np.ndarray, offsets: np.ndarray, end: int) -> np.ndarray:
    """The units before every token, nearest first; before the start of a text stands the end token."""
    starts, sizes = offsets[:-1], np.diff(offsets)
    before = np.full((CONTEXT, len(units)), end, np.int32)
    for k, row in enumerate(before, start=1):
        row[k:] = units[:-k]
        for place in range(k):
            row[starts[sizes > place] + place] = end
    return before


def _predict(model: dict[str, np.ndarray], before: np.ndarray) -> np.ndarray:
    """Sum of the context vectors, weighted by position: one row per token."""
    total = np.zeros((before.shape[1], SIZE), np.float32)
    for at, weight in zip(before, model["position"], strict=True):
        vectors = model["context"].take(at, axis=0)
        vectors *= weight
        total += vectors
        del vectors  # before the next ones are taken
    return total


def _sum_by_key(keys: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sum of the rows of each key below `count`."""
    cells = keys[:, None] * SIZE + np.arange(SIZE)
    return np.bincount(cells.ravel(), weights=rows.ravel(), minlength=count * SIZE).reshape(count, SIZE)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x = np.tanh(0.5 * x)
    x *= 0.5
    x += 0.5
    return x


def _step(model: dict[str, np.ndarray], squares: dict[str, np.ndarray], name: str, grad: np.ndarray, at: np.ndarray | slice = slice(None), rate: float = 0.1) -> None:
    """One Adagrad step for the rows `at` of a table; a word's vector has one sum of squares for all its numbers."""
    grad = grad.astype(np.float32)
    total = squares[name][at] + (np.einsum("rf,rf->r", grad, grad)[:, None] / SIZE if name in ("context", "word") else grad**2)
    squares[name][at] = total
    grad *= rate / (np.sqrt(total) + 1e-6)
    model[name][at] -= grad


def train_batch(model: dict[str, np.ndarray], squares: dict[str, np.ndarray], vocabulary: Vocabulary, before: np.ndarray, units: np.ndarray, noise_share: np.ndarray, rng: np.random.Generator) -> None:
    """One step of noise-contrastive estimation; changes model and squares.

    Drawn classes are shared by the batch. Drawn words come from the class of
    the real one, all words of a class being equally likely.
    """
    target, count = vocabulary.classes[units], len(noise_share)
    seen = [model["context"].take(at, axis=0) for at in before]
    predicted, wanted = sum(x * weight for x, weight in zip(seen, model["position"], strict=True)), model["target"].take(target, axis=0)
    noise = rng.choice(count, NOISE, p=noise_share)
    bias = model["bias"] - np.log(NOISE * noise_share).astype(np.float32)
    real = _sigmoid(np.einsum("tf,tf->t", predicted, wanted) + bias[target]) - 1
    drawn = _sigmoid(predicted @ model["target"][noise].T + bias[noise])
    to_predicted = real[:, None] * wanted + drawn @ model["target"][noise]
    grads = {
        "target": _sum_by_key(target, real[:, None] * predicted, count) + _sum_by_key(noise, drawn.T @ predicted, count),
        "bias": np.bincount(target, weights=real, minlength=count) + np.bincount(noise, weights=drawn.sum(axis=0), minlength=count),
    }

    several = np.flatnonzero(vocabulary.sizes[target] > 1)
    if len(several):
        kind, context = target[several], predicted[several]
        sizes = vocabulary.sizes[kind]
        others = vocabulary.first[kind] + (rng.random((WORD_NOISE, len(several)), np.float32) * sizes).astype(np.int64) % sizes
        words = np.concatenate([units[several][None], others])  # (real and drawn, token)
        vectors = model["word"].take(words, axis=0)
        errors = _sigmoid(np.einsum("ktf,tf->kt", vectors, context) + model["word_bias"][words] - np.log(WORD_NOISE / sizes).astype(np.float32))
        errors[0] -= 1
        to_predicted[several] += np.einsum("kt,ktf->tf", errors, vectors)
        found, place = np.unique(words.ravel(), return_inverse=True)
        _step(model, squares, "word", _sum_by_key(place, (errors[:, :, None] * context).reshape(-1, SIZE), len(found)), found)
        _step(model, squares, "word_bias", np.bincount(place, weights=errors.ravel()), found)

    grads["position"] = np.stack([np.einsum("tf,tf->f", to_predicted, x) for x in seen])
    found, place = np.unique(before.ravel(), return_inverse=True)
    _step(model, squares, "context", _sum_by_key(place, (to_predicted * model["position"][:, None]).reshape(-1, SIZE), len(found)), found)
    for name, grad in grads.items():
        _step(model, squares, name, grad / len(target))


def train_model(docs: DataFrame, vocabulary: Vocabulary, passes: int = 2) -> dict[str, np.ndarray]:
    """Train on all `docs`; after each pass the streams' models are averaged, weighted by their tokens, a word's vectors by its occurrences."""
    model, end = init_model(vocabulary), _end_unit(vocabulary)
    noise_share = np.exp(model["bias"].astype(np.float64))
    noise_share /= noise_share.sum()
    streams = docs.select("text").coalesce(max(LEAST_STREAMS, vocabulary.tokens // STREAM_TOKENS))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = sent.value
        own, rng, times = {name: x.copy() for name, x in model.items()}, np.random.default_rng(TaskContext.get().partitionId()), np.zeros(len(vocabulary.classes), np.int64)
        squares = {name: np.full_like(x, 1e-4) for name, x in model.items() if name in ("target", "bias", "position")}
        squares |= {"context": np.ones((len(times), 1), np.float32), "word": np.ones((len(times), 1), np.float32), "word_bias": np.ones(len(times), np.float32)}
        for batch in text_slices(batches, "text", TRAINED_BYTES):
            hashes, endings, codes, offsets = _tokens(split_words(batch.column("text")))
            units = vocabulary.look_up(hashes, endings)[1][codes]
            before, order = contexts(units, offsets, end), rng.permutation(len(units))
            for start in range(0, len(order), BATCH):
                some = order[start : start + BATCH]
                train_batch(own, squares, vocabulary, before[:, some], units[some], noise_share, rng)
            times += np.bincount(units, minlength=len(times))
        if times.any():
            seen = np.concatenate([times, np.full(len(own["bias"]) + CONTEXT, times.sum())])
            for start in range(0, len(seen), 64 * PART):
                stop = min(start + 64 * PART, len(seen))
                change = (_to_rows(own, start, stop) - _to_rows(model, start, stop)).astype(np.float16)
                parts = [at + np.flatnonzero(seen[at : at + PART]) for at in range(start, stop, PART)]
                parts = [at for at in parts if len(at)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([at[0] // PART for at in parts], pa.int64()),
                    "places": pa.array([at.tobytes() for at in parts], pa.binary()),
                    "times": pa.array([seen[at].tobytes() for at in parts], pa.binary()),
                    "change": pa.array([change[at - start].tobytes() for at in parts], pa.binary()),
                })

    for _ in range(passes):
        # a broadcast, since workers keep a pickled copy of large values that come with the function
        sent = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
        trained = streams.mapInArrow(train, "part long, places binary, times binary, change binary")
        means = trained.repartition("part").sortWithinPartitions("part").mapInArrow(_mean_changes, "part long, change binary")
        rows = _to_rows(model)
        for part, change in means.toLocalIterator():  # the driver holds one copy and one partition
            some = rows[part * PART : (part + 1) * PART]
            some += np.frombuffer(change, np.float32).reshape(PART, -1)[: len(some)]
        sent.unpersist()
        model = _from_rows(rows, len(vocabulary.classes))
    return model


def _mean_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean change of each part of the model over the streams, weighted by occurrences; the rows of a part follow each other."""
    current, total, weight = None, np.zeros((PART, 2 * SIZE + 1)), np.zeros((PART, 1))

    def mean() -> bytes:
        return (total / np.maximum(weight, 1)).astype(np.float32).tobytes()

    for batch in batches:
        done = []
        for part, places, times, change in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if part != current:
                if current is not None:
                    done.append((current, mean()))
                current, total[:], weight[:] = part, 0, 0
            at, times = np.frombuffer(places, np.int64) % PART, np.frombuffer(times, np.int64)[:, None]
            total[at] += times * np.frombuffer(change, np.float16).reshape(len(at), -1).astype(np.float64)
            weight[at] += times
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], names=["part", "change"])
    if current is not None:
        yield pa.RecordBatch.from_pydict({"part": [current], "change": [mean()]})


def _to_rows(model: dict[str, np.ndarray], start: int = 0, stop: int | None = None) -> np.ndarray:
    """Rows of the model as one table: units (context, target, bias), then classes (nothing, target, bias), then position weights."""
    units, classes = len(model["context"]), len(model["target"])
    stop = units + classes + CONTEXT if stop is None else stop
    others = np.zeros((classes + CONTEXT, 2 * SIZE + 1), np.float32)
    others[:classes, SIZE:] = np.column_stack([model["target"], model["bias"]])
    others[classes:, :SIZE] = model["position"]
    own = np.column_stack([model[name][start:stop] for name in ("context", "word", "word_bias")])
    return np.concatenate([own, others[max(start - units, 0) : max(stop - units, 0)]])


def _from_rows(rows: np.ndarray, units: int) -> dict[str, np.ndarray]:
    words, classes = rows[:units], rows[units:-CONTEXT]
    parts = {"context": words[:, :SIZE], "word": words[:, SIZE:-1], "word_bias": words[:, -1], "target": classes[:, SIZE:-1], "bias": classes[:, -1], "position": rows[-CONTEXT:, :SIZE]}
    return {name: x.copy() for name, x in parts.items()}


def _end_unit(vocabulary: Vocabulary) -> int:
    return int(vocabulary.look_up(np.array([_END]), np.array([0]))[1][0])


def _log_shares(vectors: np.ndarray, bias: np.ndarray, predicted: np.ndarray, chosen: np.ndarray, longest: float) -> np.ndarray:
    """Natural logarithm of the chosen row's share in the softmax over all `vectors`, per prediction of at most the length `longest`."""
    own = np.einsum("tf,tf->t", vectors.take(chosen, axis=0), predicted) + bias.take(chosen)
    top = bias.max()
    totals, weights, binary = np.empty(len(chosen), np.float64), np.exp(bias - top), vectors * np.float32(1 / np.log(2))
    # no inner product exceeds the product of the lengths; only large ones need their maximum taken off before exponentials
    small = np.sqrt(np.einsum("rf,rf->r", binary, binary).max()) * longest < 60
    width = max(1, CELLS // len(vectors))
    for start in range(0, len(chosen), width):
        scores = binary @ predicted[start : start + width].T  # (row, token)
        if small:
            totals[start : start + width] = np.log(weights @ np.exp2(scores, out=scores))
        else:
            scores += ((bias - top) / np.float32(np.log(2)))[:, None]
            most = scores.max(axis=0)
            scores -= most
            totals[start : start + width] = np.log(np.exp2(scores, out=scores).sum(axis=0)) + most * np.float32(np.log(2))
    return own - top - totals


def log_probabilities(model: dict[str, np.ndarray], vocabulary: Vocabulary, before: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Natural logarithm of each unit's normalised probability after its context."""
    out = np.empty(len(units), np.float64)
    for start in range(0, len(units), BLOCK):
        some = units[start : start + BLOCK]
        predicted, kinds = _predict(model, before[:, start : start + BLOCK]), vocabulary.classes[some]
        longest = float(np.sqrt(np.einsum("tf,tf->t", predicted, predicted).max()))
        found = _log_shares(model["target"], model["bias"], predicted, kinds, longest)
        order = np.argsort(kinds, kind="stable")
        bounds = np.searchsorted(kinds[order], np.arange(len(vocabulary.sizes) + 1))
        for kind in np.flatnonzero((np.diff(bounds) > 0) & (vocabulary.sizes > 1)):
            at, first = order[bounds[kind] : bounds[kind + 1]], vocabulary.first[kind]
            words = slice(first, first + vocabulary.sizes[kind])
            found[at] += _log_shares(model["word"][words], model["word_bias"][words], predicted.take(at, axis=0), some.take(at) - first, longest)
        out[start : start + BLOCK] = found
    return out


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Learn from the rows where `training` holds, then score all rows (doc_id, text).

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score (log10 probability under
    add-one smoothed word frequencies) and score (under the model). Null and
    empty texts consist of the end token. Every row is scored by itself, also
    if its doc_id repeats.
    """
    learned = docs.where(training).select("text")
    counts = checkpointed(count_words(learned))
    vocabulary = build_vocabulary(counts)
    model, end = train_model(learned, vocabulary) if vocabulary.tokens else init_model(vocabulary), None
    if vocabulary.tokens:
        end = _end_unit(vocabulary)
    within = np.log10(vocabulary.unit_tokens[:ENDINGS] + vocabulary.ending_words + 1)
    base = float(np.log10(vocabulary.tokens + vocabulary.words + 1))
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = sent.value
        row = TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, "text", SCORED_BYTES):
            hashes, endings, codes, offsets = _tokens(split_words(batch.column("text")))
            count, kind = vocabulary.look_up(hashes, endings) if end is not None else (np.full(len(hashes), -1), endings)
            units, starts = kind[codes], offsets[:-1]
            total = lambda values, starts=starts: np.add.reduceat(values, starts)
            own = np.log10(np.maximum(count, 0) + 1.0)[codes]
            predicted = log_probabilities(model, vocabulary, contexts(units, offsets, end or 0), units) / np.log(10)
            shared = np.flatnonzero(units < ENDINGS)
            predicted[shared] += own[shared] - within[units[shared]]
            rest = count[codes] < 0
            left = np.concatenate([[0], np.cumsum(rest)])[offsets]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(len(starts))), batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(offsets)),
                    pa.array(total((~rest).astype(np.int64))), pa.array(total(own - base)), pa.array(total(predicted)),
                    pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), pa.array(hashes[codes[rest]].view(np.int64))),
                ],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rest"],
            )
            row += len(starts)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(~training, F.lit(True)).alias("held_out"), "text")
    scored = checkpointed(rows.mapInArrow(score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rest array<long>"))
    sent.unpersist()
    rare = scored.select("row", F.explode("rest").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times")).join(counts.select("word", "n"), "word")
    more = rare.groupBy("row").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("gain"))
    known, gain = F.coalesce("known", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"),
    )
