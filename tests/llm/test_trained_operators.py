"""Held-out accuracy and odd inputs of the trained operators."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwheel.llm.language_model import SIZE, _log_shares, _predict, build_vocabulary, count_words, init_model, log_probabilities, score_texts, train_model
from cartwheel.llm.quality import fit_quality, quality_score
from cartwheel.llm.recurrent import init_network, loss_gradients
from cartwheel.llm.toxicity import fit_toxicity, toxicity_score, train_toxicity


def made_up_texts(count: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Random words; a made-up insult stands somewhere in every fifth text."""
    rng = np.random.default_rng(seed)
    labels = (np.arange(count) % 5 == 0).astype(int)
    texts = []
    for toxic in labels:
        words = [f"w{k}" for k in rng.integers(0, 300, rng.integers(5, 200))]
        if toxic:
            words.insert(int(rng.integers(0, len(words))), "grumbleface")
        texts.append(" ".join(words))
    return texts, labels


def test_toxicity_on_new_texts():
    model = train_toxicity(*made_up_texts(400, 0), steps=200)
    texts, labels = made_up_texts(200, 1)
    scores = model.score(pa.array(texts))
    assert ((scores >= 0.3) == labels).mean() > 0.95
    assert (model.score(pa.array([None, "", " "], pa.string())) < 0.3).all()


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = {name: x.astype(np.float64) for name, x in init_network(3, 2, 0).items()}
    inputs, filled, labels = rng.standard_normal((4, 3, 3)), np.array([[1, 1, 1], [1, 1, 1], [1, 1, 0], [1, 0, 0]], bool), np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        logits = loss_gradients(net, inputs, filled, labels, np.ones(3))[0]
        return float(np.mean(np.log1p(np.exp(logits)) - labels * logits))

    _, grads, _ = loss_gradients(net, inputs, filled, labels, np.ones(3))
    for name in net:
        place = tuple(0 for _ in net[name].shape)
        net[name][place] += 1e-4
        up = loss()
        net[name][place] -= 2e-4
        down = loss()
        net[name][place] += 1e-4
        assert grads[name][place] == pytest.approx((up - down) / 2e-4, abs=1e-3)


def test_classifiers_on_tables(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    toxic, good = fit_toxicity(docs, labels.where(~held_out)), fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", toxicity_score(toxic, F.col("text")).alias("t"), quality_score(good).alias("q")).join(labels, "doc_id").where(held_out).toPandas()
    assert ((scored.q >= 0.5) == scored.quality).mean() > 0.9
    assert scored.t[scored.toxic == 1].median() > scored.t[scored.toxic == 0].median()
    odd = spark.createDataFrame([(None, None, None, None), ("", "xx", "", -1)], "text string, lang string, source string, n_chars long")
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(good)).collect())


def test_language_model(spark):
    rng = np.random.default_rng(3)
    # two made-up languages that share no words
    texts = [" ".join(f"{'ab'[k % 2]}{n}" for n in rng.zipf(1.5, 80) % 50) for k in range(200)] + ["", None, "never seen"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = score_texts(docs, F.col("doc_id") % 4 != 1).collect()
    tokens = {k: [*(text or "").split(), None] for k, text in enumerate(texts)}
    counts = Counter(word for k, words in tokens.items() if k % 4 != 1 for word in words)
    total = sum(counts.values())
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(words), sum(w in counts for w in words), total, r.doc_id % 4 == 1)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), abs=1e-6)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_language_model_goes_on_from_averaged_models(spark):
    # made-up text: every word is followed by the next one of a circle
    docs = spark.createDataFrame([(" ".join(f"w{(k + n) % 20}" for n in range(200)),) for k in range(100)], "text string").repartition(4)
    vocabulary = build_vocabulary(count_words(docs))
    once, twice, usual = train_model(docs, vocabulary, passes=1), train_model(docs, vocabulary, passes=2), train_model(docs, vocabulary)
    assert np.abs(usual["target"] - twice["target"]).max() < 1e-3 < np.abs(usual["target"] - once["target"]).max()


def test_language_model_tells_words_of_one_ending_apart(spark):
    # made-up text: 600 equally frequent words with the same ending, each always followed by one of its own twenty
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(400):
        topic = rng.integers(0, 30)
        texts.append(" ".join(f"w{n}zz" for n in topic * 20 + rng.integers(0, 20, 1000)))
    rows = score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2), F.col("doc_id") % 4 != 1).where("held_out").collect()
    assert sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows) > 1


def test_language_model_probabilities_add_up_to_one(spark):
    # made-up words, from very frequent to too rare for vectors of their own
    words = [f"w{n}" for n in range(1, 200) for _ in range(2000 // n**2 + n % 15)]
    vocabulary = build_vocabulary(count_words(spark.createDataFrame([(" ".join(words),)], "text string")))
    model, rng = init_model(vocabulary), np.random.default_rng(1)
    model["word"] = rng.standard_normal(model["word"].shape).astype(np.float32)
    units = np.arange(len(vocabulary.classes), dtype=np.int32)
    before = np.repeat(rng.integers(0, len(units), (4, 1)), len(units), axis=1)
    assert np.exp(log_probabilities(model, vocabulary, before, units)).sum() == pytest.approx(1, abs=1e-4)


def test_language_model_predictions_need_little_memory():
    rng, tokens = np.random.default_rng(2), 200_000
    model = {"context": rng.standard_normal((50, SIZE)).astype(np.float32), "position": rng.standard_normal((4, SIZE)).astype(np.float32)}
    before = rng.integers(0, 50, (4, tokens), np.int32)
    tracemalloc.start()
    try:
        predicted = _predict(model, before)
        assert tracemalloc.get_traced_memory()[1] < 2.5 * predicted.nbytes
    finally:
        tracemalloc.stop()
    assert predicted[7] == pytest.approx((model["context"][before[:, 7]] * model["position"]).sum(axis=0), abs=1e-5)


def test_language_model_compares_few_tokens_at_once(spark):
    # made-up words, each frequent enough for a vector of its own
    vocabulary = build_vocabulary(count_words(spark.createDataFrame([(" ".join(f"w{n % 200}" for n in range(4000)),)], "text string")))
    model, units = init_model(vocabulary), np.random.default_rng(1).integers(0, len(vocabulary.classes), 4000).astype(np.int32)
    tracemalloc.start()
    try:
        log_probabilities(model, vocabulary, np.repeat(units[None], 4, axis=0), units)
        assert tracemalloc.get_traced_memory()[1] < 1.5e6
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("scale", [1, 30])
def test_shares_of_small_and_large_inner_products(scale):
    rng = np.random.default_rng(4)
    vectors, predicted = (scale * rng.standard_normal((n, SIZE)).astype(np.float32) for n in (40, 300))
    bias, chosen = rng.standard_normal(40).astype(np.float32), rng.integers(0, 40, 300)
    scores = predicted.astype(np.float64) @ vectors.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    shares = scores[np.arange(300), chosen] - np.log(np.exp(scores).sum(axis=1))
    assert _log_shares(vectors, bias, predicted, chosen, float(np.linalg.norm(predicted, axis=1).max())) == pytest.approx(shares, rel=1e-4, abs=1e-2)


def test_language_model_without_training_texts(spark):
    rows = score_texts(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), F.lit(False)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [(1, 3, 0, 0), (2, 1, 0, 0)]
    assert all(np.isfinite(r.score) for r in rows)


def test_classifiers_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "web", 3), (2, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        toxic, good = fit_toxicity(docs, some), fit_quality(docs, some)
        assert docs.select(toxicity_score(toxic, F.col("text")).alias("t"), quality_score(good).alias("q")).collect() == [(0.0, 0.5)] * 2
    assert fit_toxicity(docs.limit(0), labels) is None and docs.limit(0).select(quality_score(None)).count() == 0
