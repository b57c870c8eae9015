"""The language model against sums over all walks, counted words and held-out texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sparkpatterns.llm import language_model
from sparkpatterns.llm.language_model import STATES, StateModel, language_scores, log_likelihoods


def random_model(seed: int, symbols: int) -> StateModel:
    pick = np.random.default_rng(seed)
    first, later, moves, emits = pick.random(STATES), pick.random(STATES), pick.random((STATES, STATES)) ** 3, pick.random((symbols, STATES)) ** 4
    return StateModel(first / first.sum(), later / later.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def test_likelihoods_are_sums_over_all_walks():
    model = random_model(1, 6)
    texts = [[0], [3, 0], [1, 2, 5, 0], [4, 4, 1, 0]]
    data = np.array(sum(texts, []), dtype=np.uint16)
    got = log_likelihoods(model, data, np.cumsum([0, *map(len, texts)]))
    for text, found in zip(texts, got):
        total = 0.0
        for walk in itertools.product(range(STATES), repeat=len(text)):
            p = model.first[walk[0]] * model.emits[text[0], walk[0]]
            for a, b, symbol in zip(walk, walk[1:], text[1:]):
                p *= model.moves[a, b] * model.emits[symbol, b]
            total += p
        assert math.isclose(found, math.log10(total), rel_tol=1e-9)


def test_long_texts_equal_the_recursion_token_by_token():
    model, pick = random_model(2, 50), np.random.default_rng(3)
    sizes = [1, 255, 256, 257, 5000, 3, 512, 1000]
    data = pick.integers(0, 50, sum(sizes)).astype(np.uint16)
    bounds = np.cumsum([0, *sizes])
    for k, found in enumerate(log_likelihoods(model, data, bounds)):
        state, total = model.first, 0.0
        for t, symbol in enumerate(data[bounds[k] : bounds[k + 1]]):
            state = (state @ model.moves if t else state) * model.emits[symbol]
            total += math.log10(state.sum())
            state = state / state.sum()
        assert math.isclose(found, total, rel_tol=1e-9)


def corpus() -> list[tuple]:
    """Two made-up languages whose sentences never mix, with a long tail of rare words."""
    pick = random.Random(5)
    tongues = [[f"{a}{b}{c}" for a in first for b in "aeiou" for c in last] for first, last in (("kptm", "nsr"), ("bdgz", "lvx"))]
    rows = []
    for k in range(400):
        words = tongues[k % 2]
        text = [words[int(len(words) * pick.random() ** 2)] if pick.random() < 0.9 else f"{pick.choice(words)}{pick.randrange(300)}" for _ in range(pick.randrange(1, 120))]
        rows.append((k, " ".join(text), "x"))
    return rows + [(900, None, "x"), (901, "", "x"), (902, " \t ", None), (903, "Never SEEN\x0bbefore", "x"), (904, "pan " * 30_000, "x"), (7, rows[7][1], "x")]


def test_scores_of_a_small_corpus(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SENT_SHARE", 2.0**-10)  # leaves rare words to the join
    rows = corpus()
    held = [i % 7 == 2 or i == 903 for i, *_ in rows]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    got = {r.doc_id: r for r in language_scores(frame, (F.col("doc_id") % 7 == 2) | (F.col("doc_id") == 903)).collect()}

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]

    counts = Counter(t for (_, text, _), out in zip(rows, held) if not out for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    for (i, text, _), out in zip(rows, held):
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in own)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out, len(own), sum(t in counts for t in own), n)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isfinite(r.score)
    # the states tell the two languages apart, so unseen texts become likelier than by counts alone
    unseen = [r for r in got.values() if r.held_out and r.n_tokens > 20]
    assert len(unseen) > 40 and all(r.score > r.base_score + 0.1 * r.n_tokens for r in unseen)


def test_every_round_of_training_makes_the_corpus_likelier(spark):
    frame = spark.createDataFrame(corpus(), "doc_id long, text string, score string")
    vocab = language_model.vocabulary(language_model.word_counts(frame))
    encoded = language_model.encoded_texts(frame, vocab).cache()
    model, history = language_model.train_states(encoded, vocab, rounds=5)
    assert all(b > a - 1e-4 for a, b in zip(history, history[1:])) and history[-1] > history[0]
    assert np.allclose(model.emits.sum(axis=0), 1, atol=1e-4) and np.allclose(model.moves.sum(axis=1), 1, atol=1e-4)


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in language_scores(frame, F.lit(True)).collect()}
    assert got[1].base_score == 0 and got[1].train_tokens == 0 and got[1].n_known == 0 and got[2].n_tokens == 1
    assert language_scores(frame.limit(0), F.lit(None).cast("boolean")).count() == 0
