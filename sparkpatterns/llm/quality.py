"""Document quality by ordinal regression on graded ratings.

A cumulative-link model: one weight vector over hashed text features gives each document a
score, and ordered thresholds cut the score into grades, P(grade >= k) = sigmoid(score - cut_k).
All grades share the weights, so sparse ratings of one grade also teach the others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkpatterns.llm.samples import smallest_hashes
from sparkpatterns.llm.words import split_words, text_slices
from sparkpatterns.sources.tables import read_table

#: Hashed word features; the dense features (byte shares and repeated words) follow them.
WORD_FEATURES = 1 << 18
DENSE = 257
#: Words enter the model when their documents' mean grade is this many standard errors off.
SIGNIFICANCE = 4.0
#: Most rated documents that the model is fitted on.
MAX_RATED = 12_000
#: A document stays when it reaches the best grade with at least this probability.
KEEP_PROBABILITY = 0.5

_NOT_LETTER = np.ones(256, dtype=bool)
_NOT_LETTER[65:91] = _NOT_LETTER[97:123] = _NOT_LETTER[128:] = False


class GradeModel(NamedTuple):
    """Weights over the features and one threshold for each grade above the lowest."""

    weights: np.ndarray
    cuts: np.ndarray


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word features, their bounds per text, dense features per text) for slices of whole texts.

    Word features are the distinct hashed words of a text, lower-cased and cut at anything but
    letters. The dense ones are the square roots of each byte value's share of the text, which
    show shouting, symbols and tables, and of the share of words that repeat the one before.
    """
    for _, data, offsets in text_slices(texts):
        words = split_words(data, offsets, lower=True, breaks=_NOT_LETTER)
        n = len(offsets) - 1
        of = np.repeat(np.arange(n), np.diff(words.first))
        found = np.unique((of.astype(np.uint64) << np.uint64(32)) | (words.hashes % np.uint64(WORD_FEATURES)))
        bounds = np.searchsorted(found, np.arange(n + 1, dtype=np.uint64) << np.uint64(32))
        dense = np.zeros((n, DENSE), dtype=np.float32)
        for k in range(n):
            size = offsets[k + 1] - offsets[k]
            if size:
                dense[k, :256] = np.bincount(data[offsets[k] : offsets[k + 1]], minlength=256) / size
        again = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
        dense[:, 256] = np.bincount(of[1:][again], minlength=n) / np.maximum(np.diff(words.first), 1)
        yield (found & np.uint64(0xFFFFFFFF)).astype(np.int64), bounds, np.sqrt(dense)


def scores(words: np.ndarray, bounds: np.ndarray, dense: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted feature sums, one per text."""
    total = np.concatenate([[0.0], np.cumsum(weights[words])])
    return total[bounds[1:]] - total[bounds[:-1]] + dense @ weights[WORD_FEATURES:]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def telling_words(words: np.ndarray, bounds: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Flags the word features whose documents' grades differ significantly from the average, so
    that the many rare words of a corpus add no noise to long documents."""
    off = np.repeat(grades - grades.mean(), np.diff(bounds))
    seen = np.bincount(words, minlength=WORD_FEATURES)
    error = grades.std() * np.sqrt(np.maximum(seen, 1))
    return np.abs(np.bincount(words, off, minlength=WORD_FEATURES)) > SIGNIFICANCE * error


def fit_grades(
    words: np.ndarray,
    bounds: np.ndarray,
    dense: np.ndarray,
    grades: np.ndarray,
    steps: int = 250,
    rate: float = 0.1,
    decay: float = 1e-5,
) -> GradeModel:
    """Maximum-likelihood weights and thresholds by full-batch Adam, with a small ridge penalty.

    ``grades`` are 0, 1, .., K; each threshold is the previous one plus a positive gap.
    """
    telling = telling_words(words, bounds, grades)[words]
    bounds = np.concatenate([[0], np.cumsum(telling)])[bounds]
    words, dense = words[telling], dense.astype(np.float64)
    top = max(int(grades.max(initial=0)), 1)
    size = WORD_FEATURES + DENSE
    x = np.zeros(size + top)  # weights, first threshold, logarithms of the gaps
    first, second = np.zeros_like(x), np.zeros_like(x)
    lengths, rows = np.diff(bounds), np.arange(len(grades))
    for step in range(1, steps + 1):
        cuts = np.cumsum(np.concatenate([x[size : size + 1], np.exp(x[size + 1 :])]))
        s = scores(words, bounds, dense, x[:size])
        # P(grade >= k) for k = 0 .. top + 1; the likelihood of a grade is a difference of two
        tail = np.column_stack([np.ones(len(s)), _sigmoid(s[:, None] - cuts), np.zeros(len(s))])
        slope = tail * (1 - tail)
        p = np.maximum(tail[rows, grades] - tail[rows, grades + 1], 1e-9)
        low, high = slope[rows, grades] / p, slope[rows, grades + 1] / p
        g = -(low - high) / len(s)
        grad = np.empty_like(x)
        grad[:WORD_FEATURES] = np.bincount(words, np.repeat(g, lengths), minlength=WORD_FEATURES)
        grad[WORD_FEATURES:size] = g @ dense
        by_cut = np.array([(low[grades == k].sum() - high[grades == k - 1].sum()) / len(s) for k in range(1, top + 1)])
        later = np.cumsum(by_cut[::-1])[::-1]
        grad[size] = later[0]
        grad[size + 1 :] = later[1:] * np.exp(x[size + 1 :])
        grad[:size] += decay * x[:size]
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad**2
        x -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return GradeModel(x[:size].astype(np.float32), np.cumsum(np.concatenate([x[size : size + 1], np.exp(x[size + 1 :])])))


def fit_quality(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED) -> GradeModel:
    """Fit on rated documents: ``docs`` (doc_id, text) and ``ratings`` (doc_id, grade 0, 1, ..).

    At most ``max_rated`` ratings are used, those with the smallest hashes of their id, and as many
    documents; the driver receives only their features. Ratings without a grade, an id or a document are
    ignored, and repeated ratings of a document count once each. Without any usable rating
    every text gets the same score and counts as good.
    """
    usable = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).where("doc_id is not null and grade >= 0")
    chosen = smallest_hashes(usable, max_rated, "doc_id", "grade")
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for words, bounds, dense in features(batch["text"]):
                own = [words[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch["grade"][at : at + len(own)], pa.array(own, pa.binary()), pa.array([d.tobytes() for d in dense], pa.binary())],
                    ["grade", "words", "dense"],
                )
                at += len(own)

    encoded = rated.mapInArrow(encode, "grade int, words binary, dense binary")
    # an id that many documents share brings them all
    encoded = encoded.orderBy(F.xxhash64("words", "dense", "grade"), "grade").limit(max_rated)
    rows = sorted(map(tuple, encoded.collect()))
    if not rows:
        return GradeModel(np.zeros(WORD_FEATURES + DENSE, dtype=np.float32), np.array([-1.0]))
    words = [np.frombuffer(r[1], dtype="<u4").astype(np.int64) for r in rows]
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    dense = np.stack([np.frombuffer(r[2], dtype=np.float32) for r in rows])
    return fit_grades(np.concatenate(words), bounds, dense, np.array([r[0] for r in rows]))


def score_quality(docs: DataFrame, model: GradeModel, keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (default: all) with ``expected_grade`` and
    ``top_probability``, the probability of the best grade.

    Rows pass through one by one without a shuffle. NULL and empty texts have no features and
    score by the thresholds alone. Existing columns with the two names are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("expected_grade", "top_probability")]
    schema = T.StructType(
        [docs.schema[c] for c in keep]
        + [T.StructField("expected_grade", T.DoubleType()), T.StructField("top_probability", T.DoubleType())]
    )
    docs = docs.drop("expected_grade", "top_probability")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for parts in features(batch["text"]):
                s = scores(*parts, model.weights)
                tail = _sigmoid(s[:, None] - model.cuts)
                rows = batch.slice(at, len(s))
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in keep), pa.array(tail.sum(axis=1)), pa.array(tail[:, -1].astype(np.float64))],
                    [*keep, "expected_grade", "top_probability"],
                )
                at += len(s)

    return docs.mapInArrow(score, schema)


def corpus_ratings(labels: DataFrame) -> DataFrame:
    """Grades from two yes-or-no ratings: one point for good writing, one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, corpus_ratings(read_table(spark, data_dir, "labels")))
    return score_quality(docs, model, ["doc_id"]).withColumn("kept", F.col("top_probability") >= KEEP_PROBABILITY)
