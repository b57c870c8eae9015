"""Secrets in text: fixed patterns, and character models that tell random strings from names.

Two character Markov models are trained from labelled samples, one on random strings such as
keys and one on ordinary identifiers. A long token is reported when the first explains it much
better than the second, whatever it is called and wherever it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkpatterns.llm.samples import smallest_hashes
from sparkpatterns.sources.tables import read_table

#: Kinds of spans, in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens that the models judge: letters and digits with the signs of the common encodings.
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODE = np.full(128, len(_ALPHABET), dtype=np.int64)
_CODE[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))

#: Samples of each label that the models are trained on.
MAX_SAMPLES = 20_000
#: Ordinary in any corpus, though it may have no sample: numbers, also joined as in dates, and one
#: character repeated.
_PLAIN = [sign.join(f"{k:02}" for k in range(100)) for sign in ("", "-", "_", "/")] + [c * 40 for c in _ALPHABET]
#: Mean log-likelihood ratio per character from which a token counts as random.
RATIO = 1.0


class RandomnessModel(NamedTuple):
    """Log-likelihood ratio of each pair of neighbouring characters."""

    ratio: np.ndarray

    def score(self, token: str) -> float:
        """Mean ratio per pair: positive for random strings, negative for identifiers."""
        codes = _CODE[np.frombuffer(token.encode("ascii", "replace"), dtype=np.uint8) & 127]
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def _chain(samples: Iterable[str], uniform: float) -> np.ndarray:
    """Transition probabilities, mixed with a ``uniform`` share so that none is zero. After a
    character that no sample has, the next one follows the samples' overall frequencies."""
    n = len(_ALPHABET) + 1
    counts = np.zeros((n, n))
    for s in samples:
        codes = _CODE[np.frombuffer(s.encode("ascii", "replace"), dtype=np.uint8) & 127]
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
    rows = counts.sum(axis=1, keepdims=True)
    overall = counts.sum(axis=0) / counts.sum() if counts.any() else np.full(n, 1 / n)
    share = np.divide(counts, rows, out=np.tile(overall, (n, 1)), where=rows > 0)
    return (1 - uniform) * share + uniform / n


def train_randomness(samples: Iterable[tuple[str, bool]]) -> RandomnessModel:
    """Fit both models on (string, is it random) pairs.

    Keys come in many alphabets, so half of the random model is a uniform choice of characters;
    identifiers keep only a hundredth for pairs never seen.
    """
    samples = list(samples)
    random = _chain((s for s, label in samples if label), 0.5)
    ordinary = _chain([s for s, label in samples if not label] + _PLAIN, 0.01)
    return RandomnessModel(np.log(random) - np.log(ordinary))


def find_base(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, ordered by start, then kind. Matches of one kind
    never overlap; a value too short to be a secret still ends the search at its place."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def find_random(text: str, model: RandomnessModel, base: Sequence[tuple[int, int, str]] = ()) -> list[tuple[int, int, str]]:
    """Random tokens of 20 characters or more outside the ``base`` spans."""
    found = []
    for m in _TOKEN.finditer(text):
        if any(a < m.end() and m.start() < b for a, b, _ in base):
            continue
        if model.score(m[0]) >= RATIO:
            found.append((*m.span(), "random"))
    return found


def find_secrets(text: str, model: RandomnessModel) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """The spans of the fixed patterns, and all spans with those of the models added."""
    base = find_base(text)
    return base, sorted(base + find_random(text, model, base), key=lambda x: (x[0], KINDS.index(x[2])))


def labelled_samples(docs: DataFrame, most: int = MAX_SAMPLES) -> list[tuple[str, bool]]:
    """Training samples from ``docs`` (text): values assigned to secret names are random, long
    words, joined words and numbers are ordinary.

    At most ``most`` distinct ones of each label, those with the smallest hashes. An empty table
    gives no samples.
    """
    text = F.coalesce("text", F.lit(""))
    secret = F.regexp_extract_all(text, F.lit("(?i)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]{16,})"), F.lit(1))
    plain = F.regexp_extract_all(text, F.lit("[A-Za-z+/_=-]+|[0-9]+"), F.lit(0))
    samples = []
    for found, label in ((secret, True), (plain, False)):
        strings = docs.select(F.explode(found).alias("s")).where(F.length("s").between(8, 256))
        samples += [(r.s, label) for r in smallest_hashes(strings, most, "s", distinct=True).collect()]
    return samples


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, model: RandomnessModel, keep: Sequence[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` (text) with ``base`` and ``spans``: the spans of the fixed
    patterns and all spans, each as ``kind:start:end`` in code points, comma-joined.

    Whole texts are scanned; NULL counts as empty. Existing columns with the two names are replaced.
    """
    keep = [c for c in keep if c not in ("base", "spans")]
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(c, T.StringType()) for c in ("base", "spans")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t.as_py() or "", model) for t in batch["text"]]
            out = [pa.array([_listed(x[i]) for x in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *out], [*keep, "base", "spans"])

    return docs.drop("base", "spans").mapInArrow(scan, schema)


def redact_secrets(docs: DataFrame, model: RandomnessModel, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all other text stays as it is.

    Overlapping spans are replaced as one. ``n_chars`` follows the new text where it exists.
    """
    names = docs.columns

    def redact(text: str | None) -> str | None:
        if not text:
            return text
        out, at = [], 0
        for start, end, _ in find_secrets(text, model)[1]:
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([redact(t.as_py()) for t in batch["text"]], pa.string())
            yield pa.RecordBatch.from_arrays([text if c == "text" else batch[c] for c in names], names)

    out = docs.mapInArrow(rewrite, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else out


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document: counts by kind, a digest of the fixed patterns' spans,
    and the list of all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs, train_randomness(labelled_samples(docs)), ["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter(F.split("base", ","), lambda s: s.startswith(f"{kind}:"))).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2("base", 256).alias("base_sha256"),
        "spans",
    )
