"""Quality of documents by logistic regression over hashed word n-grams.

Words and runs of signs are hashed, singly and with the one before, into a fixed number of buckets.
The weights are trained by follow-the-regularised-leader steps, which keep most of them zero, and a
text's score is the sparse dot product of its shares of n-grams with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import whole_text
from daybook.sources.tables import read_table

THRESHOLD = 0.3
# Bound of the training sample: labelled documents, each read whole.
SAMPLE_DOCUMENTS = 12_000
BUCKET_BITS = 18
# Long texts are hashed in pieces of so many bytes, which bounds the memory for their positions.
PIECE_BYTES = 1 << 18

_CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint64) + 32 * _CAPITAL.astype(np.uint64) + np.uint64(1)
# 0: white space, 1: part of a word, 2: sign. Bytes of letters beyond ASCII are parts of words.
_KIND = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).isalnum() else 2 for b in range(256)], np.int8)
_POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))
_MIX = np.uint64(0xD6E8FEB86659FD93)
# Hashes of a word in capitals and of a repeated word, whichever these are, and of a text's edge.
_SHOUTED, _REPEATED, _EDGE = np.uint64(11), np.uint64(13), np.uint64(7)


def _piece_hashes(piece: bytes) -> np.ndarray:
    """A hash per word or run of signs, regardless of case; words in capitals share one."""
    data = np.frombuffer(piece, np.uint8)
    kind = _KIND[data]
    starts = np.flatnonzero(np.diff(kind, prepend=np.int8(-1)))
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    hashes = np.add.reduceat(_LOWER[data] * _POWERS[place & 255], starts)
    shouted = (np.add.reduceat(_CAPITAL[data], starts, dtype=np.int64) == lengths) & (lengths > 1)
    return np.where(shouted, _SHOUTED, hashes)[kind[starts] > 0]


def word_hashes(text: str) -> np.ndarray:
    """Hashes of the whole text's words and signs in order, between two edges."""
    data, at, parts = text.encode(), 0, [[_EDGE]]
    while at < len(data):
        end = at + PIECE_BYTES
        while end < len(data) and data[end] > 32:  # only between words
            end += 1
        parts.append(_piece_hashes(data[at:end]))
        at = end
    return np.concatenate([*parts, [_EDGE]]).astype(np.uint64)


def gram_buckets(text: str) -> np.ndarray:
    """The bucket of every word and of every pair of neighbouring words.

    A word that stands up to two places after itself makes the same pair, whichever word it is.
    """
    words = word_hashes(text)
    pairs = words[:-1] * _MIX + words[1:]
    pairs[words[1:] == words[:-1]] = _REPEATED
    pairs[1:][words[2:] == words[:-2]] = _REPEATED
    grams = np.concatenate([words, pairs]) * _MIX
    grams ^= grams >> np.uint64(32)
    return ((grams * _MIX) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass
class QualityModel:
    """The log-odds of good quality: a base and a weight per bucket, times the n-gram's share."""

    base: float
    weights: np.ndarray

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self.base - self.weights[gram_buckets(text)].mean())))


def fit(
    grams: list[np.ndarray], good: list[int], rounds: int = 4, rate: float = 50.0, lasso: float = 1e-3, ridge: float = 1e-3
) -> QualityModel:
    """Train on texts, given as buckets of n-grams, one text a step.

    Follow-the-regularised-leader: each weight minimises the sum of all past gradients plus
    penalties, so it stays exactly zero until its gradients outweigh ``lasso``. Without texts of
    both labels all scores are the labels' mean.
    """
    y = np.array(good, float)
    size = 1 << BUCKET_BITS
    if not 0 < y.sum() < len(y):
        return QualityModel(20.0 if y.sum() else -20.0, np.zeros(size, np.float32))
    found = [np.unique(g, return_counts=True) for g in grams]
    # The last place is the base, which every text holds.
    places = [np.append(bucket, size) for bucket, _ in found]
    shares = [np.append(count / count.sum(), 0.1) for _, count in found]
    lean, square = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(lean[at]) * lasso - lean[at]
        return np.where(np.abs(lean[at]) > lasso, pull / (ridge + np.sqrt(square[at]) / rate), 0.0)

    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(y)):
            at, share = places[i], shares[i]
            now = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(now @ share, -30, 30))) - y[i]) * share
            grown = square[at] + slope**2
            lean[at] += slope - (np.sqrt(grown) - np.sqrt(square[at])) / rate * now
            square[at] = grown
    final = weights(slice(None))
    return QualityModel(float(final[-1] * 0.1), final[:-1].astype(np.float32))


def held_out() -> Column:
    """Whether a document is kept from training, by a fifth of the ids' checksums."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from the labelled documents outside the held-out fifth.

    Learns from a sample of at most ``SAMPLE_DOCUMENTS``, drawn by a hash of the id. Executors hash
    the texts; only buckets reach the driver.
    """

    @F.pandas_udf("binary")
    def buckets(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: gram_buckets(text).tobytes())

    learning = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("good"))
    chosen = learning.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    texts = documents.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = texts.select("doc_id", "good", buckets("text").alias("grams")).toPandas().sort_values("doc_id", kind="stable")
    return fit([np.frombuffer(g, np.int32) for g in sample["grams"]], sample["good"].tolist())


def score_column(model: QualityModel) -> Column:
    """How likely the row's ``text`` is good, from 0 to 1."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(text) for text in texts], dtype="float64")

    return F.pandas_udf(score, "double")(whole_text())


def classify_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, held_out, score and predicted.

    Null texts count as empty, and empty texts have a score like any other: their only n-grams are
    the edges. An empty table gives no rows; without labels of both kinds all scores are alike.
    """
    scored = documents.select("doc_id", held_out().alias("held_out"), score_column(train(documents, labels)).alias("score"))
    return scored.select("*", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each stored document is of good quality."""
    return classify_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
