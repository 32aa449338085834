"""Toxicity of documents by multiple-instance learning.

Only whole documents are labelled. A document is toxic if any of its sentences is, so sentence
scores are combined by noisy-or and trained through it from the documents' labels. The sentence
scores then tell where the offence is. Sentences without any telling word don't count, so a text
isn't toxic for its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import whole_text
from daybook.sources.tables import read_table

THRESHOLD = 0.7
# Bound of the training sample: labelled documents, each read whole.
SAMPLE_DOCUMENTS = 12_000
# Words share features by these prefix lengths, so inflected forms are known by their stem.
PREFIXES = (3, 4, 5, 6, 7, 8)
WORDS_HELD = 500_000

_SENTENCE = re.compile(r"[^.!?\n]+")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")
SCORED = "score double, offending array<struct<start:int,length:int,score:double>>"


def word_features(word: str) -> list[str]:
    """The word without punctuation at its edges, and its prefixes."""
    core = _EDGES.sub("", word).lower()
    return [f"={core}", *(core[:n] for n in PREFIXES if len(core) > n)] if core else []


@dataclass
class SentenceModel:
    """Log-odds that a sentence is toxic: a base and the weights of its words' features."""

    base: float
    weights: dict[str, float]


class _WordWeights(dict):
    """Weight of every word seen, filled in as words turn up."""

    def __init__(self, model: SentenceModel) -> None:
        super().__init__()
        self._weights = model.weights

    def __missing__(self, word: str) -> float:
        if len(self) > WORDS_HELD:
            self.clear()
        weight = self[word] = sum(self._weights.get(f, 0.0) for f in word_features(word))
        return weight


def fit(texts: list[str], toxic: list[int], steps: int = 250, rate: float = 0.1, shrink: float = 1e-3) -> SentenceModel:
    """Train sentence scores from the labels of whole texts by gradient steps on the noisy-or.

    Features no more frequent in toxic texts than chance explains keep the weight zero. Sentences
    without any other feature explain no toxic text; those of clean texts hold the base down.
    """
    y = np.array(toxic, float)
    if not 0 < y.sum() < len(y):
        return SentenceModel(-20.0 if not y.sum() else 0.0, {})
    features = lru_cache(50_000)(word_features)

    def of_text(text: str) -> set[str]:
        return {f for part in _SENTENCE.findall(text) for word in part.split() for f in features(word)}

    hits = Counter(f for text, label in zip(texts, toxic, strict=True) if label for f in of_text(text))
    hits = {f: n for f, n in hits.items() if n > 2}  # fewer never exceed chance; most features go here
    counts = Counter(f for text in texts for f in of_text(text) & hits.keys())
    share = y.mean()

    def by_chance(n: int) -> float:
        return n * share + 2 + 3 * math.sqrt(n * share * (1 - share))

    index = {f: i for i, f in enumerate(f for f, n in hits.items() if n > by_chance(counts[f]))}
    feature, sentence, document, plain = [], [], [], np.zeros(len(y))
    for d, text in enumerate(texts):
        for match in _SENTENCE.finditer(text):
            if own := [index[f] for word in match[0].split() for f in features(word) if f in index]:
                feature += own
                sentence += [len(document)] * len(own)
                document.append(d)
            else:
                plain[d] += not toxic[d]
    feature, sentence, document = (np.array(x, np.int64) for x in (feature, sentence, document))
    parameters = np.r_[np.zeros(len(index)), -6.0]
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, base = parameters[:-1], parameters[-1]
        logit = base + np.bincount(sentence, weights[feature], len(document))
        p, p0 = 1 / (1 + np.exp(-logit)), 1 / (1 + np.exp(-base))
        clean = np.bincount(document, np.logaddexp(0, logit), len(y))  # -log P(clean)
        pull = np.where(y == 1, 1 / np.maximum(np.expm1(np.minimum(clean, 500)), 1e-9), -1.0)  # by noisy-or
        slope = pull[document] * p
        gradient = np.r_[np.bincount(feature, slope[sentence], len(index)), slope.sum() + (pull * plain).sum() * p0]
        gradient = gradient / len(y) - shrink * np.r_[weights, 0.0] / math.sqrt(len(y))
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters = parameters + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SentenceModel(float(parameters[-1]), {f: float(parameters[i]) for f, i in index.items() if abs(parameters[i]) > 1e-3})


def score_column(model: SentenceModel) -> Column:
    """A struct of the text's ``score`` and its ``offending`` sentences with place and score."""
    base = model.base

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weight = _WordWeights(model)
        for texts in batches:
            scores, offending = [], []
            for text in texts:
                clean, found = 0.0, []
                for match in _SENTENCE.finditer(text):
                    evidence = sum(map(weight.__getitem__, match[0].split()))
                    if evidence == 0.0:
                        continue
                    logit = base + evidence
                    clean += logit + math.log1p(math.exp(-logit)) if logit > 0 else math.log1p(math.exp(logit))
                    if logit > 0:
                        found.append({"start": match.start(), "length": len(match[0]), "score": 1 / (1 + math.exp(-logit))})
                scores.append(-math.expm1(-clean))
                offending.append(found)
            yield pd.DataFrame({"score": scores, "offending": offending})

    return F.pandas_udf(score, SCORED)(whole_text())


def train(documents: DataFrame, labels: DataFrame) -> SentenceModel:
    """A model from the labelled documents outside the held-out third.

    Learns from a sample of at most ``SAMPLE_DOCUMENTS``, drawn by a hash of the id. Without labels
    of both kinds all scores are 0.
    """
    learning = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = documents.where(F.col("text").isNotNull()).select("doc_id", "text")
    chosen = learning.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    sample = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()
    return fit(sample["text"].tolist(), sample["toxic"].tolist())


def held_out() -> Column:
    """Whether a document is kept from training, by a third of the ids' checksums."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, held_out, score, predicted and the offending sentences.

    Null and empty texts have no sentence and score 0. An empty table gives no rows.
    """
    scored = documents.select("doc_id", held_out().alias("held_out"), score_column(train(documents, labels)).alias("found"))
    predicted = (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", "held_out", "found.score", predicted, "found.offending")


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that score below the threshold, with all their columns."""
    score = score_column(train(documents, labels))["score"]
    return documents.select(F.struct("*").alias("row"), score.alias("score")).where(F.col("score") < THRESHOLD).select("row.*")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each stored document is toxic, and in which sentences."""
    return score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
