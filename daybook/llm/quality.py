"""Quality rules: counts of whole texts, and a line labeller that tells content from boilerplate.

The lines of a text are labelled together by a linear-chain conditional random field: each line's
features speak for content or boilerplate, and each label for the next. The best sequence of labels
(Viterbi) gives the share of words in content lines, which decides whether a document is kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import WHITE_SPACE, whole_text
from daybook.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
WINDOW = 3
# Share of a text's words that must stand in content lines.
CONTENT_SHARE = 0.5
# Bound of the training sample: labelled documents, each read whole.
SAMPLE_DOCUMENTS = 2_000
# Training takes long texts as stretches of so many lines, which all carry the text's label.
STRETCH_LINES = 30

# What notices and footers say, in lower case.
NOTICES = ("cookie", "copyright", "©", "all rights reserved", "licensed ", "licenced ", "license", "terms of", "privacy", "subscribe")
NOTICES += ("http://", "https://", "www.")
REPORT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double"


def repeated_words(words: list) -> int:
    """Words that stand in a window of three words found at least twice."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts, last, covered = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + WINDOW - max(start, last)
            last = start + WINDOW
    return covered


def line_features(line: str, words: list[str], repeated: bool) -> tuple[bool, ...]:
    """What speaks for or against a line being content; the first holds always."""
    n, size = len(words), len(line)
    letters = max(1, sum(map(line.count, "aeiouAEIOU")))
    shouted = sum(map(line.count, "AEIOU")) / letters
    symbols = sum(map(line.count, SYMBOLS)) / n
    fresh = len(set(words)) / n
    return (
        True,
        n < 4,
        n < 10,
        n >= 30,
        shouted > 0.5 and n > 2,
        symbols > 0.1,
        symbols > 0.5,
        line.count("!") > 0.3 * n and n > 2,
        fresh < 0.4,
        fresh < 0.7,
        repeated,
        line.rstrip().endswith(tuple(".!?:\"'»”")),
        size > 12 * n,
        sum(map(line.count, "0123456789")) > 0.2 * size,
        any(map(line.lower().__contains__, NOTICES)),
    )


@dataclass
class LineModel:
    """``weights`` of the features for content over boilerplate; ``steps`` from label to label."""

    weights: np.ndarray
    steps: np.ndarray

    def content_lines(self, scores: list[float]) -> list[bool]:
        """The best labels of a text's lines, whose features weigh ``scores`` for content."""
        (stay0, to1), (to0, stay1) = self.steps.tolist()
        if not scores:
            return []
        boilerplate, content, back = 0.0, scores[0], []
        for score in scores[1:]:
            from_content = content + to0 > boilerplate + stay0, content + stay1 >= boilerplate + to1
            boilerplate, content = (
                max(content + to0, boilerplate + stay0),
                max(content + stay1, boilerplate + to1) + score,
            )
            back.append(from_content)
        labels = [content >= boilerplate]
        for from_content in reversed(back):
            labels.append(from_content[labels[-1]])
        return labels[::-1]


def fit(texts: list[np.ndarray], content: list[int], rounds: int = 150, rate: float = 0.1, shrink: float = 1e-3) -> LineModel:
    """Train on texts, given as line features, whose lines all carry the text's label.

    Gradient steps on the sequences' log-likelihood, with expected counts by forward-backward.
    Without texts of both labels every line is content.
    """
    y = np.array(content, int)
    width = len(line_features("a", ["a"], False))
    if not 0 < y.sum() < len(y):
        return LineModel(np.eye(1, width)[0], np.zeros((2, 2)))
    lengths = np.array([len(t) for t in texts])
    lines = lengths.max()
    features = np.zeros((len(texts), lines, width))
    for i, text in enumerate(texts):
        features[i, : len(text)] = text
    here = np.arange(lines) < lengths[:, None]
    parameters = np.zeros(width + 4)
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for round_ in range(1, rounds + 1):
        steps = parameters[width:].reshape(2, 2)
        score = np.stack([np.zeros(here.shape), features @ parameters[:width]], -1)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, lines):
            ahead[:, t] = score[:, t] + np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1])
        for t in range(lines - 2, -1, -1):
            after = score[:, t + 1] + behind[:, t + 1]
            onward = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
            behind[:, t] = np.where(here[:, t + 1, None], onward, 0.0)
        total = np.logaddexp(*np.moveaxis(ahead[:, 0] + behind[:, 0], -1, 0))[:, None]
        expected = np.where(here, np.exp(ahead[..., 1] + behind[..., 1] - total), 0.0)
        slope = np.einsum("il,ilf->f", np.where(here, y[:, None], 0.0) - expected, features)
        pairs = ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[..., None, None]
        paired = np.where(here[:, 1:, None, None], np.exp(np.minimum(pairs, 0.0)), 0.0).sum(axis=(0, 1))
        seen = np.diag(np.bincount(y, lengths - 1, 2))
        gradient = np.r_[slope, (seen - paired).ravel()] / len(y) - shrink * parameters
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters = parameters + rate * (mean / (1 - 0.9**round_)) / (np.sqrt(square / (1 - 0.99**round_)) + 1e-8)
    return LineModel(parameters[:width], parameters[width:].reshape(2, 2))


def described_lines(text: str) -> tuple[list[tuple[bool, ...]], list[int], int]:
    """Features and word counts of the lines that have words, and how many repeat an earlier one."""
    seen, features, sizes, repeats = set(), [], [], 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            words = line.split() or [line]  # other blanks, such as a no-break space, make a word here
            repeats += line in seen
            features.append(line_features(line, words, line in seen))
            sizes.append(len(words))
            seen.add(line)
    return features, sizes, repeats


def stretches(text: str) -> list[np.ndarray]:
    """The features of all lines that have words, in stretches for training."""
    lines = described_lines(text)[0]
    return [np.array(lines[at : at + STRETCH_LINES], float) for at in range(0, len(lines), STRETCH_LINES)]


def train(documents: DataFrame, labels: DataFrame) -> LineModel:
    """A line model from the quality labels of a sample of documents, drawn by a hash of the id."""
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toPandas()
    found = [(part, q) for t, q in zip(sample["text"], sample["quality"], strict=True) if t for part in stretches(t)]
    return fit([part for part, _ in found], [q for _, q in found])


def report_column(model: LineModel) -> Column:
    """A struct of a text's counts and the share of its words in content lines."""
    names = [part.split()[0] for part in REPORT.split(", ")]

    def describe(text: str) -> tuple:
        words = text.encode().split()
        features, sizes, repeats = described_lines(text)
        share = 0.0
        if features:
            kept = model.content_lines((np.array(features, float) @ model.weights).tolist())
            share = sum(size for size, content in zip(sizes, kept, strict=True) if content) / sum(sizes)
        chars = len(text) - sum(map(text.count, WHITE_SPACE))
        return len(words), chars, sum(map(text.count, SYMBOLS)), repeats, repeated_words(words), share

    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([describe(text) for text in texts], columns=names)

    return F.pandas_udf(report, REPORT)(whole_text())


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, the counts, base_failed, content_share and kept.

    Null and empty texts have no words, fail the base rules and aren't kept. An empty table gives
    no rows.
    """
    judged = documents.select("doc_id", report_column(train(documents, labels)).alias("report")).select("doc_id", "report.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return judged.select("*", failed.alias("base_failed"), (~failed & (F.col("content_share") >= CONTENT_SHARE)).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts of each stored document, and whether it is kept."""
    return judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
