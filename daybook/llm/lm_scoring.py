"""Scoring texts with a language model, next to a base score from word counts.

Counts of words, subwords and symbol pairs cover all training documents. The few words that make up
most of a corpus go to every task; the others are joined by a shuffle. The model mixes two
probabilities of each word: that of its subwords by causal self-attention, and its frequency in texts
of the kind seen so far. Attention starts from a few places all over the corpus and then learns from
every place, by tasks of equal size whose weights are averaged. Each text is scored once: how much the
two probabilities of its words differ is stored, so that their weight can be chosen afterwards.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.attention_model import END, NOTHING, STRIDE, SYMBOLS, AttentionModel, SymbolTable, counted_pairs, windows
from daybook.llm.common import checkpointed, whole_text
from daybook.llm.word_groups import WordGroups
from daybook.llm.word_ids import WordIds
from daybook.session import run_dir
from daybook.sources.tables import read_table

# Words at least this frequent, so as many at most, are looked up in memory.
FREQUENT_SHARE = 1 / 500_000
# Passages from which the kinds of text are first told apart, before all texts are counted by kind.
FIRST_PASSAGES = 2_000
PASSAGE_CHARACTERS = 5_000
# How many windows attention is trained on before weights are averaged, and from how many, about, it starts.
TASK_WINDOWS = 40_000
# How many such trainings one task sums up, so that fewer weights are shuffled; up to so many get a task each.
TASK_TRAININGS, SINGLE_TRAININGS = 4, 32
COUNTED_AT_ONCE = 500_000
# Distinct words whose ids a task remembers, fewer than usual as it holds the model as well.
WORDS_HELD = 200_000
END_WORD = b""  # ends every text; no word is empty
PART_SYMBOLS = 16_000
_TEXTS_AT_ONCE = 200
# Weights of word frequencies to choose from.
WEIGHTS = np.arange(1, 100) / 100
# To choose the weight, gains are counted by twentieths, up to a factor of e to the 20th either way.
GAIN_STEPS, GAIN_LIMIT = 20, 20


def held_out() -> Column:
    """Whether a document is kept from training, by a seventh of the ids' checksums."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))


def text_words(text: str) -> list[bytes]:
    """The text's words with A-Z in lower case, and its end."""
    return [*text.encode().lower().split(), END_WORD]


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, how often the documents have it; the end is the empty word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(text_words(text))
                if len(counts) > COUNTED_AT_ONCE:
                    yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})

    counted = documents.select(whole_text().alias("text")).mapInPandas(count, "word binary, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class TextModel:
    """What training gives: symbols of ids, the attention model, and frequent words by kind of text."""

    tokenizer: str
    symbols: SymbolTable
    attention: AttentionModel
    numbers: dict[bytes, int]
    groups: WordGroups

    def coded(self, words: WordIds, texts: list[list[bytes]]) -> tuple[list[np.ndarray], np.ndarray, list[np.ndarray]]:
        """Per text its subword ids with its end; how many each word has; and per text the words' numbers.

        Words that aren't frequent have the number -1. Distinct words are looked up once.
        """
        places: defaultdict[bytes, int] = defaultdict()
        places.default_factory = places.__len__
        at = np.fromiter(map(places.__getitem__, chain.from_iterable(texts)), np.int64)
        end = np.array([words.size], "<u4").tobytes()
        each = [ids if word else end for word, ids in zip(places, words.of([*places]), strict=True)]
        sizes = np.array([len(ids) // 4 for ids in each], np.int64)
        starts, lengths = np.cumsum(sizes) - sizes, sizes[at]
        ends = np.cumsum(lengths)
        ids = np.frombuffer(b"".join(each), "<u4")[np.arange(lengths.sum()) + np.repeat(starts[at] - ends + lengths, lengths)]
        numbers = np.fromiter((self.numbers.get(word, -1) for word in places), np.int64, len(places))[at]
        last = np.cumsum([len(text) for text in texts])
        return np.split(ids, ends[last[:-1] - 1]), lengths, np.split(numbers, last[:-1])

    def word_logs(self, words: WordIds, texts: list[list[bytes]]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text the log probability of each word by its subwords, and by frequency.

        For words that aren't frequent, the second is that of all such words together.
        """
        return [logs for _, *logs in self.numbered_logs(words, texts)]

    def numbered_logs(self, words: WordIds, texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per text the numbers of its words, and their ``word_logs``."""
        ids, lengths, numbers = self.coded(words, texts)
        seen, following = windows([self.symbols.symbol[own[:-1]] for own in ids])
        by_place = self.attention.log_shares(seen, following)[following != NOTHING]
        running = np.r_[0.0, np.cumsum(by_place + self.symbols.share[np.concatenate(ids)])]
        by_subwords = np.diff(running[np.r_[0, np.cumsum(lengths)]])
        for own, logs in zip(numbers, np.split(by_subwords, np.cumsum([len(x) for x in numbers])[:-1]), strict=True):
            yield own, logs, self.groups.log_shares(own)


def count_subwords(counts: DataFrame, tokenizer: str) -> np.ndarray:
    """How often the counted words have each subword id."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(tokenizer, WORDS_HELD)
        found = np.zeros(words.size)
        for batch in batches:
            each = words.of(map(bytes, batch["word"]))
            times = np.repeat(batch["n"].to_numpy(), [len(ids) // 4 for ids in each])
            found += np.bincount(np.frombuffer(b"".join(each), "<u4"), times, words.size)
        yield _numbered(found)

    return _collected(counts.mapInPandas(count, "number long, n double"), WordIds(tokenizer).size)


def _numbered(values: np.ndarray) -> pd.DataFrame:
    """The values other than 0, with their places."""
    places = np.flatnonzero(values)
    return pd.DataFrame({"number": places, "n": values[places].astype(float)})


def _collected(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of what tasks have ``_numbered``."""
    table, found = parts.groupBy("number").agg(F.sum("n").alias("n")).toArrow(), np.zeros(size)
    found[table["number"].to_numpy()] = table["n"].to_numpy()
    return found


def first_groups(documents: DataFrame, numbers: dict[bytes, int], shares: np.ndarray) -> WordGroups:
    """Kinds of text as passages tell them, drawn by a hash from anywhere in the documents."""
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_PASSAGES)
    places = F.greatest(F.char_length(whole_text()) - PASSAGE_CHARACTERS, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id"), places) + 1).cast("int")
    passages = documents.select("doc_id", F.substring(whole_text(), start, F.lit(PASSAGE_CHARACTERS)).alias("text"))
    texts = passages.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").toPandas()["text"]
    return WordGroups([np.array([numbers.get(w, -1) for w in text_words(t)]) for t in texts], shares)


def train(documents: DataFrame, tokenizer: str, counts: DataFrame, frequent: dict[bytes, int], total: int) -> TextModel:
    """The model of all ``documents``, whose words are counted in ``counts``."""
    subwords = count_subwords(counts, tokenizer)
    numbers = {word: i for i, word in enumerate(frequent)}
    groups = first_groups(documents, numbers, np.array(list(frequent.values()), float) / max(total, 1))
    model = TextModel(tokenizer, SymbolTable.of_counts(subwords), AttentionModel(), numbers, groups)
    first = min(1.0, TASK_WINDOWS * STRIDE / max(subwords.sum(), 1))
    gathered = gather(documents, model, first)

    kinds, size = len(groups.prior), len(numbers) + 1
    model.attention.start_from(_collected(gathered.where("part = 'pairs'"), SYMBOLS**2).reshape(SYMBOLS, SYMBOLS))
    by_kind = _collected(gathered.where("part = 'words'"), kinds * size).reshape(kinds, size).T
    texts = _collected(gathered.where("part = 'texts'"), kinds)
    groups.learn(by_kind[:-1], by_kind.sum(axis=0), texts)
    train_attention(model.attention, gathered)
    return model


def gather(documents: DataFrame, model: TextModel, first: float) -> DataFrame:
    """What training needs of all texts, stored: sums by ``part`` and number, and symbols.

    The parts are symbol ``pairs``, ``words`` by kind of text, ``texts`` by kind, the windows to start
    from (``first``), each drawn with that probability, and the ``symbols`` of all texts. For the last
    two, ``n`` counts windows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = "part string, number long, n double, packed binary"
    columns = pa.schema({"part": pa.string(), "number": pa.int64(), "n": pa.float64(), "packed": pa.binary()})

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        words, size, kinds = WordIds(model.tokenizer, WORDS_HELD), len(model.numbers) + 1, len(model.groups.prior)
        pairs, by_kind, texts = np.zeros(SYMBOLS**2), np.zeros(kinds * size), np.zeros(kinds)
        waiting, waits = [], 0

        def packed(part: str, count: int, values: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"part": [part], "number": [0], "n": [float(count)], "packed": [values]}, columns)

        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                own = [text_words(t) for t in batch["text"].slice(at, _TEXTS_AT_ONCE).to_pylist()]
                ids, _, numbered = model.coded(words, own)
                symbols = [model.symbols.symbol[i[:-1]] for i in ids]
                seen, following = windows(symbols)
                pairs += counted_pairs(seen, following)
                # Draws depend on the text alone, so a repeated task draws the same windows.
                draw = np.concatenate([np.random.default_rng(zlib.crc32(i[:-1])).random((len(i) - 1) // STRIDE + 1) for i in ids])
                if (draw < first).any():
                    chosen = np.hstack([seen, following])[draw < first].astype(np.uint8)
                    yield packed("first", len(chosen), chosen.tobytes())
                # Long texts are parted, so that tasks can share them; each part starts anew.
                parts = [own[i : i + PART_SYMBOLS] for own in symbols for i in range(0, len(own) + 1, PART_SYMBOLS)]
                for some in batched(parts, _TEXTS_AT_ONCE):
                    yield packed("symbols", sum(len(x) // STRIDE + 1 for x in some), _joined(some))
                for numbers in numbered:
                    kind = model.groups.group_of(numbers)
                    texts[kind] += 1
                    waiting.append(np.where(numbers < 0, size - 1, numbers) + kind * size)
                    waits += len(numbers)
                if waits > COUNTED_AT_ONCE:
                    by_kind += np.bincount(np.concatenate(waiting), minlength=len(by_kind))
                    waiting, waits = [], 0
        if waiting:
            by_kind += np.bincount(np.concatenate(waiting), minlength=len(by_kind))
        for part, values in (("pairs", pairs), ("words", by_kind), ("texts", texts)):
            yield pa.RecordBatch.from_pandas(_numbered(values).assign(part=part, packed=None), columns, preserve_index=False)

    folder = run_dir(documents.sparkSession, "lm_training")
    documents.select(whole_text().alias("text")).mapInArrow(collect, schema).write.parquet(folder)
    return documents.sparkSession.read.schema(schema).parquet(folder)


def _joined(texts: Iterable[np.ndarray]) -> bytes:
    """The texts' symbols, each text followed by its end."""
    return b"".join(text.astype(np.uint8).tobytes() + bytes([END]) for text in texts)


def _parted(joined: bytes) -> list[np.ndarray]:
    return [np.frombuffer(text, np.uint8) for text in joined.split(bytes([END]))[:-1]]


def train_attention(attention: AttentionModel, gathered: DataFrame) -> None:
    """Train on the first windows here, then go on with all windows in parts of about equal size.

    The parts' weights are averaged by their numbers of windows.
    """
    first = gathered.where("part = 'first'").select("packed").orderBy(F.xxhash64("packed")).collect()
    if not first:
        return
    both = np.frombuffer(b"".join(bytes(row.packed) for row in first), np.uint8).reshape(-1, 3 * STRIDE).astype(np.int64)
    attention.fit(both[:, : 2 * STRIDE], both[:, 2 * STRIDE :])
    symbols = gathered.where("part = 'symbols'")
    count = symbols.agg(F.sum("n")).first()[0]
    shared = gathered.sparkSession.sparkContext.broadcast(attention)
    sizes = [x.size for x in attention.weights.values()]

    def learned(texts: list[np.ndarray]) -> np.ndarray:
        seen, following = windows(texts)
        own = AttentionModel()
        own.weights = {name: x.copy() for name, x in shared.value.weights.items()}
        own.fit(seen, following, steps=len(seen) // 128 + 1, rate=0.003)
        return np.concatenate([x.ravel() for x in own.weights.values()]).astype(float) * (len(seen) / count)

    def go_on(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        flat, texts, size = np.zeros(sum(sizes)), [], 0
        for batch in batches:
            for joined in batch["packed"]:
                own = _parted(bytes(joined))
                texts += own
                size += sum(len(text) // STRIDE + 1 for text in own)
                if size >= TASK_WINDOWS:
                    flat += learned(texts)
                    texts, size = [], 0
        if texts:
            flat += learned(texts)
        if flat.any():
            yield pd.DataFrame({"number": np.arange(len(flat)), "n": flat})

    trainings = int(count // TASK_WINDOWS) + 1
    tasks = symbols.select("packed").repartition(max(min(trainings, SINGLE_TRAININGS), trainings // TASK_TRAININGS))
    flat = _collected(tasks.mapInPandas(go_on, "number long, n double"), sum(sizes))
    for x, part in zip(attention.weights.values(), np.split(flat, np.cumsum(sizes)[:-1]), strict=True):
        x[:] = part.reshape(x.shape)


def weight_logs() -> np.ndarray:
    """What each of ``WEIGHTS`` adds to the log probability of a word with each counted gain.

    A gain is the log of a word's frequency against its probability by subwords.
    """
    gain = np.exp(np.arange(2 * GAIN_STEPS * GAIN_LIMIT + 1) / GAIN_STEPS - GAIN_LIMIT)
    return np.log(1 - WEIGHTS[:, None] + WEIGHTS[:, None] * gain)


def best_weight(scored: DataFrame) -> float:
    """The weight of word frequencies that suits new texts best, by the ``fits`` that tasks have noted."""
    fits = _collected(scored.select(F.posexplode("fits").alias("number", "n")), len(WEIGHTS))
    return float(WEIGHTS[np.argmax(fits)]) if fits.any() else 0.5


def score_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per row of ``documents``: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Null and empty texts have one token, their end. An empty table gives no rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    learning = documents.where(~held_out())
    counts = checkpointed(count_words(learning))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    is_frequent = F.col("n") >= max(1.0, total * FREQUENT_SHARE)
    frequent = {bytes(row.word): row.n for row in counts.where(is_frequent).collect()}
    trained = train(learning, path, counts, frequent, total)
    shared = documents.sparkSession.sparkContext.broadcast((np.array(list(frequent.values()), float), trained))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, model = shared.value
        words, base_logs, by_gain = WordIds(path, WORDS_HELD), np.log10(counts + 1), weight_logs()
        # Each word is left out of its own count, so a word seen once counts as new.
        others = np.log(np.maximum(counts - 1, 1e-300) / counts)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                texts = [text_words(t) for t in part["text"].to_pylist()]
                numbers, by_subwords, by_frequency = map(np.concatenate, zip(*model.numbered_logs(words, texts), strict=True))
                owner, known = np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.flatnonzero(numbers >= 0)
                n_known, gain = np.bincount(owner[known], minlength=len(texts)), (by_frequency - by_subwords)[known]

                learned = ~part["held_out"].to_numpy(zero_copy_only=False)[owner]
                place = np.clip(gain + others[numbers[known]], -GAIN_LIMIT, GAIN_LIMIT)[learned[known]] + GAIN_LIMIT
                gains = np.bincount(np.rint(place * GAIN_STEPS).astype(np.int64), minlength=by_gain.shape[1])
                gains[0] += (learned & (numbers < 0)).sum()

                rare, flat = np.flatnonzero(numbers < 0), [*chain.from_iterable(texts)]
                ends = np.r_[0, np.cumsum(np.bincount(owner[rare], minlength=len(texts)))].astype(np.int32)
                facts = {
                    "n_tokens": np.bincount(owner),
                    "n_frequent": n_known,
                    "frequent_score": np.bincount(owner[known], base_logs[numbers[known]], len(texts)),
                    "frequent_log": np.bincount(owner[known], by_subwords[known], len(texts)),
                    "gains": [x.tobytes() for x in np.split(gain.astype("<f2"), np.cumsum(n_known)[:-1])],
                    "word": pa.ListArray.from_arrays(ends, pa.array([flat[i] for i in rare.tolist()], pa.binary())),
                    "log": pa.ListArray.from_arrays(ends, by_subwords[rare].astype(np.float32)),
                    "others": pa.ListArray.from_arrays(ends, by_frequency[rare].astype(np.float32)),
                    "fits": [by_gain @ gains, *[None] * (len(texts) - 1)],
                }
                yield pa.RecordBatch.from_pydict({name: part[name] for name in ("row", "doc_id", "held_out")} | facts)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_frequent long, frequent_score double, frequent_log double, "
        "gains binary, word array<binary>, log array<float>, others array<float>, fits array<double>"
    )
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out().alias("held_out"), whole_text().alias("text"))
    # Stored as Parquet, as the rare words of all texts are bulky and compress well. Gains need few digits:
    # in half precision each is right to a two-thousandth.
    folder = run_dir(documents.sparkSession, "lm_scoring")
    rows.mapInArrow(score, schema).write.option("compression", "zstd").parquet(folder)
    scored = documents.sparkSession.read.parquet(folder)
    weight = best_weight(scored)

    @F.pandas_udf("double")
    def weighed(gains: pd.Series) -> pd.Series:
        """The sum over words of what their frequency adds to their log probability by subwords."""
        return pd.Series([np.logaddexp(np.log(1 - weight), np.frombuffer(x, "<f2").astype(float) + np.log(weight)).sum() for x in gains], dtype=float)

    # A rare word that training has seen has a frequency as well, known only after the join.
    # It is the word's part of what the kinds of text leave to all rare words.
    frequency = F.col("others") + F.log(F.col("n") / max(total - sum(frequent.values()), 1)) + float(np.log(weight))
    by_subwords = F.col("log") + float(np.log(1 - weight))
    mixed = F.greatest(by_subwords, frequency) + F.log1p(F.exp(-F.abs(by_subwords - frequency)))
    rare = (
        scored.select("row", F.explode(F.arrays_zip("word", "log", "others")).alias("rare"))
        .select("row", "rare.*")
        .join(counts.where(~is_frequent), "word", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("n_rare"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_score"),
            F.sum(F.coalesce(mixed, by_subwords)).alias("rare_log"),
        )
    )
    base = F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    known = scored.select(
        "row", "doc_id", "held_out", "n_tokens", "n_frequent", "frequent_score", (F.col("frequent_log") + weighed("gains")).alias("frequent_log")
    )
    return known.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        ((F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0))) / float(np.log(10))).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language model's and the base score of each stored document."""
    return score_documents(read_table(spark, tables_dir, "documents"))
