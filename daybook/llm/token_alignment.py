"""Alignment of two tokenizers over a corpus: which of their tokens stand for the same bytes.

Places where tokens of both end cut a text into groups. A single space between two words always
begins a group, because no token of either vocabulary crosses it; so each distinct word between such
spaces is tokenized once. A stretch of a long text is a
fragment: an open beginning, closed groups and an open end. Joining neighbouring fragments is
associative, so tasks align the chunks of a long text and a tree of joins makes it whole.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from daybook.llm.common import checkpointed, whole_text, with_group_facts
from daybook.session import run_dir
from daybook.sources.tables import read_table

# Longer texts are cut into chunks of so many characters for several tasks.
CHUNK_CHARACTERS = 1 << 16
# Fragments joined at once in each round.
JOINED = 8
# Distinct words whose tokens a task remembers.
WORDS_HELD = 200_000
# Documents whose alignments a task holds before it hands them on.
TEXTS_AT_ONCE = 500
# Documents whose pairs are looked up together.
BLOCK_DOCUMENTS = 500
# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_BYTE = re.compile("<0x([0-9A-F]{2})>")
FRAGMENT = "row long, doc_id long, chunk long, head string, tail string, groups string, sizes binary, pairs binary, times binary"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"
COUNTED = ALIGNED.replace("pairs array<long>, times array<long>", "n_best long, count_sum long")


@dataclass
class Groups:
    """Closed groups in order: their text, how many tokens and groups they hold, and the links of
    token pairs (first id times 2^32 plus second id) with their numbers. ``sizes`` is None if the
    tokens of either tokenizer don't spell the text."""

    text: str = ""
    sizes: np.ndarray | None = field(default_factory=lambda: np.zeros(3, np.int64))
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    times: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def _summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct pair with the sum of its numbers."""
    if not len(pairs):
        return pairs, times
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(times[order], first)


def _strings(count: int, ends: str) -> np.ndarray:
    """Every id followed by the first end, then every id followed by the second."""
    return np.array([f"{i}{end}" for end in ends for i in range(count)], object)


class Aligner:
    """Aligns a byte-level vocabulary given as ranks (a) with a sentencepiece model (b)."""

    def __init__(self, a_path: str, b_path: str) -> None:
        with open(a_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_file=b_path)
        pieces = map(self._b.id_to_piece, range(self._b.vocab_size()))
        self._b_bytes = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self._a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._a_sizes[list(ranks.values())] = [len(token) for token in ranks]
        self._b_sizes = np.array([len(token) for token in self._b_bytes])
        self._a_held: dict[str, bytes] = {}
        self._b_held: dict[str, bytes | None] = {}
        self._a_names, self._b_names = _strings(len(self._a_sizes), ",|"), _strings(len(self._b_sizes), ",;")

    def _learn(self, words: list[str]) -> None:
        """Remember the tokens of new words. Those of b are None if they don't spell the word."""
        # Words with blanks at an edge of their text can't stand in one row with others.
        together = [word for word in words if word and not (word[0].isspace() or word[-1].isspace())]
        row = " ".join(together)
        ids = self._b.encode(row)
        if together and b"".join(map(self._b_bytes.__getitem__, ids)) == b" " + row.encode():
            ends = np.cumsum([len(word.encode()) + 1 for word in together])
            for held, own, sizes in ((self._a_held, self._a.encode_ordinary(" " + row), self._a_sizes), (self._b_held, ids, self._b_sizes)):
                own = np.array(own, np.int32)
                packed, upto = own.tobytes(), (4 * (np.searchsorted(np.cumsum(sizes[own]), ends) + 1)).tolist()
                held.update((word, packed[start:end]) for word, start, end in zip(together, [0, *upto], upto, strict=False))
            words = set(words).difference(together)
        for word in words:
            ids = self._b.encode(word)
            spelled = b"".join(map(self._b_bytes.__getitem__, ids)) == b" " + word.encode()
            self._b_held[word] = np.array(ids, np.int32).tobytes() if spelled else None
            self._a_held[word] = np.array(self._a.encode_ordinary(" " + word), np.int32).tobytes()

    def align(self, text: str) -> Groups:
        """The groups of a text that stands between single spaces, or is whole."""
        words = _BETWEEN_WORDS.split(text)
        if new := {word for word in words if word not in self._a_held}:
            if len(self._a_held) > WORDS_HELD:
                self._a_held.clear()
                self._b_held.clear()
                new = set(words)
            self._learn(list(new))
        b_ids = [self._b_held[word] for word in words]
        if None in b_ids:
            return Groups(sizes=None)
        a = np.frombuffer(b"".join(map(self._a_held.__getitem__, words)), np.int32).astype(np.int64)
        b = np.frombuffer(b"".join(b_ids), np.int32).astype(np.int64)
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        shared = a_ends[b_ends[np.searchsorted(b_ends, a_ends)] == a_ends]
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        a_upto, b_upto = np.searchsorted(a_ends, shared) + 1, np.searchsorted(b_ends, shared) + 1
        b_from = np.append(0, b_upto[:-1])
        # Each token of a meets all tokens of b in its group.
        meets = (b_upto - b_from)[a_group]
        met = np.arange(meets.sum()) - np.repeat(np.cumsum(meets) - meets - b_from[a_group], meets)
        pairs, times = np.unique(np.repeat(a, meets) << 32 | b[met], return_counts=True)
        # In a group's text the tokens of a come first.
        names = np.empty(len(a) + len(b), object)
        last = np.arange(len(a)) + 1 == a_upto[a_group]
        names[np.arange(len(a)) + b_from[a_group]] = self._a_names[a + last * len(self._a_sizes)]
        last = np.arange(len(b)) + 1 == b_upto[b_group]
        names[np.arange(len(b)) + a_upto[b_group]] = self._b_names[b + last * len(self._b_sizes)]
        return Groups("".join(names.tolist())[:-1], np.array([len(a), len(b), len(shared)]), pairs, times)


def _joined_groups(parts: list[Groups]) -> Groups:
    if any(part.sizes is None for part in parts):
        return Groups(sizes=None)
    links = _summed(np.concatenate([p.pairs for p in parts]), np.concatenate([p.times for p in parts]))
    return Groups(";".join(p.text for p in parts if p.text), sum(p.sizes for p in parts), *links)


@dataclass
class Fragment:
    """A stretch of text: ``head`` may go on before it and ``tail`` after it, and the groups between
    are closed. A stretch without a place between words is all head, and its ``tail`` is None."""

    head: str
    groups: Groups = field(default_factory=Groups)
    tail: str | None = None


def fragment(aligner: Aligner, text: str) -> Fragment:
    first = _BETWEEN_WORDS.search(text)
    if not first:
        return Fragment(text)
    last = text.rfind(" ")
    while not _BETWEEN_WORDS.match(text, last):
        last = text.rfind(" ", 0, last)
    groups = aligner.align(text[first.end() : last]) if last > first.start() else Groups()
    return Fragment(text[: first.start()], groups, text[last + 1 :])


def join_fragments(aligner: Aligner, first: Fragment, then: Fragment) -> Fragment:
    """Two neighbouring stretches as one. Text between closed groups is aligned here, and only once."""
    if first.tail is None:
        return Fragment(first.head + then.head, then.groups, then.tail)
    if then.tail is None:
        return Fragment(first.head, first.groups, first.tail + then.head)
    return Fragment(first.head, _joined_groups([first.groups, aligner.align(first.tail + then.head), then.groups]), then.tail)


def close(aligner: Aligner, whole: Fragment) -> Groups:
    """The groups of a whole text that isn't empty."""
    tail = [] if whole.tail is None else [aligner.align(whole.tail)]
    return _joined_groups([aligner.align(whole.head), whole.groups, *tail])


def _report(doc_id: int | None, groups: Groups) -> tuple:
    if groups.sizes is None or not groups.text:
        return doc_id, 0, 0, 0, 0, "", [], []
    return doc_id, *groups.sizes.tolist(), int(groups.times.sum()), hashlib.sha256(groups.text.encode()).hexdigest(), groups.pairs, groups.times


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"doc_id": "Int64"})


def _packed(row: int, doc_id: int | None, chunk: int, part: Fragment) -> tuple:
    g = part.groups
    sizes = None if g.sizes is None else g.sizes.tobytes()
    return row, doc_id, chunk, part.head, part.tail, g.text, sizes, g.pairs.tobytes(), g.times.tobytes()


def _unpacked(row: tuple) -> Fragment:
    sizes = None if row.sizes is None else np.frombuffer(row.sizes, np.int64)
    return Fragment(row.head, Groups(row.groups, sizes, np.frombuffer(row.pairs, np.int64), np.frombuffer(row.times, np.int64)), row.tail)


def _align_long_texts(texts: DataFrame, aligner: Callable[[], Aligner]) -> DataFrame:
    """Alignments of texts in chunks, joined by rounds in which each task joins a few neighbours."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                for chunk, at in enumerate(range(0, len(row.text), CHUNK_CHARACTERS)):
                    yield _frame([(row.row, row.doc_id, chunk, row.text[at : at + CHUNK_CHARACTERS])], "row long, doc_id long, chunk long, text string")

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner()
        for frame in frames:
            yield _frame([_packed(r.row, r.doc_id, r.chunk, fragment(own, r.text)) for r in frame.itertuples()], FRAGMENT)

    def join(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        own, whole = aligner(), None
        for row in frame.sort_values("chunk").itertuples():
            whole = _unpacked(row) if whole is None else join_fragments(own, whole, _unpacked(row))
        return _frame([_packed(key[0], frame["doc_id"].iloc[0], key[1], whole)], FRAGMENT)

    def finish(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner()
        for frame in frames:
            yield _frame([_report(r.doc_id, close(own, _unpacked(r))) for r in frame.itertuples()], ALIGNED)

    named = texts.withColumn("row", F.monotonically_increasing_id())
    chunks = checkpointed(named.mapInPandas(cut, "row long, doc_id long, chunk long, text string"))
    last = chunks.agg(F.max("chunk")).first()[0] or 0
    parts = chunks.repartition("row", "chunk").mapInPandas(align, FRAGMENT)
    while last > 0:
        parts = parts.groupBy("row", F.floor(F.col("chunk") / JOINED).alias("_chunk")).applyInPandas(join, FRAGMENT)
        last //= JOINED
    return parts.mapInPandas(finish, ALIGNED)


def align_documents(documents: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """Per row of ``documents``: doc_id, the numbers of tokens, groups and links, and the groups' hash,
    with the row's linked ``pairs`` of ids and their ``times``.

    Null and empty texts, and those that the tokens of either tokenizer don't spell, have no tokens.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    paths = a_path or os.path.join(folder, "byte_bpe_50k.tiktoken"), b_path or os.path.join(folder, "piece_bpe_32k.model")

    def aligner() -> Aligner:
        return _shared_aligner(*paths)

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = aligner()
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                part = frame.iloc[at : at + TEXTS_AT_ONCE]
                texts = zip(part["doc_id"], part["text"], strict=True)
                yield _frame([_report(i, own.align(t) if t else Groups()) for i, t in texts], ALIGNED)

    texts = documents.select("doc_id", whole_text().alias("text"))
    is_long = F.length("text") > CHUNK_CHARACTERS
    return texts.where(~is_long).mapInPandas(align, ALIGNED).unionByName(_align_long_texts(texts.where(is_long), aligner))


_aligners: dict[tuple[str, str], Aligner] = {}


def _shared_aligner(a_path: str, b_path: str) -> Aligner:
    """One aligner per Python process, so later tasks know the words of earlier ones."""
    if (a_path, b_path) not in _aligners:
        _aligners[a_path, b_path] = Aligner(a_path, b_path)
    return _aligners[a_path, b_path]


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Aligned documents with facts of the whole corpus instead of their pairs.

    A pair counts in how many documents its ids are linked. ``count_sum`` adds these counts over a
    document's links, and ``n_best`` is the number of links whose count is the highest of their
    first id. Documents are looked up in blocks, so a frequent pair is joined once per block.
    ``aligned`` must be read from stored files.
    """
    place = F.when(F.col("n_a") > CHUNK_CHARACTERS, F.col("_metadata.row_index")).otherwise(F.floor(F.col("_metadata.row_index") / BLOCK_DOCUMENTS))
    blocks = aligned.withColumn("block", F.xxhash64("_metadata.file_path", F.col("n_a") > CHUNK_CHARACTERS, place))
    needed = blocks.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count(F.lit(1)).alias("documents"))
    counts = needed.groupBy("pair").agg(F.sum("documents").alias("count"), F.count(F.lit(1)).alias("blocks"))
    counts = checkpointed(counts.withColumn("first_id", F.shiftright("pair", 32)))
    highest = counts.groupBy("first_id").agg(F.max("count").alias("highest"))  # at most the vocabulary
    ranked = counts.join(F.broadcast(highest), "first_id").select("pair", "blocks", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = with_group_facts(needed.select(F.col("block").alias("asked_by"), "pair"), ranked, "pair", "blocks")

    def look_up(documents: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("pair")
        ids, count, best = pairs["pair"].to_numpy(), pairs["count"].to_numpy(), pairs["best"].to_numpy()
        sums = []
        for own, times in zip(documents.pop("pairs"), documents.pop("times"), strict=True):
            at = np.searchsorted(ids, own)
            sums.append((int(times[best[at]].sum()), int((times * count[at]).sum())) if len(own) else (0, 0))
        found = pd.DataFrame(sums, columns=["n_best", "count_sum"], index=documents.index)
        return pd.concat([documents.drop(columns="block").astype({"doc_id": "Int64"}), found], axis=1)

    return blocks.groupBy("block").cogroup(known.groupBy("asked_by")).applyInPandas(look_up, COUNTED)


def linked_tokens(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` its alignment and how common its links are in all of them.

    Repeated rows count as documents of their own. An empty table gives no rows.
    """
    path = run_dir(documents.sparkSession, "token_alignment")
    align_documents(documents).write.parquet(path)
    return with_link_counts(documents.sparkSession.read.parquet(path))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies match in each stored document."""
    return linked_tokens(read_table(spark, tables_dir, "documents"))
