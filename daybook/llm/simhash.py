"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Fingerprints within the radius agree on some of their blocks of bits, so only those that share such
blocks are compared. There the bits are stored in vertical planes: one operation on a word compares
a bit of 64 pairs at once, and carry-save counters add up the differences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import checkpointed, kept_rows, text_key, whole_text, with_group_facts
from daybook.llm.components import component_roots
from daybook.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Two equal blocks out of five pick what is compared: keys of 25 or 26 bits.
BLOCKS = 5
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.encode().lower().split()  # on bytes, both know ASCII letters and white space only
    if not words:
        return 0
    if len(words) > shingle_words:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    else:
        shingles = iter([b" ".join(words)])
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[start : start + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key and ``fingerprint``, a signed long, of every document."""

    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pd.Series(found.view(np.int64))

    return documents.select("doc_id", text_key().alias("text_key"), F.pandas_udf(of_texts, "long")(whole_text()).alias("fingerprint"))


def block_masks(max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> list[int]:
    """Masks of the blocks to agree on: within the distance, two values agree under one of them."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_distance)]


def bit_planes(values: np.ndarray) -> np.ndarray:
    """64 rows of packed bits: row k holds bit k of every value, with a spare word at the end."""
    padded = np.zeros((len(values) + 127) // 64 * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)


def near_at(planes: np.ndarray, apart: int, compare: np.ndarray, max_distance: int) -> np.ndarray:
    """Places i, of the bits set in ``compare``, whose value is near the one ``apart`` places on.

    Words whose pairs have all passed the distance are abandoned on the way.
    """
    step, turn = divmod(apart, 64)
    live = np.flatnonzero(compare)
    # A counter of k bits starts so high that it overflows just past the distance.
    k = max_distance.bit_length()
    start = (1 << k) - 1 - max_distance
    ones = np.uint64(0xFFFFFFFFFFFFFFFF)
    counters = [np.full(len(live), ones if start >> i & 1 else 0, np.uint64) for i in range(k)]
    within = compare[live]

    def difference(plane: np.ndarray) -> np.ndarray:
        there = plane[np.minimum(live + step, len(plane) - 1)]
        if turn:
            following = plane[np.minimum(live + step + 1, len(plane) - 1)]
            there = there >> np.uint64(turn) | following << np.uint64(64 - turn)
        return plane[live] ^ there

    for bit in range(0, 64, 2):
        a, b = difference(planes[bit]), difference(planes[bit + 1])
        both, one = a & b, a ^ b
        carry = both | counters[0] & one
        counters[0] ^= one
        for i in range(1, k):
            counters[i], carry = counters[i] ^ carry, counters[i] & carry
        within &= ~carry
        if bit % 8 == 6:
            stay = within != 0
            if not stay.any():
                return np.empty(0, np.int64)
            if 2 * stay.sum() < len(stay):
                live, within, counters = live[stay], within[stay], [c[stay] for c in counters]
    word, place = np.nonzero(np.unpackbits(within.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    return live[word] * 64 + place


def star_links(keys: np.ndarray, values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is near within each run of equal keys, one less than its members."""
    n = len(keys)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, n])
    left = np.repeat(starts + sizes, sizes) - np.arange(n)  # members of the run from here on
    planes, root = bit_planes(values), np.arange(n)
    words = planes.shape[1]
    for apart in range(1, int(sizes.max(initial=1))):
        bits = np.zeros(words * 64, np.uint8)
        bits[:n] = left > apart
        i = near_at(planes, apart, np.packbits(bits, bitorder="little").view(np.uint64), max_distance)
        j = i + apart
        while len(i):
            a, b = root[i], root[j]
            new = a != b
            i, j, a, b = i[new], j[new], a[new], b[new]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != (up := root[root])).any():
                root = up
    linked = np.flatnonzero(root != np.arange(n))
    return values[linked], values[root[linked]]


def near_links(values: DataFrame, max_distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Links (a, b) that connect every two distinct ``fingerprint`` values within the distance."""
    masks = block_masks(max_distance, blocks)
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(masks)])
    keyed = values.select("fingerprint", F.explode(keys).alias("key")).repartition("key").sortWithinPartitions("key")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_keys, held_values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            held_keys = np.r_[held_keys, batch["key"].to_numpy()]
            held_values = np.r_[held_values, batch["fingerprint"].to_numpy().view(np.uint64)]
            whole = int(np.searchsorted(held_keys, held_keys[-1])) if len(held_keys) else 0
            yield links(held_keys[:whole], held_values[:whole])  # the last key may go on
            held_keys, held_values = held_keys[whole:], held_values[whole:]
        yield links(held_keys, held_values)

    def links(keys: np.ndarray, values: np.ndarray) -> pd.DataFrame:
        a, b = star_links(keys, values, max_distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return keyed.mapInPandas(compare, "a long, b long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def find_near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row of ``documents``: doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in ``max_distance`` bits or fewer;
    component_id is the smallest doc_id that links lead to. Texts without words, null included,
    have the fingerprint zero and are linked like any other. An empty table gives no rows.
    """
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return _components_by_row(documents, shingle_words, max_distance).select("doc_id", digits, "component_id")


def _components_by_row(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each row's doc_id, text_key and fingerprint, with its component's least doc_id and ``keeper``.

    The keeper is the row with the least doc_id; if none has one, the fingerprint and text decide.
    """
    prints = checkpointed(fingerprints(documents, shingle_words))
    keeper = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint", "text_key")
    values = checkpointed(prints.groupBy("fingerprint").agg(F.min(keeper).alias("first"), F.count(F.lit(1)).alias("rows")))
    roots = component_roots(near_links(values, max_distance))
    placed = values.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", "rows", F.coalesce("root", "fingerprint").alias("root")
    )
    least = placed.groupBy("root").agg(F.min("first").alias("keeper"))
    components = checkpointed(placed.join(least, "root").select("fingerprint", "keeper", "rows"))
    return with_group_facts(prints, components, "fingerprint", "rows").withColumn("component_id", F.col("keeper.doc_id"))


def without_near_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each component, that with the smallest doc_id."""
    same = [F.col(c).eqNullSafe(F.col(f"keeper.{c}")) for c in ("doc_id", "fingerprint", "text_key")]
    return kept_rows(documents, _components_by_row(documents).withColumn("kept", same[0] & same[1] & same[2]))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and the component of near copies of each stored document."""
    return find_near_copies(read_table(spark, tables_dir, "documents"))
