"""Packing tokenized documents into fixed-length training sequences by hierarchical best fit.

Groups of pieces are packed on their own first. Nearly full sequences are final; a few underfull
ones of each group go on as items of the next round, in which several groups meet, until one group
is left.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.common import checkpointed, whole_text
from daybook.llm.word_ids import WordIds
from daybook.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_ID = 0
# Pieces that one task packs at a time, and groups that meet in each later round.
PIECES_PER_GROUP = 50_000
GROUPS_PER_MERGE = 16
# Underfull sequences a group hands on. After best fit at most one is half empty or more, so at
# most one can move into another group's; the others only offer room.
HANDED_ON = 64
NEARLY_FULL = 0.99


def token_pieces(
    documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID, keep_ids: bool = False
) -> DataFrame:
    """The token pieces of each document: doc_id, piece, start, length, ids_crc32 and, if asked, ids.

    A document is its token ids followed by ``end_id``; only what is longer than ``length`` is cut.
    """
    fields = "doc_id {}, piece int, start long, length long, ids_crc32 long".format(
        documents.schema["doc_id"].dataType.simpleString()
    )
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                rows = []
                for doc_id, ids in zip(part["doc_id"], words.encode(list(part["text"])), strict=True):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        own = ids[start : start + 4 * length]
                        row = (doc_id, piece, start // 4, len(own) // 4, zlib.crc32(own))
                        rows.append((*row, np.frombuffer(own, "<u4").astype(np.int32)) if keep_ids else row)
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": batch["doc_id"].dtype})

    schema = fields + ", ids array<int>" * keep_ids
    names = [field.split()[0] for field in schema.split(", ")]
    return documents.select("doc_id", whole_text().alias("text")).mapInPandas(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put each length, taken in the given order, into the bin that it leaves the least room in.

    Returns the bin and the offset of each item, and how full each bin is.
    """
    bins, offsets, fill = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for i, length in enumerate(lengths.tolist()):
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(fill)
            fill.append(0)
        bins[i], offsets[i] = chosen, fill[chosen]
        fill[chosen] += length
        by_room[room - length].append(chosen)
        rooms |= 1 << room - length
    return bins, offsets, np.array(fill, np.int64)


def _packed(group: pd.DataFrame, length: str, order: list[str], capacity: int) -> pd.DataFrame:
    """``group`` in packing order with host (its bin), offset, the bin's fill, and whether it is handed on."""
    group = group.sort_values([length, *order], ascending=[False] + [True] * len(order), kind="stable")
    bins, offsets, fill = best_fit(group[length].to_numpy(), capacity)
    open_bins = np.flatnonzero(fill < NEARLY_FULL * capacity)
    handed_on = np.zeros(len(fill), bool)
    handed_on[open_bins[np.argsort(fill[open_bins], kind="stable")[:HANDED_ON]]] = True
    return group.assign(host=bins, offset=offsets, fill=fill[bins], handed_on=handed_on[bins])


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others) with their ``sequence_id`` and ``offset``.

    Lengths are from 1 to ``capacity``. Repeated rows are packed as often as they occur. ``pieces``
    is read twice: pass it checkpointed.
    """
    groups = pieces.count() // per_group + 1
    spread = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("group")
    own = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)

    def first_round(group: pd.DataFrame) -> pd.DataFrame:
        packed = _packed(group, "length", ["doc_id", "piece"], capacity)
        return packed.assign(bin=packed.pop("host") + packed["group"] * (1 << 32))

    def next_round(group: pd.DataFrame) -> pd.DataFrame:
        packed = _packed(group, "fill", ["bin"], capacity)
        # A merged sequence keeps the name of its first and fullest part.
        packed["host"] = packed.groupby("host")["bin"].transform("first")
        return packed

    placed = checkpointed(
        pieces.select("*", spread)
        .groupBy("group")
        .applyInPandas(first_round, f"{own}, group long, bin long, offset long, fill long, handed_on boolean")
    )
    items = placed.where("offset = 0 and handed_on").select("bin", "fill", "group")
    while groups > 1:
        groups = -(-groups // GROUPS_PER_MERGE)
        merged = checkpointed(
            items.withColumn("group", F.floor(F.col("group") / GROUPS_PER_MERGE))
            .groupBy("group")
            .applyInPandas(next_round, "bin long, host long, offset long, fill long, group long, handed_on boolean")
        )
        moves = merged.where("bin != host").select("bin", "host", F.col("offset").alias("shift"))
        placed = (
            placed.join(moves, "bin", "left")
            .withColumns({"bin": F.coalesce("host", "bin"), "offset": F.col("offset") + F.coalesce("shift", F.lit(0))})
            .drop("host", "shift")
        )
        items = merged.where("offset = 0 and handed_on").select("bin", "fill", "group")
    return placed.select(*pieces.columns, F.col("bin").alias("sequence_id"), "offset")


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of every document in sequences of at most 2048 tokens.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Null and empty texts are
    one piece that holds the end id alone. An empty table gives no rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(checkpointed(token_pieces(documents, path)))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents packed into training sequences."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
