"""Exact deduplication of texts: arriving batches are screened against stored snapshots.

Each stored snapshot never changes, so it gets static binary-fuse filters. An arriving batch is
first grouped by the digest of its texts; only digests that pass the filters are looked up in the
snapshot, and there the texts themselves are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import fuse_filter
from daybook.llm.common import checkpointed, kept_rows, text_key, whole_text, with_group_facts, without_white_space
from daybook.sources.tables import read_table

# Digests behind one filter: what one task holds while it builds or probes it.
KEYS_PER_FILTER = 200_000


def text_digests(documents: DataFrame) -> DataFrame:
    """Per document its ``digest`` (SHA-256 of the text without white space) and ``n_points``."""
    text = whole_text()
    return documents.select(
        "doc_id",
        F.unhex(F.sha2(without_white_space(text).cast("binary"), 256)).alias("digest"),
        F.char_length(text).alias("n_points"),
        text_key().alias("text_key"),
    )


def digest_groups(digests: DataFrame) -> DataFrame:
    """Per digest the number of rows and ``best``, whose smallest value marks the row that stays."""
    best = F.struct((-F.col("n_points")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    return digests.groupBy("digest").agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("rows"))


def snapshot_filters(groups: DataFrame, buckets: int) -> DataFrame:
    """One filter for each of ``buckets`` shares of a snapshot's digests."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.frombuffer(b"".join(d[:8] for d in group["digest"]), np.uint64)
        return pd.DataFrame({"bucket": group["bucket"].iloc[:1], "filter": [fuse_filter.build(keys)]})

    return _bucketed(groups, buckets).groupBy("bucket").applyInPandas(build, "bucket int, filter binary")


def screened(groups: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """The digests of a new batch that its snapshot's filters let through."""

    def probe(group: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        if group.empty or own.empty:
            return pd.DataFrame({"digest": pd.Series([], dtype=object)})
        keys = np.frombuffer(b"".join(d[:8] for d in group["digest"]), np.uint64)
        return group.loc[fuse_filter.contains(own["filter"].iloc[0], keys), ["digest"]]

    arriving = _bucketed(groups, buckets).groupBy("bucket")
    return arriving.cogroup(filters.groupBy("bucket")).applyInPandas(probe, "digest binary")


def _bucketed(groups: DataFrame, buckets: int) -> DataFrame:
    return groups.select("digest", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket"))


def confirmed_copies(documents: DataFrame, passed: DataFrame, stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Digests of the new batch that the snapshot holds with the same text, byte for byte.

    One text of each side is compared: those of the rows that would stay. Where these rows have no
    doc_id to fetch a text by, the digest decides.
    """
    pairs = checkpointed(
        passed.join(stored.select("digest", F.col("best.doc_id").alias("old")), "digest").join(
            arriving.select("digest", F.col("best.doc_id").alias("new")), "digest"
        )
    )
    sides = pairs.select("digest", F.explode(F.array("old", "new")).alias("doc_id"))
    texts = documents.select("doc_id", without_white_space(whole_text()).alias("text")).join(sides, "doc_id")
    bare = texts.where(F.unhex(F.sha2("text", 256)) == F.col("digest"))  # other rows may share the doc_id
    differing = bare.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a != b")
    return pairs.join(differing, "digest", "left_anti").select("digest")


def find_copies(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when the same characters remain after all white space is deleted; null counts
    as empty, and all empty texts are equal. Of equal texts the row with the most code points in
    its original text stays, then the smallest doc_id; rows that share a doc_id and a text stand or
    fall together. The table is taken as two arrivals, dealt by a hash of the id: the first
    becomes the snapshot that the second is screened against. An empty table gives no rows.
    """
    return _copies_by_row(documents).drop("text_key")


def _copies_by_row(documents: DataFrame) -> DataFrame:
    """The result of ``find_copies`` with the hash of each row's text, to tell rows apart."""
    arrival = F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("arrival")
    digests = checkpointed(text_digests(documents).select("*", arrival))
    stored = checkpointed(digest_groups(digests.where("arrival = 0")))
    arriving = checkpointed(digest_groups(digests.where("arrival = 1")))
    buckets = max(stored.count(), arriving.count()) // KEYS_PER_FILTER + 1
    passed = screened(arriving, snapshot_filters(stored, buckets), buckets)
    copies = confirmed_copies(documents, passed, stored, arriving)

    # A digest seen in both arrivals is one group if the bytes agreed, two if they ever differ.
    new = arriving.join(copies.withColumn("copy", F.lit(True)), "digest", "left")
    both = stored.select("*", F.lit(0).alias("arrival"), F.lit(0).alias("family")).unionByName(
        new.select("digest", "best", "rows", F.lit(1).alias("arrival"), F.when(F.col("copy"), 0).otherwise(1).alias("family"))
    )
    total = both.groupBy("digest", "family").agg(
        F.min("best").alias("best"), F.sum("rows").alias("group_size"), F.collect_list(F.struct("arrival", "rows")).alias("parts")
    )
    groups = total.select("digest", "best", "group_size", F.explode("parts").alias("part")).select(
        _part_key("part.arrival"), F.col("best.doc_id").alias("keep_id"), F.col("best.text_key").alias("keep_key"), "group_size", "part.rows"
    )
    rows = digests.select("doc_id", "text_key", _part_key("arrival"))
    return with_group_facts(rows, checkpointed(groups), "part_key", "rows").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("text_key") == F.col("keep_key"))).alias("kept"),
        F.lower(F.hex(F.substring("part_key", 1, 32))).alias("text_sha256"),
        "text_key",
    )


def _part_key(arrival: str):
    """The digest followed by the arrival's digit: one value for each group of an arrival."""
    return F.concat("digest", F.col(arrival).cast("string").cast("binary")).alias("part_key")


def without_copies(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` for each text, with all columns."""
    return kept_rows(documents, _copies_by_row(documents))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that each stored document belongs to, and whether it stays."""
    return find_copies(read_table(spark, tables_dir, "documents"))
