"""Helpers the corpus operators share: checkpoints, word rules and skew-proof lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.session import shared_dir

# The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def whole_text() -> Column:
    """The ``text`` column with null read as the empty text."""
    return F.coalesce(F.col("text"), F.lit(""))


def without_white_space(text: Column) -> Column:
    return reduce(lambda c, blank: F.replace(c, F.lit(blank), F.lit("")), WHITE_SPACE, text)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and stored in the shared checkpoint folder.

    Later reads survive lost executors, and random or costly steps are not run again.
    """
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(frame.sparkSession))
    return frame.checkpoint()


def text_key() -> Column:
    """A hash of the whole text, which tells rows with the same doc_id or none apart."""
    return F.xxhash64(whole_text())


def kept_rows(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """``documents`` without the rows that ``decisions`` (doc_id, text_key, kept; one per row) drop.

    Of rows with the same doc_id and text one stays. All columns are kept, whatever their names.
    """
    marks = decisions.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("rows"), F.max("kept").alias("kept"))
    marks = marks.where("rows > 1 OR NOT kept").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "kept")
    keyed = documents.select(F.struct("*").alias("row"), "doc_id", text_key().alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    once = F.row_number().over(Window.partitionBy("doc_id", "text_key").orderBy("text_key"))
    repeated = keyed.join(marks.where("kept"), same, "left_semi").withColumn("place", once).where("place = 1")
    return keyed.join(marks, same, "left_anti").select("row.*").unionByName(repeated.select("row.*"))


def with_group_facts(rows: DataFrame, groups: DataFrame, key: str, members: str) -> DataFrame:
    """Left join ``rows`` with ``groups``, which has one row per ``key``, whatever the skew.

    ``members`` names the column of ``groups`` that counts the rows of each key; it isn't returned.
    Keys with at least a thousandth of all rows, so a thousand keys at most, are broadcast. The
    rows of all other keys are joined by a shuffle, in which no key is large. ``groups`` is read
    three times: pass it checkpointed.
    """
    facts = [c for c in groups.columns if c not in (key, members)]
    total = groups.agg(F.sum(members)).first()[0] or 0
    frequent = F.col(members) >= max(1.0, total / 1000)
    packed = groups.select(key, members, F.struct(*facts).alias("_facts"))
    hot = packed.where(frequent).select(key, F.col("_facts").alias("_hot"))
    cold = packed.where(~frequent).select(F.col(key).alias("_cold_key"), F.col("_facts").alias("_cold"))
    # Rows already served get a null key: an outer join passes them on without gathering them.
    served = rows.join(F.broadcast(hot), key, "left").withColumn(
        "_rest", F.when(F.col("_hot").isNull(), F.col(key))
    )
    scatter = F.when(F.col("_rest").isNull(), F.monotonically_increasing_id()).otherwise(0)
    joined = served.withColumn("_scatter", scatter).join(
        cold.withColumn("_zero", F.lit(0).cast("long")),
        (F.col("_rest") == F.col("_cold_key")) & (F.col("_scatter") == F.col("_zero")),
        "left",
    )
    found = F.coalesce("_hot", "_cold")
    return joined.select(*[F.col(c) for c in rows.columns], *[found[c].alias(c) for c in facts])
