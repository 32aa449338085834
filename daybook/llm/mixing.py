"""Mixing sources to target weights with Pareto order sampling.

Every document first gets the whole copies its source's target allows for certain. What is left is
sampled without replacement: documents are ranked by random odds divided by their inclusion odds,
and the lowest ranks are taken until the source's words are used up. Longer documents have higher
inclusion odds, as they fill training sequences with fewer breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.common import checkpointed, text_key, whole_text, word_count
from daybook.sources.tables import read_table

# Weights of the sources in code point order, null last; they repeat from the start.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
# A target stops at so many times its source's size.
MOST_REPEATS = 3.0
# Documents of so many words have the odds of their source; the odds of longer ones rise to twice that.
USUAL_WORDS = 300
SEED = 20240430
# Rank ranges of a source; only the one that the cut falls into is sorted.
RANGES = 4096


def source_targets(sized: DataFrame, weights=SOURCE_WEIGHTS, share: float = 1.0, most: float = MOST_REPEATS) -> DataFrame:
    """Per source its ``source_size`` and the ``target`` words the mix should take from it.

    ``share`` of all words is split by weight. Where that exceeds ``most`` times a source's size,
    the excess goes to the others by weight, until no target is above. Sources are filled in the
    order in which they reach their limit; this table has one row for each source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = sources.select("*", weight.alias("weight"), (most * F.col("source_size")).alias("limit"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = weighed.select("*", (left / F.sum("weight").over(after)).alias("level"))
    # The first source whose equal share stays within its limit sets the level for all after it.
    fits = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    final = level.select("*", fits.over(everything)["level"].alias("final"))
    target = F.least(F.col("limit"), F.coalesce(F.col("final") * F.col("weight"), F.col("limit")))
    return final.select("source", "source_size", target.alias("target"))


def pareto_rank(uniform: Column, inclusion: Column) -> Column:
    """Random odds divided by inclusion odds, mapped to 0..1 without changing their order."""
    odds = uniform / (1 - uniform) / (inclusion / (1 - inclusion))
    return F.when(inclusion <= 0, 1.0).when(inclusion >= 1, 0.0).otherwise(odds / (1 + odds))


def document_sizes(documents: DataFrame) -> DataFrame:
    """doc_id, text_key, source, size in words and ``preference`` of each document, stored."""
    sized = documents.select("doc_id", text_key().alias("text_key"), "source", word_count(whole_text()).alias("size"))
    return checkpointed(sized.withColumn("preference", 2 * F.col("size") / (F.col("size") + USUAL_WORDS)))


def take_copies(sized: DataFrame, targets: DataFrame, most: float = MOST_REPEATS, seed: int = SEED) -> DataFrame:
    """``sized`` with source_size, target and ``copies``: how often the mix takes each row.

    ``sized`` has doc_id, text_key, source, size and, optionally, ``preference``, which scales the chance
    of a document to be taken once more. The cut is the rank at which the words taken come nearest to
    the target. Draws depend on doc_id, or else the text, and seed alone, so reruns agree.
    """
    preference = F.col("preference") if "preference" in sized.columns else F.lit(1.0)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed), "text_key"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    facts = targets.withColumnsRenamed({"source": "_source"})
    rows = sized.join(F.broadcast(facts) if _few(targets) else facts, F.col("source").eqNullSafe(F.col("_source")))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    certain = F.least(F.floor(ratio + 1e-12), F.lit(int(most)))
    rest = F.greatest(ratio - certain, F.lit(0.0))
    ranked = rows.select(
        *sized.columns,
        "source_size",
        "target",
        certain.cast("int").alias("_certain"),
        (F.col("target") - certain * F.col("source_size")).alias("_wanted"),
        F.when(certain >= most, 1.0).otherwise(pareto_rank(uniform, F.least(rest * preference, F.lit(0.999)))).alias("_rank"),
    ).withColumn("_range", F.least(F.floor(F.col("_rank") * RANGES), F.lit(RANGES - 1)))

    ranges = ranked.groupBy("source", "_range").agg(F.sum("size").alias("words"), F.first("_wanted").alias("_wanted"))
    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("_range"))
    cut = (
        ranges.select("source", "_range", "_wanted", (up_to - F.col("words")).alias("_before"), up_to.alias("upto"))
        .where((F.col("_before") < F.col("_wanted")) & (F.col("upto") >= F.col("_wanted")))
        .groupBy(F.col("source").alias("_cut_source"))
        .agg(F.min(F.struct("_range", "_before")).alias("_cut"))
    )
    placed = ranked.join(F.broadcast(cut) if _few(targets) else cut, F.col("source").eqNullSafe(F.col("_cut_source")), "left")
    near = placed.where(F.col("_range") == F.col("_cut._range"))
    order = Window.partitionBy("source").orderBy("_rank", "doc_id", "text_key")
    taken = F.col("_cut._before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # A row that crosses the target is taken if that ends nearer to it than stopping before.
    near = near.withColumn("_extra", (taken - F.col("size") / 2.0 <= F.col("_wanted")).cast("int"))
    far = placed.where(~F.col("_range").eqNullSafe(F.col("_cut._range"))).withColumn(
        "_extra", F.coalesce((F.col("_range") < F.col("_cut._range")).cast("int"), F.lit(0))
    )
    return near.unionByName(far).select(
        *sized.columns, "source_size", "target", (F.col("_certain") + F.col("_extra")).alias("copies")
    )


def _few(targets: DataFrame, most: int = 100_000) -> bool:
    """Whether the table of sources is small enough to broadcast."""
    return targets.count() <= most


def mix(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id, size, source_size, target and taken words.

    Sizes are numbers of words; null texts have none. A null source is a source of its own. Rows
    without words take nothing, and an empty table gives no rows.
    """
    sized = document_sizes(documents)
    mixed = take_copies(sized, checkpointed(source_targets(sized)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` as the mix takes them: each row as many times as it has copies.

    Rows with the same doc_id, or none, are told apart by their text.
    """
    sized = document_sizes(documents)
    copies = take_copies(sized, checkpointed(source_targets(sized))).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.max("copies").alias("_copies"))
    keyed = documents.select(F.struct("*").alias("row"), "doc_id", text_key().alias("text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    taken = keyed.join(copies.where("_copies > 0"), same)
    return taken.select("row", F.explode(F.sequence(F.lit(1), "_copies"))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each stored document a mix of the sources by weight takes."""
    return mix(read_table(spark, tables_dir, "documents"))
