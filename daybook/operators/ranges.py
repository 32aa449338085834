"""Ranks and running sums within large groups, without one task per group.

The values of a group are counted first, so equal ones take one row however many rows hold them.
Then they fall into ranges a few per cent wide. What stands above a range follows from the totals of
the ranges, of which a group has few thousand at most; only the values within one range are sorted.
A value's range depends on nothing but the value, so every part of a plan agrees on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_DOUBLING = 32


def value_range(value: Column) -> Column:
    """The number of the range a value lies in; higher values never have lower numbers."""
    size = F.log2(F.abs(value).cast("double") + 1) * RANGES_PER_DOUBLING
    return (F.signum(value.cast("double")) * F.floor(size)).cast("int")


def same_group(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """The condition that both rows belong to one group; NULL keys form a group like others."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys], F.lit(True))


def counted_values(rows: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """One row per ``by`` group and value of ``measure``, with its ``ties`` and its ``range``."""
    counted = rows.groupBy(*by, measure).agg(F.count(F.lit(1)).alias("ties"))
    return counted.withColumn("range", value_range(F.col(measure)))


def ranked_by_range(rows: DataFrame, by: Sequence[str], measure: str, name: str, dense: bool = False) -> DataFrame:
    """Adds ``name``: the rank of ``measure``, largest first and NULL above all, in its ``by`` group.

    Equal values share a rank; ``dense`` decides whether the next rank skips.
    """
    values = counted_values(rows.select(*by, measure), by, measure)
    weight = F.lit(1) if dense else F.col("ties")
    sizes = values.groupBy(*by, "range").agg(F.sum(weight).alias("_size"))
    above = Window.partitionBy(*by).orderBy(F.desc_nulls_first("range")).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*by, "range", F.coalesce(F.sum("_size").over(above), F.lit(0)).alias("_above"))
    within = Window.partitionBy(*by, "range").orderBy(F.desc_nulls_first(measure)).rowsBetween(Window.unboundedPreceding, -1)
    placed = values.withColumn("_within", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    ranks = placed.join(starts, same_group(placed, starts, [*by, "range"])).select(
        *[placed[k].alias(f"_{k}") for k in (*by, measure)], (F.col("_above") + F.col("_within") + 1).cast("int").alias(name)
    )
    matches = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(ranks[f"_{k}"]) for k in (*by, measure)])
    return rows.join(ranks, matches).select(*[rows[c] for c in rows.columns], name)


def fewest_reaching(rows: DataFrame, by: Sequence[str], measure: str, numerator: int, denominator: int) -> DataFrame:
    """Per ``by`` group, how few of its greatest values add up to a share of their sum.

    Returns the group's number of values (``members``), their exact sum (``total``) and ``fewest``,
    the smallest number of greatest values whose sum is at least ``numerator / denominator`` of the
    total. NULL values are left out; ``fewest`` is NULL if no number of values is enough. ``measure``
    is a decimal with two places. Only the range in which the share is reached gets sorted.
    """
    value = F.col(measure)
    values = counted_values(rows.select(*by, measure), by, measure)
    known = values.where(value.isNotNull())
    exact = (value * 100).cast("decimal(28,0)")
    sums = values.groupBy(*by, "range").agg(
        F.sum(F.when(value.isNotNull(), F.col("ties"))).alias("_members"),
        F.sum(exact * F.col("ties")).cast("decimal(34,0)").alias("_sum"),
        F.sum(F.greatest(exact, F.lit(0)) * F.col("ties")).cast("decimal(34,0)").alias("_gain"),
        F.max(exact).alias("_most"),
    )
    group = Window.partitionBy(*by)
    above = group.orderBy(F.desc_nulls_first("range")).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(34,0)")
    ranges = sums.select(
        *by,
        "range",
        F.coalesce(F.sum("_members").over(above), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_sum").over(above), zero).cast("decimal(34,0)").alias("_sum_before"),
        F.sum("_members").over(group).alias("_all"),
        F.sum("_sum").over(group).cast("decimal(34,0)").alias("_total"),
        F.when(F.col("_most") < 0, F.col("_most")).otherwise(F.col("_gain")).alias("_rise"),
    )
    goal = F.col("_total") * numerator
    reached = (F.col("_sum_before") + F.col("_rise")) * denominator >= goal
    groups = ranges.groupBy(*by).agg(
        F.coalesce(F.max("_all"), F.lit(0)).alias("members"),
        F.max("_total").alias("_total"),
        F.max(F.when(reached, F.struct("range", "_before", "_sum_before"))).alias("_where"),
    )
    lookup = groups.select(*[F.col(k).alias(f"_{k}") for k in by], "_total", "_where.*").withColumnRenamed("range", "_range")
    matches = reduce(lambda a, b: a & b, [known[k].eqNullSafe(lookup[f"_{k}"]) for k in by], known["range"] == lookup["_range"])
    crossed = known.join(lookup, matches)
    higher = Window.partitionBy(*by).orderBy(F.desc(measure)).rowsBetween(Window.unboundedPreceding, -1)
    inside = crossed.select(
        *by,
        "ties",
        exact.alias("_value"),
        (F.col("_before") + F.coalesce(F.sum("ties").over(higher), F.lit(0))).alias("_before"),
        (goal - (F.col("_sum_before") + F.coalesce(F.sum(exact * F.col("ties")).over(higher), zero)) * denominator).alias("_missing"),
    )
    step = F.col("_value") * denominator
    needed = F.when((F.col("_missing") <= step) | (step <= 0), F.lit(1)).otherwise(F.ceil(F.col("_missing") / step))
    enough = (needed <= F.col("ties")) & (needed * step >= F.col("_missing"))
    fewest = inside.withColumn("_needed", needed).where(enough).groupBy(*by).agg(F.min(F.col("_before") + F.col("_needed")).alias("fewest"))
    total = (F.col("_total") / 100).cast("decimal(28,2)").alias("total")
    return groups.join(fewest, same_group(groups, fewest, by), "left").select(
        *[groups[k] for k in by], "members", total, F.col("fewest").cast("bigint").alias("fewest")
    )
