"""Relational building blocks shared by the reports.

Each function returns a lazy DataFrame. They are written so that Catalyst can plan them well at
any size: aggregates combine map-side before the shuffle, and per-group limits use
``row_number``/``rank`` filters that Spark turns into a partial ``WindowGroupLimit`` before the
exchange, so a hot group never ships more than ``k`` rows per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


_FIXED_WIDTH = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def _unique(names: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(names))


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int,
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, numbered 1..k in ``position``.

    ``order`` must break every tie (end it with a key) so the result is deterministic. An empty
    ``by`` gives a global top-k, planned as a single ordered limit.
    """
    if not by:
        top = df.orderBy(*order).limit(k)
        # At most k rows remain, so one window over them is cheap.
        return top.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def rank_within(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    name: str,
    dense: bool = False,
    nulls_first: bool = True,
) -> DataFrame:
    """Adds ``name``: the rank of ``measure`` (largest first) within each ``by`` group.

    Ties share a rank; ``dense`` decides whether the next rank skips. With ``nulls_first`` a
    NULL measure ranks above every number (as in PostgreSQL's descending order).
    """
    order = F.desc_nulls_first(measure) if nulls_first else F.desc_nulls_last(measure)
    fn = F.dense_rank() if dense else F.rank()
    return df.withColumn(name, fn.over(Window.partitionBy(*by).orderBy(order)))


def leaders(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    dense: bool = False,
    nulls_first: bool = True,
) -> DataFrame:
    """Rows holding the greatest ``measure`` of their ``by`` group, every tie kept.

    A ``rank = 1`` filter, which Spark evaluates as a per-partition group limit before the
    shuffle and again after it.
    """
    ranked = rank_within(df, by, measure, "_rank", dense=dense, nulls_first=nulls_first)
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest ``order`` tuple.

    Done as one aggregate of ``max(struct(order..., values...))``, which reduces each input
    partition to one row per key before the shuffle. ``order`` must be unique within a key.
    When ``order`` is one column and every value is fixed-width, each value is taken with
    ``max_by`` instead, which Spark runs as a hash aggregate rather than a sort-based one.
    """
    fields = _unique([*order, *values])
    if len(order) == 1 and all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in fields):
        by = F.col(order[0])
        picked = [F.max(by).alias(order[0])] + [
            F.max_by(c, by).alias(c) for c in fields if c != order[0] and c not in keys
        ]
        return df.groupBy(*keys).agg(*picked).select(
            *keys, *[c for c in fields if c not in keys]
        )
    packed = F.max(F.struct(*[F.col(c) for c in fields])).alias("_latest")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in fields if c not in keys]
    )


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    priority: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the smallest ``priority`` tuple.

    The deterministic form of "drop duplicates, keeping the first": the caller names what
    "first" means. One ``min(struct(...))`` aggregate that combines map-side.
    """
    packed = F.min(F.struct(*[F.col(c) for c in _unique([*priority, *values])])).alias("_first")
    return df.groupBy(*keys).agg(packed).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in values if c not in keys]
    )


def ordered_string_agg(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    label: str,
    separator: str = ", ",
    name: str = "labels",
) -> DataFrame:
    """Per ``by`` group, the ``label`` values joined by ``separator`` in ascending ``order``.

    Collects whole groups, so use it on groups with a known small bound (e.g. after a top-k).
    """
    collected = F.array_sort(F.collect_list(F.struct(F.col(order), F.col(label))))
    return df.groupBy(*by).agg(
        F.array_join(F.transform(collected, lambda x: x[label]), separator).alias(name)
    )


def key_violations(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values held by more than one row, or with a NULL part, and how many rows hold them."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where((F.col(count_name) > 1) | any_null)
    )


def sort_nulls_last(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort on ``cols`` with NULLs last, the order the reports are printed in."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])
