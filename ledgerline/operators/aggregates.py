"""Aggregations used by the reports: yearly conditional sums, billing totals,
list numbering and the side-by-side pivot of lists."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_sum(year, value, y: int) -> Column:
    """Sum of ``value`` over rows of year ``y``; rows of other years add 0.

    The year test sits inside the sum, not in a filter, so a group without
    sales in ``y`` still appears, with 0.  Nulls in ``y`` are skipped.
    """
    return F.sum(F.when(_c(year) == y, _c(value)).otherwise(F.lit(0)))


def sum_by_year(
    df: DataFrame,
    keys: Sequence[str],
    year,
    value,
    years: Sequence[int],
    prefix: str = "sales_",
) -> DataFrame:
    """One row per ``keys`` group with a ``<prefix><year>`` sum for each year."""
    aggs = [year_sum(year, value, y).alias(f"{prefix}{y}") for y in years]
    return df.groupBy(*keys).agg(*aggs)


def billable_totals(
    df: DataFrame,
    keys: Sequence[str],
    charge: str = "freight",
    amount: str = "net",
) -> DataFrame:
    """Per group: the largest header charge (billed once), the sum of line
    amounts, and their total.  The sum is narrowed to decimal(37,7) before
    the addition so the total keeps all seven decimals."""
    return (
        df.groupBy(*keys)
        .agg(F.max(charge).alias("charge_max"), F.sum(amount).alias("amount_sum"))
        .withColumn("billable", F.col("amount_sum").cast("decimal(37,7)") + F.col("charge_max"))
    )


def positions_in_lists(
    df: DataFrame,
    list_key: str | Sequence[str],
    item: str,
    position: str = "position",
) -> DataFrame:
    """Number the items of each list from 1 in ascending binary order, nulls first.

    ``df`` holds one row per list entry; equal items in one list are repeats
    and each gets its own position.  Entries are first counted per
    ``(list_key, item)``, so the window only sees distinct items of a list,
    and the positions are then expanded back with ``sequence``.
    """
    keys = [list_key] if isinstance(list_key, str) else list(list_key)
    counted = df.groupBy(*keys, item).agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy(*keys).orderBy(F.asc_nulls_first(item)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ends = counted.withColumn("_end", F.sum("_copies").over(w))
    return ends.select(
        *keys,
        F.explode(
            F.sequence((F.col("_end") - F.col("_copies") + 1).cast("int"), F.col("_end").cast("int"))
        ).alias(position),
        item,
    )


def column_name_for(value: str, prefix: str = "") -> str:
    """A column name for a key value: lower case, each run of characters other
    than letters and digits turned into ``_``, outer ``_`` removed."""
    slug = re.sub(r"[^0-9a-z]+", "_", value.lower()).strip("_")
    return f"{prefix}{slug}"


def pivot_lists(
    df: DataFrame,
    position: str,
    key: str,
    value: str,
    keys: Sequence[str],
    prefix: str = "",
    pad: str = "",
) -> DataFrame:
    """Lay lists side by side: one row per position, one column per listed key.

    Every position that occurs in ``df`` gives a row, also one reached only by
    keys that are not listed (it is then all ``pad``).  A missing or null cell
    becomes ``pad``.  Rows come in position order.
    """
    names = [column_name_for(k, prefix) for k in keys]
    if len(set(names)) != len(names):
        raise ValueError(f"listed keys give clashing column names: {names}")
    if not keys:
        return df.select(position).distinct().orderBy(position)
    wide = df.groupBy(position).pivot(key, list(keys)).agg(F.first(value, ignorenulls=True))
    cols = [F.coalesce(F.col(f"`{k}`").cast(T.StringType()), F.lit(pad)).alias(n) for k, n in zip(keys, names)]
    return wide.orderBy(position).select(position, *cols)
