"""Grid operations on a report: filtering, sorting, numbering and paging.

Conditions follow a data grid's filter model.  Text tests (``contains``,
``not_contains``, ``equals``, ``not_equals``, ``starts_with``, ``ends_with``)
ignore case only; number and date tests are ``eq``, ``ne``, ``lt``, ``le``,
``gt``, ``ge`` and ``in_range`` (both ends excluded); ``blank`` and
``not_blank`` apply to any type.  A null cell fails every test but ``blank``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import reliable_checkpoint


def _text(c: Column, op: str, value) -> Column:
    lc, lv = F.lower(c), F.lower(F.lit(value))
    if op == "contains":
        return lc.contains(lv)
    if op == "not_contains":
        return ~lc.contains(lv)
    if op == "equals":
        return lc == lv
    if op == "not_equals":
        return lc != lv
    if op == "starts_with":
        return lc.startswith(lv)
    if op == "ends_with":
        return lc.endswith(lv)
    raise ValueError(f"unknown text test {op}")


def condition(column: str, op: str, value=None) -> Column:
    """One grid test on ``column`` as a Spark predicate (null-rejecting)."""
    c = F.col(column)
    if op == "blank":
        return c.isNull()
    if op == "not_blank":
        return c.isNotNull()
    if op in ("contains", "not_contains", "equals", "not_equals", "starts_with", "ends_with"):
        # A null cell fails the test instead of leaving a null predicate.
        return c.isNotNull() & _text(c, op, value)
    if op == "in_range":
        low, high = value
        return c.isNotNull() & (c > F.lit(low)) & (c < F.lit(high))
    compare = {
        "eq": c.__eq__, "ne": c.__ne__, "lt": c.__lt__,
        "le": c.__le__, "gt": c.__gt__, "ge": c.__ge__,
    }
    if op not in compare:
        raise ValueError(f"unknown test {op}")
    return c.isNotNull() & compare[op](F.lit(value))


def filter_rows(
    df: DataFrame,
    conditions: Mapping[str, Sequence[tuple]],
    combine: Mapping[str, str] | None = None,
) -> DataFrame:
    """Keep rows meeting every column's conditions.

    ``conditions`` maps a column to a list of ``(op, value)`` tests, joined by
    ``or`` (or ``and`` when ``combine[column] == "and"``); columns join by AND.
    The predicate is a plain ``where``, so on a report built from tables it can
    move below the aggregation when it tests a grouping column.
    """
    combine = combine or {}
    pred = None
    for column, tests in conditions.items():
        terms = [condition(column, t[0], t[1] if len(t) > 1 else None) for t in tests]
        joined = terms[0]
        for t in terms[1:]:
            joined = (joined & t) if combine.get(column, "or") == "and" else (joined | t)
        pred = joined if pred is None else pred & joined
    return df if pred is None else df.where(pred)


def sort_columns(df: DataFrame, order: Sequence[tuple[str, str]], tiebreak: Sequence[str] | None = None) -> list[Column]:
    """Sort keys: the chosen ``(column, 'asc'|'desc')`` pairs (ascending puts nulls
    first, descending nulls last), then every other column of ``df`` ascending,
    nulls first, in report order, so that the order is total."""
    chosen = [c for c, _ in order]
    keys = [F.asc_nulls_first(c) if d == "asc" else F.desc_nulls_last(c) for c, d in order]
    rest = [c for c in (df.columns if tiebreak is None else tiebreak) if c not in chosen]
    return keys + [F.asc_nulls_first(c) for c in rest]


def sort_rows(df: DataFrame, order: Sequence[tuple[str, str]], tiebreak: Sequence[str] | None = None) -> DataFrame:
    """``df`` sorted by the chosen columns, then the tiebreak columns (see ``sort_columns``)."""
    return df.orderBy(*sort_columns(df, order, tiebreak))


def number_rows(df: DataFrame, keys: Sequence[Column], row_col: str = "row_no") -> DataFrame:
    """Sort ``df`` by ``keys`` and number the rows from 1, without a single-task window.

    The sort range-partitions the rows; the sorted result is checkpointed so
    partitions keep their content.  Each partition's row count gives its
    first number (a window over one row per partition), and rows are numbered
    by their index inside their partition.
    """
    ordered = reliable_checkpoint(df.orderBy(*keys))
    located = ordered.withColumn("_part", F.spark_partition_id()).withColumn(
        "_index", F.monotonically_increasing_id()
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = F.col("_index") - F.shiftleft(F.col("_part").cast("long"), 33)
    numbered = located.join(F.broadcast(starts), "_part").withColumn(
        row_col, (F.col("_start") + within + 1).cast("long")
    )
    return numbered.select(row_col, *df.columns)


def paginate(
    df: DataFrame,
    keys: Sequence[Column],
    page: int,
    size: int,
    row_col: str = "row_no",
    total_col: str = "total_rows",
) -> DataFrame:
    """One page (1-based) of ``df`` sorted by ``keys``, with row numbers and the
    total row count on every row.  A page beyond the end is empty.

    The rows are sorted and numbered on the cluster, so a page near the end of a
    large report costs what the first one does, and nothing passes the driver.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    numbered = number_rows(df, keys, row_col)
    rows = numbered.where(F.col(row_col).between((page - 1) * size + 1, page * size))
    return rows.withColumn(total_col, F.lit(numbered.count()).cast("long")).orderBy(row_col)
