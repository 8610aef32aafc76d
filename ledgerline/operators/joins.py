"""Join helpers: broadcast only behind a size check, lookup joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (employees, shippers, products), lookups and top-n sets stay
# far below this; at a few hundred bytes per row the broadcast stays in the
# tens of megabytes.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap when the
    side turns out large.  Beyond the bound the DataFrame is returned as is and
    the join shuffles; adaptive execution may still pick a broadcast at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_each_if_small(*dfs: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[DataFrame]:
    """``broadcast_if_small`` for several sides at once, checked in one job.

    Each side contributes at most ``max_rows + 1`` rows to the count, so the
    check stays bounded however large a side turns out.
    """
    if not dfs:
        return []
    probes = [df.limit(max_rows + 1).select(F.lit(i).alias("_side")) for i, df in enumerate(dfs)]
    union = probes[0]
    for probe in probes[1:]:
        union = union.unionByName(probe)
    counts = {r["_side"]: r["count"] for r in union.groupBy("_side").count().collect()}
    return [F.broadcast(df) if counts.get(i, 0) <= max_rows else df for i, df in enumerate(dfs)]


def lookup_enrich(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    key: str = "name",
    value: str = "image",
    alias: str = "flag",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``alias`` = the lookup value whose key equals ``df[on]`` exactly.

    Every row of ``df`` stays once: the lookup has one row per key, and an
    unmatched or null key gives null.
    """
    small = lookup.select(F.col(key).alias("_lookup_key"), F.col(value).alias(alias))
    small = broadcast_if_small(small, max_rows)
    return df.join(small, df[on] == small["_lookup_key"], "left").drop("_lookup_key")


def lookup_filter(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    key: str = "name",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Keep rows of ``df`` whose ``on`` equals some lookup key, each once."""
    small = broadcast_if_small(lookup.select(F.col(key).alias("_lookup_key")), max_rows)
    return df.join(small, df[on] == small["_lookup_key"], "left_semi")


def lookup_miss(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    key: str = "name",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Rows of ``df`` whose ``on`` equals no lookup key (null keys included)."""
    small = broadcast_if_small(lookup.select(F.col(key).alias("_lookup_key")), max_rows)
    return df.join(small, df[on] == small["_lookup_key"], "left_anti")
