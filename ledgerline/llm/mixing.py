"""Mixing sources to target token weights by entropy balancing.

Each source gets a word target.  Among all ways to weigh its documents that
meet the target, entropy balancing takes the one closest to equal rates: a
document's rate is ``exp(multiplier * size)``, held below the repeat limit.  The
multipliers solve a convex dual by Newton steps over all sources at once, and
the rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.browse import number_rows
from ledgerline.session import new_work_dir, reliable_checkpoint
from ledgerline.sinks.files import write_table

_WORDS = r"[^\x20\x09-\x0D]+"
_RUN = 10_000
_STEPS = 60


def word_count(text: Column) -> Column:
    """Words parted by ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """``(source, source_size, target)`` from each source's size.

    Weights repeat over the sources in code-point order, null last.  Targets
    add up to ``share`` of all sizes; none is above ``repeats`` times its
    source's size, and what that cuts off goes to the others by weight.
    """
    numbered = number_rows(sizes, [F.asc_nulls_last("source")], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = reliable_checkpoint(numbered.select("source", "source_size", weight.cast("double").alias("weight")))
    most = repeats * F.col("source_size")
    level = 0.0
    while True:  # each pass caps at least one more source, or is the last
        full = most <= level * F.col("weight")
        total, capped, open_weight = rows.agg(
            F.sum("source_size"), F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        higher = (share * total - capped) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-12):
            return rows.select("source", "source_size", F.least(most, F.col("weight") * level).alias("target"))
        level = higher


def balanced_rates(sizes: DataFrame, targets: DataFrame, repeats: float, tolerance: float = 1e-7) -> DataFrame:
    """``(source, multiplier, scale)`` such that the rates ``exp(multiplier * size
    / scale)``, at most ``repeats``, give each source its target words.

    ``sizes`` has one row per source and document size with its ``documents``,
    so a step reads that table and not the documents.  Newton steps that leave
    the known bounds of a multiplier are replaced by halving them.
    """
    largest = sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("documents")) / F.sum("documents")).alias("scale"))
    state = targets.join(largest, F.equal_null(targets["source"], largest["source"])).drop(largest["source"])
    state = state.where("source_size > 0").select(
        "source", "target", "scale", F.lit(0.0).alias("multiplier"), F.lit(-1e6).alias("low"), F.lit(1e6).alias("high"),
        (F.col("target") >= repeats * F.col("source_size") * (1 - 1e-12)).alias("full"), F.lit(False).alias("met"),
    )
    state = reliable_checkpoint(state)
    x = F.col("size") / F.col("scale")
    rate = F.exp(F.least(F.col("multiplier") * x, F.lit(700.0)))
    words = F.col("size") * F.col("documents")
    for _ in range(_STEPS):
        moments = (
            state.where("not full and not met")
            .withColumnRenamed("source", "own")
            .join(sizes, F.equal_null("own", "source"))
            .groupBy("source")
            .agg(
                F.sum(words * F.least(rate, F.lit(repeats))).alias("taken"),
                F.sum(F.when(rate < repeats, words * x * rate).otherwise(0.0)).alias("slope"),
            )
            .withColumnRenamed("source", "own")
        )
        over = F.col("taken") > F.col("target")
        # Newton's step on the logarithm: exact for documents of one size.
        step = F.col("multiplier") - F.log(F.col("taken") / F.col("target")) * F.col("taken") / F.col("slope")
        low, high = F.when(over, F.col("low")).otherwise(F.col("multiplier")), F.when(over, F.col("multiplier")).otherwise(F.col("high"))
        moved = state.join(moments, F.equal_null("source", "own"), "left").select(
            "source", "target", "scale", "full", "multiplier", "taken",
            F.when((step > low) & (step < high), step).otherwise((low + high) / 2).alias("step"),
            F.coalesce(low, "low").alias("low"), F.coalesce(high, "high").alias("high"),
            (F.col("met") | F.coalesce(F.abs(F.col("taken") - F.col("target")) <= tolerance * F.col("target"), F.lit(False))).alias("met"),
        )
        state = reliable_checkpoint(
            moved.withColumn("multiplier", F.when(F.col("met") | F.col("taken").isNull(), F.col("multiplier")).otherwise(F.col("step"))).drop("step", "taken")
        )
        if state.where("not full and not met").isEmpty():
            break
    else:
        raise RuntimeError(f"the rates of some sources did not reach their targets in {_STEPS} steps")
    return state.select("source", "scale", F.when(F.col("full"), F.lit(float("inf"))).otherwise(F.col("multiplier")).alias("multiplier"))


def _round_down_the_sizes(cells: pd.DataFrame) -> pd.DataFrame:
    """Copies for each size of one source, largest first; what rounding leaves over
    is made up by the smaller sizes that follow."""
    cells = cells.sort_values("size", ascending=False)
    due, copies = 0.0, []
    for size, documents, rate, repeats in zip(cells["size"], cells["documents"], cells["rate"], cells["repeats"]):
        due += size * documents * rate
        taken = min(max(round(due / size), 0), int(repeats) * documents)
        due -= size * taken
        copies.append(taken)
    return cells[["source", "size", "documents"]].assign(copies=copies)


def mix_sources(
    df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    repeats: int = 2,
) -> DataFrame:
    """One row per row of ``df``: its id, ``size`` in words, ``source_size``,
    ``target`` (its source's), ``copies`` the mix takes of it and ``taken`` words.

    See ``source_targets`` for the targets.  Null is a source of its own, a
    null text has size 0 and is never copied, a source without words has
    target 0.  Which documents of one size are repeated depends only on their
    ids.  An empty table gives an empty result; other columns are not read.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    rows = write_table(rows, new_work_dir(spark, "word-counts"))
    sizes = reliable_checkpoint(rows.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")))
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = reliable_checkpoint(source_targets(totals, weights, share, repeats))
    rates = balanced_rates(sizes.where("size > 0"), targets, repeats).withColumnRenamed("source", "own")

    rate = F.least(F.exp(F.col("multiplier") * F.col("size") / F.col("scale")), F.lit(float(repeats)))
    cells = sizes.where("size > 0").join(rates, F.equal_null("source", "own")).select(
        "source", "size", "documents", rate.alias("rate"), F.lit(repeats).alias("repeats")
    )
    kind = rows.schema["source"].dataType.simpleString()
    # One group is the distinct document sizes of a source, not its documents.
    cells = cells.groupBy("source").applyInPandas(_round_down_the_sizes, f"source {kind}, size long, documents long, copies long")
    cells = cells.withColumnsRenamed({"source": "own", "size": "own_size"})

    # Copies are dealt evenly along the ids' hash order, in runs of bounded length.
    # Documents without words are in none, however many a source has.
    wordless = rows.where("size = 0").withColumn("copies", F.lit(0).cast("long"))
    placed = rows.where("size > 0").join(cells, F.equal_null("source", "own") & (F.col("size") == F.col("own_size")))
    order = F.xxhash64("id", F.lit("mix"))
    placed = placed.withColumn("run", F.pmod(F.xxhash64("id", F.lit("run")), F.ceil(F.col("documents") / _RUN)))
    at = F.row_number().over(Window.partitionBy("source", "size", "run").orderBy(order, "id"))
    each = F.col("copies") / F.col("documents")
    dealt = placed.withColumn("at", at).withColumn(
        "copies", (F.floor(F.col("at") * each + 1e-9) - F.floor((F.col("at") - 1) * each + 1e-9)).cast("long")
    )
    dealt = dealt.select(*wordless.columns).union(wordless)
    targets = targets.withColumnRenamed("source", "own_source")
    return dealt.join(targets, F.equal_null("source", "own_source")).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )
