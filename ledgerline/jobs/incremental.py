"""The incremental sales fact job: repeated runs over rows loaded since the last run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_work_dir
from ledgerline.sources.tables import load_tables
from ledgerline.streaming.maintained import run_increment, sales_fact


def yearly_cutoffs(spark: SparkSession, tables_dir: str) -> list[str]:
    """Run cutoffs at each new year of ``loaded_at``, the last one covering
    the newest row: the schedule of a yearly refresh over the whole history."""
    t = load_tables(spark, tables_dir)
    spans = t.sales_orders.select("loaded_at").unionByName(t.order_details.select("loaded_at"))
    bounds = spans.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    cutoffs = [f"{y}-01-01T00:00:00" for y in range(bounds["lo"].year + 1, bounds["hi"].year + 1)]
    return cutoffs + [bounds["hi"].isoformat()]


def incremental_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the sales fact table by yearly incremental runs into a new store
    and return the stored table; equals ``sales_lines`` as a multiset."""
    store = new_work_dir(spark, "incremental")
    for upto in yearly_cutoffs(spark, tables_dir):
        run_increment(spark, tables_dir, store, upto, keep_totals=False)
    return sales_fact(spark, store)
