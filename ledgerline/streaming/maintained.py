"""Keeping the sales fact and three reports up to date as rows arrive.

Two entry points feed ``facts.process_batch``:

* ``run_increment`` - a scheduled batch run that takes the rows loaded since
  the previous run (by ``loaded_at``) from the tables;
* ``start_maintenance`` - a Structured Streaming query over landing folders
  where the extract drops new ``sales_orders`` and ``order_details`` files.
  Spark's checkpoint tracks which files were consumed; the store's commit
  markers make every micro-batch apply exactly once, also after a restart.

Reports are read from the merged partial totals at any time; between
updates they reflect a prefix of the arrivals.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.plans import reports
from ledgerline.sinks.publish import publish_reports
from ledgerline.sources.tables import load_tables
from ledgerline.streaming.facts import (
    COMPACT_EVERY,
    LINE_COLUMNS,
    LINES_DDL,
    ORDER_COLUMNS,
    ORDERS_DDL,
    SALES_LINE_COLUMNS,
    appeared_customers,
    process_batch,
    stored_facts,
    stored_partials,
)
from ledgerline.streaming.store import BatchStore


def run_increment(
    spark: SparkSession,
    tables_dir: str,
    store_root: str,
    upto: str,
    compact_every: int = COMPACT_EVERY,
    keep_totals: bool = True,
) -> bool:
    """Add the rows loaded after the previous run and up to ``upto`` (an ISO
    timestamp, wall-clock).  Returns False if nothing was left to apply: no new
    rows, and no customer that held lines wait for.  The next run starts after
    the newest row read, so an ``upto`` in the future loses nothing.

    Safe to repeat: a run stopped before its commit leaves nothing visible and
    the repeated run applies the same rows once.
    """
    store = BatchStore(spark, store_root)
    done = store.commits()
    previous = done[-1].cutoff if done else None
    batch = done[-1].batch + 1 if done else 1
    window = F.col("loaded_at") <= F.lit(upto).cast("timestamp_ntz")
    if previous is not None:
        window = window & (F.col("loaded_at") > F.lit(previous).cast("timestamp_ntz"))
    t = load_tables(spark, tables_dir)
    orders, lines = t.sales_orders.where(window), t.order_details.where(window)
    newest = orders.select("loaded_at").union(lines.select("loaded_at")).agg(F.max("loaded_at")).first()[0]
    if newest is None and appeared_customers(store, done[-1:], t.customers).isEmpty():
        return False
    return process_batch(
        store,
        batch,
        orders,
        lines,
        lambda: load_tables(spark, tables_dir),
        cutoff=newest.isoformat() if newest else previous,
        compact_every=compact_every,
        keep_totals=keep_totals,
    )


def sales_fact(spark: SparkSession, store_root: str) -> DataFrame:
    """The maintained sales fact table (``sales_lines`` columns)."""
    return stored_facts(BatchStore(spark, store_root)).select(*SALES_LINE_COLUMNS)


def sales_by_country(spark: SparkSession, store_root: str, year: int = reports.YEAR) -> DataFrame:
    totals = stored_partials(BatchStore(spark, store_root), "country_year")
    return reports.order_by_last_year(reports.country_sales_from_totals(totals, year), "country", [year])


def customer_sales_by_year(spark: SparkSession, store_root: str, years: Sequence[int] = reports.YEARS) -> DataFrame:
    totals = stored_partials(BatchStore(spark, store_root), "name_year")
    return reports.order_by_last_year(reports.customer_sales_from_totals(totals, years), "customer_name", years)


def orders_report(spark: SparkSession, store_root: str) -> DataFrame:
    groups = stored_partials(BatchStore(spark, store_root), "order_groups")
    return reports.as_doubles(reports.orders_report_from_billed(groups), reports.AMOUNTS)


REPORTS = {
    "sales_by_country": sales_by_country,
    "customer_sales_by_year": customer_sales_by_year,
    "orders_report": orders_report,
}


def store_root(state_root: str) -> str:
    """The store folder of a streaming maintenance started at ``state_root``."""
    return f"{state_root}/store"


def publish_current(spark: SparkSession, state_root: str, publish_root: str, publish: Sequence[str]) -> DataFrame:
    """Publish the named reports as a new version, as they stand after the last
    applied micro-batch (see ``sinks.publish``)."""
    current = {name: REPORTS[name](spark, store_root(state_root)) for name in publish}
    return publish_reports(spark, current, publish_root, fmt="json")


def landed_files(spark: SparkSession, schema: StructType | str, files_per_batch: int | None) -> DataStreamReader:
    """Reader of a landing folder's Parquet files, all new ones at once if
    ``files_per_batch`` is None."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


def _arrivals(spark: SparkSession, orders_dir: str, lines_dir: str, files_per_batch: int | None) -> DataFrame:
    """Both landing folders as one stream of tagged rows."""
    orders_schema = StructType.fromDDL(ORDERS_DDL)
    lines_schema = StructType.fromDDL(LINES_DDL)

    all_fields = {f.name: f.dataType for f in list(orders_schema.fields) + list(lines_schema.fields)}

    def tagged(df, kind, schema):
        own = {f.name for f in schema.fields}
        cols = [F.col(c) if c in own else F.lit(None).cast(t).alias(c) for c, t in all_fields.items()]
        return df.select(F.lit(kind).alias("kind"), *cols)

    return tagged(landed_files(spark, orders_schema, files_per_batch).parquet(orders_dir), "order", orders_schema).unionByName(
        tagged(landed_files(spark, lines_schema, files_per_batch).parquet(lines_dir), "line", lines_schema)
    )


def start_maintenance(
    spark: SparkSession,
    orders_dir: str,
    lines_dir: str,
    tables_dir: str,
    state_root: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = COMPACT_EVERY,
    publish_root: str | None = None,
    publish: Sequence[str] = ("sales_by_country", "customer_sales_by_year"),
    publish_seconds: float = 0,
) -> StreamingQuery:
    """Start the streaming maintenance of the sales fact and report totals.

    ``orders_dir`` and ``lines_dir`` are landing folders of Parquet files with
    the declared ``sales_orders`` / ``order_details`` columns; customers,
    employees, shippers and products are re-read from ``tables_dir`` in every
    micro-batch.  State lives under ``state_root`` (store and checkpoint).
    A micro-batch takes up to ``files_per_batch`` files of each folder, or all
    that have landed (None): each may look lines up among all orders so far, so
    a large backlog is best taken in few.
    With ``publish_root``, the reports named in ``publish`` are published as
    a new version after an applied micro-batch (see ``sinks.publish``), but not
    before ``publish_seconds`` have passed since the last time: a publication
    writes whole reports, however few rows arrived.  ``publish_current`` brings
    the published copies up to the last batch once the stream is idle or done.
    """
    store = BatchStore(spark, store_root(state_root))
    published_at = float("-inf")

    def apply(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal published_at
        session = batch_df.sparkSession
        process_batch(
            store,
            batch_id,
            batch_df.where(F.col("kind") == "order").select(*ORDER_COLUMNS),
            batch_df.where(F.col("kind") == "line").select(*LINE_COLUMNS),
            lambda: load_tables(session, tables_dir),
            compact_every=compact_every,
        )
        # Also for a batch that was applied before: a stop may have come before its publish.
        if publish_root and time.monotonic() - published_at >= publish_seconds:
            publish_current(session, state_root, publish_root, publish)
            published_at = time.monotonic()

    writer = (
        _arrivals(spark, orders_dir, lines_dir, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{state_root}/checkpoint")
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
