"""Alerts for customers who have been silent for longer than ever before.

Orders arrive as a stream, late ones included.  Every micro-batch moves the
clock to the newest order date seen, works out which alerts hold now, and stores
what changed: alerts raised, closed by a new order, corrected or withdrawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.tables import load_tables
from ledgerline.streaming.maintained import landed_files
from ledgerline.streaming.store import BatchStore

DAYS_DDL = "custid bigint, orderdate date"
ALERTS_DDL = "custid bigint, silent_since date, longest_gap int, alert_date date, returned_on date"
_KEY = ["custid", "silent_since"]
_CHANGES_DDL = f"{ALERTS_DDL}, withdrawn boolean"


def overdue_alerts(orders: DataFrame, today: Column) -> DataFrame:
    """The alerts that ``(custid, orderdate)`` rows give on the day ``today``.

    From a customer's second order day on, a silence that outlasts all earlier
    ones raises an alert on the day it does.  ``returned_on`` is the next order
    day, null while the silence lasts.  Days are made distinct before the
    window, so a key account has one row per day of the history at most.
    """
    along = Window.partitionBy("custid").orderBy("orderdate")
    gap = F.date_diff("orderdate", F.lag("orderdate").over(along))
    days = orders.select("custid", "orderdate").where("orderdate is not null").distinct()
    days = days.withColumn("gap", gap).withColumn("returned_on", F.lead("orderdate").over(along))
    days = days.withColumn("longest_gap", F.max("gap").over(along))
    silence = F.date_diff(F.coalesce("returned_on", today), "orderdate")
    return days.where(silence > F.col("longest_gap")).select(
        "custid", F.col("orderdate").alias("silent_since"), "longest_gap",
        F.date_add("orderdate", F.col("longest_gap") + 1).alias("alert_date"), "returned_on",
    )


def current_alerts(store: BatchStore) -> DataFrame:
    """The alerts that hold after the last committed batch."""
    changes = store.read("alerts", f"{_CHANGES_DDL}, batch int", store.commits())
    last = changes.groupBy(*_KEY).agg(F.max_by(F.struct("longest_gap", "alert_date", "returned_on", "withdrawn"), "batch").alias("a"))
    return last.where("not a.withdrawn").select(*_KEY, "a.longest_gap", "a.alert_date", "a.returned_on")


def update_alerts(store: BatchStore, batch: int, orders: DataFrame, customers: DataFrame) -> None:
    """Apply one batch of arrived orders; a batch applied before is skipped.

    Only orders of ``customers`` raise alerts, but every order moves the clock.
    The stored history is one row per customer and order day of each batch.
    """
    commits = store.commits()
    if any(c.batch == batch for c in commits):
        return
    attempt = store.new_attempt()
    orders.select("custid", "orderdate").distinct().write.parquet(store.path("days", batch, attempt))
    history = store.read("days", DAYS_DDL, commits, (batch, attempt))
    today = history.select(F.max("orderdate")).first()[0]

    # Dealt out by customer once, for the join, the distinct days and the window alike.
    history = history.repartition("custid")
    now = overdue_alerts(history.join(customers.select("custid"), "custid", "left_semi"), F.lit(today).cast("date"))
    values = ["longest_gap", "alert_date", "returned_on"]
    both = now.select(*_KEY, F.struct(*values).alias("new")).join(
        current_alerts(store).select(*_KEY, F.struct(*values).alias("old")), _KEY, "full"
    )
    changed = both.where(~F.col("new").eqNullSafe(F.col("old"))).select(*_KEY, "new.*", F.col("new").isNull().alias("withdrawn"))
    changed.write.parquet(store.path("alerts", batch, attempt))
    store.commit(batch, attempt, cutoff=str(today))


def start_alerts(
    spark: SparkSession, orders_dir: str, tables_dir: str, state_root: str, files_per_batch: int | None = 1, processing_time: str | None = None
) -> StreamingQuery:
    """Keep the alerts under ``state_root`` up to date with the order files that
    land in ``orders_dir``: those there now, or for good with ``processing_time``.
    A micro-batch takes up to ``files_per_batch`` files, or all new ones (None).

    Customers are read anew from ``tables_dir`` for each batch.  A stopped query
    goes on where it was when started again with the same ``state_root``.
    """
    arrivals = landed_files(spark, DAYS_DDL, files_per_batch)

    def apply(orders: DataFrame, batch: int) -> None:
        session = orders.sparkSession
        update_alerts(alert_store(session, state_root), batch, orders, load_tables(session, tables_dir).customers)

    writer = arrivals.parquet(orders_dir).writeStream.foreachBatch(apply).option("checkpointLocation", f"{state_root}/checkpoint")
    return writer.trigger(**({"processingTime": processing_time} if processing_time else {"availableNow": True})).start()


def alert_store(spark: SparkSession, state_root: str) -> BatchStore:
    return BatchStore(spark, f"{state_root}/store")
