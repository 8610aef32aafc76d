"""How likely each customer is to order in the coming quarter."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import reliable_checkpoint
from ledgerline.sources.tables import SalesTables

_QUARTERS_LEARNT = 4
# A group of customers is trusted as if so many more had behaved like everybody.
_PRIOR = 10


def _quarters_before(day: str, quarters: int) -> str:
    start = dt.date.fromisoformat(day)
    months = start.year * 12 + start.month - 1 - 3 * quarters
    return start.replace(year=months // 12, month=months % 12 + 1).isoformat()


def customer_states(t: SalesTables, quarters: Sequence[str]) -> DataFrame:
    """Per customer and first day of a quarter: how the customer stood that day, and
    whether an order followed within the quarter.

    ``volume`` counts the doublings of the orders in the year before.  Customers
    without an earlier order have no row.  All quarters are summed up in one pass over the
    orders, partly within each task, so a key account is one row per task.
    """
    day, aggregates, states = F.col("orderdate"), [], []
    for i, quarter in enumerate(quarters):
        start = F.lit(quarter).cast("date")
        aggregates += [
            F.count_if(day < start).alias(f"before_{i}"),
            F.count_if((day < start) & (day >= F.add_months(start, -12))).alias(f"orders_{i}"),
            F.count_if((day >= start) & (day < F.add_months(start, 3))).alias(f"next_{i}"),
        ]
        states.append(F.struct(
            start.alias("quarter"),
            (F.col(f"before_{i}") > 0).alias("known"),
            F.floor(F.log2(F.col(f"orders_{i}") + 1.0)).cast("int").alias("volume"),
            (F.col(f"next_{i}") > 0).alias("ordered"),
        ))
    wide = t.sales_orders.groupBy("custid").agg(*aggregates).join(t.customers.select("custid"), "custid", "left_semi")
    return wide.select("custid", F.inline(F.array(*states))).where("known").drop("known")


def reorder_chances(t: SalesTables, as_of: Sequence[str] = ("2024-10-01", "2025-01-01"), known_until: str = "2025-01-01") -> DataFrame:
    """Per day of ``as_of`` (first days of quarters) and customer with an earlier
    order: the ``chance`` of an order within the next three months, and whether
    one came (``ordered``, null if the quarter ends after ``known_until``).

    The chance is the share of customers in a like state, by volume, who
    ordered in the quarters before ``as_of``, drawn towards everybody's share
    where few were alike.  Later orders never count.  Without any earlier quarter
    to learn from, it is one half.
    """
    quarters = {_quarters_before(day, back) for day in as_of for back in range(_QUARTERS_LEARNT + 1)}
    states = reliable_checkpoint(customer_states(t, sorted(quarters)))

    # Each past quarter teaches every day of as_of that it ended before.
    wanted = F.array(*(F.lit(d).cast("date") for d in as_of))
    taught = F.filter(wanted, lambda d: F.months_between(d, "quarter").between(3, 3 * _QUARTERS_LEARNT))
    lessons = states.withColumn("as_of", F.explode(taught))
    sums = [F.count(F.lit(1)).alias("seen"), F.count_if("ordered").alias("came")]
    everybody = lessons.groupBy("as_of").agg(*sums).select("as_of", (F.col("came") / F.col("seen")).alias("share"))
    alike = lessons.groupBy("as_of", "volume").agg(*sums)  # some dozen rows, however many customers

    share, seen, came = F.coalesce("share", F.lit(0.5)), F.coalesce("seen", F.lit(0)), F.coalesce("came", F.lit(0))
    complete = F.add_months(F.col("as_of"), 3) <= F.lit(known_until).cast("date")
    return (
        states.where(F.array_contains(wanted, F.col("quarter")))
        .withColumnRenamed("quarter", "as_of")
        .join(F.broadcast(everybody), "as_of", "left")
        .join(F.broadcast(alike), ["as_of", "volume"], "left")
        .select("custid", "as_of", F.when(complete, F.col("ordered")).alias("ordered"), ((came + _PRIOR * share) / (seen + _PRIOR)).alias("chance"))
    )
