"""What was so at a point in time: open orders, and the last price paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.expressions import to_double
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.plans.facts import sales_lines
from ledgerline.sources.tables import SalesTables


def open_orders_by_day(t: SalesTables) -> DataFrame:
    """Orders that each shipper has open on each day, and how many of them are due.

    An order opens on its order date and closes after its required date.  These
    changes are added up per shipper and day before anything is sorted, so a
    shipper has at most one row per day, whatever it carries.
    """
    orders = t.sales_orders.where("requireddate >= orderdate")

    def change(day, opened: int, due: int):
        return F.struct(day.alias("day"), F.lit(opened).alias("opened"), F.lit(due).alias("due"))

    ends = F.col("requireddate")
    changes = orders.select("shipperid", F.inline(F.array(change(F.col("orderdate"), 1, 0), change(ends, 0, 1), change(F.date_add(ends, 1), -1, 0))))
    days = changes.groupBy("shipperid", "day").agg(F.sum("opened").alias("opened"), F.sum("due").alias("due"))
    along = Window.partitionBy("shipperid").orderBy("day")
    days = days.withColumn("open", F.sum("opened").over(along)).withColumn("next", F.lead("day").over(along)).where("open > 0")
    # Days without a change look like the one before, but nothing is due.
    every = days.select("shipperid", "open", "due", F.posexplode(F.sequence("day", F.date_sub("next", 1))).alias("later", "day"))
    names = broadcast_if_small(t.shippers.select("shipperid", F.col("companyname").alias("shipper_name")))
    return every.join(names, "shipperid", "left").select(
        "shipperid", "day", "shipper_name", F.col("open").alias("open_orders"), F.when(F.col("later") == 0, F.col("due")).otherwise(0).alias("due_orders")
    )


def last_price_paid(t: SalesTables) -> DataFrame:
    """Each sales line with what its customer last paid for the product before.

    The earlier purchase is the latest day with a price, then the highest order
    id, then the lowest price.  Lines are first reduced to one price per
    customer, product and day, so the search sees days, not lines.
    """
    price = (F.col("unitprice") * (1 - F.col("discount"))).alias("price")
    lines = sales_lines(t).select("orderid", "custid", "productid", "orderdate", price)
    key = ["custid", "productid", "orderdate"]
    paid = F.when(F.col("price").isNotNull(), F.struct((-F.col("orderid")).alias("rank"), "price", "orderdate"))
    days = lines.groupBy(*key).agg(F.min(paid).alias("paid"))
    earlier = Window.partitionBy("custid", "productid").orderBy("orderdate").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*key, F.last("paid", ignorenulls=True).over(earlier).alias("previous"))
    return lines.join(days, key).select(
        "orderid", "custid", "productid", "orderdate", to_double("price").alias("price"),
        F.col("previous.orderdate").alias("previous_date"), to_double("previous.price").alias("previous_price"),
        to_double(F.col("price") - F.col("previous.price")).alias("change"),
    )
