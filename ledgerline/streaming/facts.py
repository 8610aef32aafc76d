"""Incremental maintenance of the sales fact from arriving orders and lines.

Each batch brings new ``sales_orders`` rows and new ``order_details`` rows.
New lines are matched against the orders that arrive with them.  The few that
find none there are looked up among the orders of earlier batches, of which only
the id buckets they name are read.  Customers are joined to orders, never to
lines.  A line whose order is not there yet is written to the held lines once
and becomes a fact when that order arrives; a line whose order's customer is
missing does so when that customer appears.  Held lines are never rewritten:
an order arrives once, and customers waited for are listed by themselves.  They
lie in buckets of the id they wait for, and a batch opens only those buckets
that its orders and new customers fall into.
Matched lines are appended to the fact store, and each report keeps
per-batch partial totals, so a report is the merge of its partials, never a
rescan of all lines.

The same step serves scheduled batch runs (``run_increment``: rows loaded
since the previous run) and Structured Streaming (``streaming.maintained``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.expressions import display_name, net_amount
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.plans.facts import REPORT_GROUP
from ledgerline.sources.tables import SalesTables
from ledgerline.streaming.store import BatchStore, Commit

ORDER_COLUMNS = (
    "orderid", "custid", "empid", "shipperid", "shipname", "orderdate", "requireddate", "freight", "loaded_at",
)
LINE_COLUMNS = ("orderid", "productid", "unitprice", "qty", "discount", "loaded_at")

ORDERS_DDL = (
    "orderid bigint, custid bigint, empid bigint, shipperid bigint, shipname string, "
    "orderdate date, requireddate date, freight decimal(19,4), loaded_at timestamp_ntz"
)
LINES_DDL = (
    "orderid bigint, productid bigint, unitprice decimal(19,4), qty int, "
    "discount decimal(4,3), loaded_at timestamp_ntz"
)
FACT_DDL = (
    "orderid bigint, custid bigint, companyname string, contactname string, country string, "
    "empid bigint, shipperid bigint, shipname string, orderdate date, requireddate date, "
    "freight decimal(19,4), productid bigint, unitprice decimal(19,4), qty int, "
    "discount decimal(4,3), loaded_at timestamp_ntz, net decimal(38,7)"
)
SALES_LINE_COLUMNS = (
    "orderid", "custid", "companyname", "country", "empid", "orderdate",
    "productid", "unitprice", "qty", "discount", "net",
)

# Partial totals kept per batch for each maintained report.
PARTIALS = {
    "country_year": "country string, year int, net decimal(38,7)",
    "name_year": "companyname string, year int, net decimal(38,7)",
    "order_groups": (
        "companyname string, contactname string, country string, employee_name string, "
        "title string, shipper_name string, shipname string, orderdate date, "
        "requireddate date, freight decimal(19,4), net decimal(38,7)"
    ),
}

FACT_COLUMNS = [c.split()[0] for c in FACT_DDL.split(", ")]

STORED_ORDERS_DDL = f"{ORDERS_DDL}, bucket bigint"
JOINED_DDL = f"{FACT_DDL}, state string"
SPLIT_DDL = f"{JOINED_DDL}, bucket bigint, batch int"
WAITED_FOR_DDL = "custid bigint, since int"

# Order or customer ids per folder of the orders and of the held lines.
BUCKET_IDS = 1_000_000

# Each line of a batch ends in one state: a fact, or held until its order or
# its order's customer appears.  A line whose order did not arrive with it is also
# kept as sought, which nothing reads once the earlier orders have been searched.
STATE = "state"
FACT, NO_ORDER, NO_CUSTOMER, SOUGHT = "fact", "no_order", "no_customer", "sought"


def _bucket(key: str = "orderid") -> Column:
    return F.floor(F.col(key) / BUCKET_IDS).alias("bucket")


def _in_buckets_of(df: DataFrame, key: str = "orderid") -> Column:
    """Whether a stored row's bucket is one that the ids in ``df`` fall into."""
    found = df.select(_bucket(key)).distinct().collect()  # one row per million ids
    return F.col("bucket").isin([r["bucket"] for r in found])


def appeared_customers(store: BatchStore, previous: list[Commit], customers: DataFrame) -> DataFrame:
    """Customers that held lines waited for after the ``previous`` commit and that
    are known now, with the batch ``since`` which their lines are held."""
    return store.read("waited_for", WAITED_FOR_DDL, previous).join(customers, "custid")


def _partials(facts: DataFrame, t: SalesTables) -> dict[str, DataFrame]:
    """Per-batch partial totals of the three maintained reports."""
    year = F.year("orderdate").alias("year")
    employees = broadcast_if_small(t.employees.select("empid", display_name().alias("employee_name"), "title"))
    shippers = broadcast_if_small(t.shippers.select("shipperid", F.col("companyname").alias("shipper_name")))
    products = broadcast_if_small(t.products.select("productid"))
    # Totalled by id first, so that names are joined to totals; names shared by two ids merge when read.
    by_id = ("companyname", "contactname", "country", "empid", "shipperid", "shipname", "orderdate", "requireddate")
    billed = facts.join(products, "productid", "left_semi").groupBy(*by_id).agg(F.max("freight").alias("freight"), F.sum("net").alias("net"))
    return {
        "country_year": facts.groupBy("country", year).agg(F.sum("net").alias("net")),
        "name_year": facts.groupBy("companyname", year).agg(F.sum("net").alias("net")),
        "order_groups": billed.join(employees, "empid").join(shippers, "shipperid").select(*REPORT_GROUP, "freight", "net"),
    }


def _merge(name: str, partials: DataFrame) -> DataFrame:
    """Fold partial totals of one kind into one row per key."""
    if name == "order_groups":
        return partials.groupBy(*REPORT_GROUP).agg(F.max("freight").alias("freight"), F.sum("net").alias("net"))
    key = "country" if name == "country_year" else "companyname"
    return partials.groupBy(key, "year").agg(F.sum("net").alias("net"))


# Every this many batches the partial totals are folded into a snapshot, so a
# report reads one snapshot plus at most this many partials.
COMPACT_EVERY = 20


def process_batch(
    store: BatchStore,
    batch: int,
    new_orders: DataFrame,
    new_lines: DataFrame,
    tables: Callable[[], SalesTables],
    cutoff: str | None = None,
    compact_every: int = COMPACT_EVERY,
    keep_totals: bool = True,
) -> bool:
    """Apply one batch of arrivals.  Returns False when the batch was already
    committed (a retry after the commit), True when it was applied now.
    With ``keep_totals`` false only the fact table is maintained."""
    done = store.commits()
    if any(c.batch == batch for c in done):
        return False
    earlier = [c for c in done if c.batch < batch]
    attempt = store.new_attempt()
    t = tables()

    current = (batch, attempt)
    customers = t.customers.select("custid", "companyname", "contactname", "country")
    arriving = new_orders.select(*ORDER_COLUMNS, _bucket()).repartition("bucket")
    arriving.write.mode("errorifexists").partitionBy("bucket").parquet(store.path("orders", batch, attempt))

    def with_customers(orders: DataFrame) -> DataFrame:
        known = customers.withColumn("_known_customer", F.lit(True))
        return orders.drop("loaded_at", "bucket").join(known, "custid", "left").withColumn("_has_order", F.lit(True))

    def as_facts(lines: DataFrame, without_order: str) -> DataFrame:
        state = (
            F.when(F.col("_has_order").isNull(), F.lit(without_order))
            .when(F.col("_known_customer").isNull(), F.lit(NO_CUSTOMER))
            .otherwise(F.lit(FACT))
        )
        found = lines.withColumn("net", net_amount()).select(*FACT_COLUMNS, state.alias(STATE))
        # An order that names no customer never gets one.
        return found.where((F.col(STATE) != NO_CUSTOMER) | F.col("custid").isNotNull())

    # A held line was checked against every earlier order when it arrived.
    held = store.read("split", SPLIT_DDL, earlier)
    arrived = store.read("orders", ORDERS_DDL, [], current=current)
    waiting = held.where((F.col(STATE) == NO_ORDER) & _in_buckets_of(arrived)).select(*LINE_COLUMNS, F.lit(True).alias("_held"))
    lines = new_lines.select(*LINE_COLUMNS, F.lit(False).alias("_held")).unionByName(waiting)
    fresh = lines.join(with_customers(arrived), "orderid", "left").where("_has_order or not _held")

    appeared = broadcast_if_small(appeared_customers(store, earlier[-1:], customers))
    complete = (
        held.where((F.col(STATE) == NO_CUSTOMER) & _in_buckets_of(appeared, "custid"))
        .drop("companyname", "contactname", "country")
        .join(appeared, "custid")
        .where(F.col("batch") >= F.col("since"))
        .select(*FACT_COLUMNS, F.lit(FACT).alias(STATE))
    )
    as_facts(fresh, SOUGHT).unionByName(complete).write.mode("errorifexists").parquet(store.path("joined", batch, attempt))

    sought = store.read("joined", JOINED_DDL, [], current=current).where(F.col(STATE) == SOUGHT).select(*LINE_COLUMNS)
    orders = store.read("orders", STORED_ORDERS_DDL, earlier).where(_in_buckets_of(sought))
    named = orders.join(sought.select("orderid").distinct(), "orderid", "left_semi")
    late = sought.join(with_customers(named), "orderid", "left")
    as_facts(late, NO_ORDER).write.mode("append").parquet(store.path("joined", batch, attempt))

    # Any task above may find lines for any bucket; dealt out anew, each bucket is one file.
    joined = store.read("joined", JOINED_DDL, [], current=current)
    waits_in = F.when(F.col(STATE) == NO_ORDER, _bucket()).otherwise(_bucket("custid"))
    waits = joined.where(F.col(STATE).isin(NO_ORDER, NO_CUSTOMER)).withColumn("bucket", waits_in).repartition(STATE, "bucket")
    waits.write.mode("errorifexists").partitionBy(STATE, "bucket").parquet(store.path("split", batch, attempt))

    still = store.read("waited_for", WAITED_FOR_DDL, earlier[-1:]).join(customers, "custid", "left_anti")
    newly = store.read("split", SPLIT_DDL, [], current=current).where(F.col(STATE) == NO_CUSTOMER)
    waited_for = still.unionByName(newly.select("custid", F.col("batch").alias("since")))
    waited_for = waited_for.groupBy("custid").agg(F.min("since").alias("since"))
    waited_for.write.mode("errorifexists").parquet(store.path("waited_for", batch, attempt))

    if not keep_totals:
        store.commit(batch, attempt, cutoff)
        return True
    facts = joined.where(F.col(STATE) == FACT)
    for name, partial in _partials(facts, t).items():
        partial.write.mode("errorifexists").parquet(store.path(name, batch, attempt))
    snapshot = compact_every > 0 and len(earlier) + 1 >= compact_every and batch % compact_every == 0
    if snapshot:
        for name in PARTIALS:
            folded = _merge(name, stored_partials(store, name, earlier, current=(batch, attempt)))
            folded.write.mode("errorifexists").parquet(store.path(f"snapshot_{name}", batch, attempt))
    store.commit(batch, attempt, cutoff, snapshot=snapshot)
    return True


def stored_facts(store: BatchStore, commits: list[Commit] | None = None) -> DataFrame:
    """All matched fact rows of the committed batches."""
    commits = store.commits() if commits is None else commits
    return store.read("joined", JOINED_DDL, commits).where(F.col(STATE) == FACT).select(*FACT_COLUMNS)


def stored_partials(
    store: BatchStore,
    name: str,
    commits: list[Commit] | None = None,
    current: tuple[int, str] | None = None,
) -> DataFrame:
    """Partial totals of one kind covering the given commits: the latest
    snapshot among them plus the partials of later batches."""
    commits = store.commits() if commits is None else commits
    snaps = [c for c in commits if c.snapshot]
    schema = PARTIALS[name]
    if not snaps:
        return store.read(name, schema, commits, current=current)
    last = snaps[-1]
    later = [c for c in commits if c.batch > last.batch]
    base = store.read(f"snapshot_{name}", schema, [last])
    return base.unionByName(store.read(name, schema, later, current=current))
