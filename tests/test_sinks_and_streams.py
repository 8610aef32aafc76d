"""Round trips through the sinks, restart safety of publishing and of the
incremental store, and streaming maintenance against the batch reports."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from conftest import bag, edge_tables, rows
from pyspark.sql import functions as F

from ledgerline.plans import facts, reports
from ledgerline.sinks.files import export_csv, read_csv_export, read_json_lines, write_json_lines
from ledgerline.streaming import maintained
from ledgerline.streaming.facts import LINE_COLUMNS, ORDER_COLUMNS
from ledgerline.streaming.store import BatchStore


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="ledgerline-test-"), name)


# Made-up cells for the round trip: delimiters, quotes, line breaks, outer
# spaces, empty text and nulls.
ODD_TEXT = [
    ("plain", 1.0),
    ("comma, inside", 0.1 + 0.2),
    ('quote "inside"', -2.5e-7),
    ("line\nbreak", 1e21),
    ("  outer spaces  ", 0.0),
    ("", None),
    (None, 3.0),
    ("\\N-like", 7.0),
    ("\\N", 8.0),
]


def test_csv_export_round_trip(spark):
    df = spark.createDataFrame(ODD_TEXT, "text string, amount double").repartition(3)
    path = fresh("export")
    export_csv(df, path, rows_per_file=2)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) >= 4
    assert all(open(os.path.join(path, f), encoding="utf-8").readline().strip() == "text,amount" for f in files)
    back = read_csv_export(spark, path, "text string, amount double")
    assert bag(back) == Counter(ODD_TEXT)


def test_json_lines_keep_nulls(spark):
    df = spark.createDataFrame([("a", None), (None, 2.0)], "name string, amount double")
    path = fresh("json")
    write_json_lines(df, path)
    lines = sorted(
        line.strip()
        for f in os.listdir(path)
        if f.endswith(".json")
        for line in open(os.path.join(path, f), encoding="utf-8")
    )
    assert lines == ['{"name":"a","amount":null}', '{"name":null,"amount":2.0}']
    assert bag(read_json_lines(spark, path, "name string, amount double")) == bag(df)


@pytest.fixture(scope="module")
def edge_dir(spark):
    t = edge_tables(spark)
    root = fresh("tables")
    for name, df in t.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return root


def _batch_sales_lines(spark, tables_dir):
    from ledgerline.sources.tables import load_tables

    return facts.sales_lines(load_tables(spark, tables_dir))


def test_incremental_runs_equal_sales_lines_however_split(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    want = bag(_batch_sales_lines(spark, tables_dir))
    for cutoffs in (["2022-06-30T00:00:00", "2030-01-01T00:00:00"], ["2030-01-01T00:00:00"]):
        store = fresh("store")
        for upto in cutoffs:
            maintained.run_increment(spark, tables_dir, store, upto)
        assert bag(maintained.sales_fact(spark, store)) == want


def test_snapshots_fold_partials_without_changing_reports(spark, data_dir):
    from ledgerline.sources.tables import load_tables

    tables_dir = os.path.join(data_dir, "sf0.001")
    store = fresh("store")
    for upto in ("2021-01-01T00:00:00", "2022-01-01T00:00:00", "2023-01-01T00:00:00", "2024-01-01T00:00:00", "2030-01-01T00:00:00"):
        maintained.run_increment(spark, tables_dir, store, upto, compact_every=2)
    commits = BatchStore(spark, store).commits()
    assert [c.batch for c in commits if c.snapshot] == [2, 4]
    t = load_tables(spark, tables_dir)
    assert rows(maintained.sales_by_country(spark, store)) == rows(reports.sales_by_country(t))
    assert bag(maintained.customer_sales_by_year(spark, store)) == bag(reports.customer_sales_by_year(t))
    assert bag(maintained.orders_report(spark, store)) == bag(reports.orders_report(t))


def test_lines_wait_for_a_customer_that_appears_later(spark, edge_dir):
    from ledgerline.sources.tables import load_tables

    t = load_tables(spark, edge_dir)
    without = fresh("tables-without-customer-1")
    for name, df in t.items():
        (df.where(df.custid != 1) if name == "customers" else df).write.parquet(f"{without}/{name}.parquet")
    store = fresh("store")
    maintained.run_increment(spark, without, store, "2024-06-01T00:00:00")
    first = bag(maintained.sales_fact(spark, store))
    assert all(row[1] != 1 for row in first)
    maintained.run_increment(spark, edge_dir, store, "2024-07-01T00:00:00")
    assert bag(maintained.sales_fact(spark, store)) == bag(facts.sales_lines(t))


def test_a_cutoff_in_the_future_loses_no_later_rows(spark, edge_dir):
    from ledgerline.sources.tables import load_tables

    t = load_tables(spark, edge_dir)
    grown = fresh("tables-with-later-lines")
    later = t.order_details.withColumn("loaded_at", F.lit("2024-03-01").cast("timestamp_ntz"))
    for name, df in t.items():
        (df.union(later) if name == "order_details" else df).write.parquet(f"{grown}/{name}.parquet")
    store = fresh("store")
    assert maintained.run_increment(spark, edge_dir, store, "2030-01-01T00:00:00")
    assert maintained.run_increment(spark, grown, store, "2030-01-01T00:00:00")
    assert not maintained.run_increment(spark, grown, store, "2030-01-01T00:00:00")
    assert bag(maintained.sales_fact(spark, store)) == bag(facts.sales_lines(load_tables(spark, grown)))


def test_waiting_lines_are_written_once(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    store = fresh("store")
    for upto in ("2021-06-30T00:00:00", "2023-01-01T00:00:00", "2030-01-01T00:00:00"):
        maintained.run_increment(spark, tables_dir, store, upto, keep_totals=False)
    waiting = spark.read.parquet(f"{store}/split").where("state = 'no_order'").select(*LINE_COLUMNS)
    lines = spark.read.parquet(f"{tables_dir}/order_details.parquet").select(*LINE_COLUMNS)
    assert waiting.count() > 0
    assert waiting.exceptAll(lines).isEmpty()


def test_a_run_opens_only_the_held_lines_its_orders_may_need(spark, edge_dir):
    from ledgerline.sources.tables import load_tables

    t = load_tables(spark, edge_dir)
    far = 5_000_000
    order = t.sales_orders.where("orderid = 101")
    line = t.order_details.where("orderid = 101").limit(1)

    def loaded(df, orderid, day):
        at = F.lit(day).cast("timestamp_ntz")
        return df.withColumn("orderid", F.lit(orderid).cast("long")).withColumn("loaded_at", at)

    made = {
        "sales_orders": loaded(order, 7, "2024-02-01").union(loaded(order, far, "2024-03-01")),
        "order_details": loaded(line, 7, "2024-01-01").union(loaded(line, far, "2024-01-01")),
    }
    tables_dir, store = fresh("tables"), fresh("store")
    for name, df in t.items():
        made.get(name, df).write.parquet(f"{tables_dir}/{name}.parquet")
    maintained.run_increment(spark, tables_dir, store, "2024-01-15T00:00:00")
    held = glob.glob(f"{store}/split/*/*/state=no_order/bucket=5/*.parquet")
    whole = [Path(file).read_bytes() for file in held]
    assert len(held) == 1
    # Made unreadable for the test: a run that opened it would fail.
    Path(held[0]).write_bytes(b"not a table")
    maintained.run_increment(spark, tables_dir, store, "2024-02-15T00:00:00")
    assert [r["orderid"] for r in maintained.sales_fact(spark, store).collect()] == [7]
    Path(held[0]).write_bytes(whole[0])
    maintained.run_increment(spark, tables_dir, store, "2024-03-15T00:00:00")
    assert sorted(r["orderid"] for r in maintained.sales_fact(spark, store).collect()) == [7, far]


def test_lines_that_arrive_with_their_order_open_no_earlier_orders(spark, edge_dir):
    from ledgerline.sources.tables import load_tables

    t = load_tables(spark, edge_dir)
    day = F.when(F.col("orderid") < 105, F.lit("2024-01-01")).otherwise(F.lit("2024-02-01")).cast("timestamp_ntz")
    tables_dir, store = fresh("tables"), fresh("store")
    for name, df in t.items():
        (df.withColumn("loaded_at", day) if "loaded_at" in df.columns else df).write.parquet(f"{tables_dir}/{name}.parquet")
    maintained.run_increment(spark, tables_dir, store, "2024-01-15T00:00:00")
    earlier = glob.glob(f"{store}/orders/*/*/bucket=0/*.parquet")
    assert earlier
    for file in earlier:  # made unreadable for the test: a run that opened it would fail
        Path(file).write_bytes(b"not a table")
    maintained.run_increment(spark, tables_dir, store, "2024-02-15T00:00:00")
    assert bag(maintained.sales_fact(spark, store)) == bag(facts.sales_lines(t))


def test_held_lines_of_a_bucket_are_one_file(spark, data_dir):
    store = fresh("store")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        maintained.run_increment(spark, os.path.join(data_dir, "sf0.001"), store, "2022-01-01T00:00:00", keep_totals=False)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    buckets = glob.glob(f"{store}/split/*/*/state=no_*/bucket=*")
    assert buckets
    assert all(len(glob.glob(f"{bucket}/*.parquet")) == 1 for bucket in buckets)


def test_stopped_run_repeats_without_loss_or_doubles(spark, data_dir, monkeypatch):
    tables_dir = os.path.join(data_dir, "sf0.001")
    store = fresh("store")
    maintained.run_increment(spark, tables_dir, store, "2022-01-01T00:00:00")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(BatchStore, "commit", stop)
    with pytest.raises(RuntimeError):
        maintained.run_increment(spark, tables_dir, store, "2030-01-01T00:00:00")
    monkeypatch.undo()
    assert maintained.run_increment(spark, tables_dir, store, "2030-01-01T00:00:00")
    assert not maintained.run_increment(spark, tables_dir, store, "2030-01-01T00:00:00")
    assert bag(maintained.sales_fact(spark, store)) == bag(_batch_sales_lines(spark, tables_dir))


def test_a_backlog_can_be_taken_in_one_batch(spark, edge_dir):
    from ledgerline.sources.tables import load_tables

    t = load_tables(spark, edge_dir)
    root = fresh("stream")
    t.sales_orders.select(*ORDER_COLUMNS).repartition(3).write.parquet(f"{root}/landing/orders/all")
    t.order_details.select(*LINE_COLUMNS).repartition(3).write.parquet(f"{root}/landing/lines/all")
    maintained.start_maintenance(
        spark, f"{root}/landing/orders", f"{root}/landing/lines", edge_dir, f"{root}/state",
        files_per_batch=None, publish_root=f"{root}/published", publish=["orders_report"],
    ).awaitTermination()
    store = maintained.store_root(f"{root}/state")
    assert len(BatchStore(spark, store).commits()) == 1
    assert bag(maintained.orders_report(spark, store)) == bag(reports.orders_report(t))
    feed = glob.glob(f"{root}/published/run=*/orders_report/part-*")
    assert feed and all(file.endswith(".json.gz") for file in feed)


def test_reading_a_batch_opens_its_files_only(spark):
    store = BatchStore(spark, fresh("store"))
    for batch in (1, 2, 3):
        attempt = store.new_attempt()
        spark.range(batch).write.parquet(store.path("rows", batch, attempt))
        store.commit(batch, attempt)
    second = store.read("rows", "id bigint", store.commits()[1:2])
    assert second.count() == 2
    assert all("batch=000000002" in file for file in second.inputFiles())


def test_an_unreachable_store_is_an_error(spark):
    with pytest.raises(Exception, match="nowhere"):
        BatchStore(spark, "nowhere://store").commits()


def test_dates_are_declared(spark, edge_dir):
    from ledgerline.sources.tables import load_tables

    t = load_tables(spark, edge_dir)
    assert t.sales_orders.first()["orderdate"] == dt.date(2023, 1, 1)
