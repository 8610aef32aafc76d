"""Chances of a next order: what they learn from, and how well they fit."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from conftest import T0, edge_tables, frame, rows

from ledgerline.jobs import batch
from ledgerline.plans.reorder import reorder_chances
from ledgerline.sources.tables import SalesTables

PAST, COMING = dt.date(2024, 10, 1), dt.date(2025, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_chances_beat_one_chance_for_all(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    known = set(pq.read_table(f"{folder}/customers.parquet", columns=["custid"])["custid"].to_pylist())
    orders = pq.read_table(f"{folder}/sales_orders.parquet", columns=["custid", "orderdate"]).to_pylist()
    orders = [(o["custid"], o["orderdate"]) for o in orders if o["custid"] in known]
    found = {(r["custid"], r["as_of"]): (r["ordered"], r["chance"]) for r in batch.reorder_chances(spark, folder).collect()}

    before = {c for c, d in orders if d < PAST}
    came = {c for c, d in orders if PAST <= d < COMING}
    assert {c: o for (c, day), (o, _) in found.items() if day == PAST} == {c: c in came for c in before}
    assert {c: o for (c, day), (o, _) in found.items() if day == COMING} == dict.fromkeys({c for c, d in orders if d < COMING})
    assert all(0 <= chance <= 1 for _, chance in found.values())

    share = len({c for c, d in orders if dt.date(2024, 7, 1) <= d < PAST}) / len(before)
    error = sum((found[c, PAST][1] - (c in came)) ** 2 for c in before)
    plain = sum((share - (c in came)) ** 2 for c in before)
    assert error <= (0.95 if len(before) >= 500 else 1.1) * plain


def with_orders(spark, days):
    """The customers of the edge tables, with one order per ``(custid, day)``."""
    made = [(i, c, 1, 1, "x", dt.date.fromisoformat(d), None, Decimal(1), T0) for i, (c, d) in enumerate(days)]
    kept = {name: df for name, df in edge_tables(spark).items() if name != "sales_orders"}
    return SalesTables(**kept, sales_orders=frame(spark, "sales_orders", made))


def test_later_orders_leave_a_chance_as_it_is(spark):
    past = [(1, "2024-02-01"), (1, "2024-05-01"), (1, "2024-08-01"), (2, "2023-12-31"), (3, "2024-09-30"), (99, "2024-01-01"), (None, "2024-01-01")]
    later = [(1, "2024-10-01"), (2, "2024-12-31"), (4, "2024-11-11")]

    def chances(days):
        return {r["custid"]: r["chance"] for r in reorder_chances(with_orders(spark, days)).collect() if r["as_of"] == PAST}

    assert chances(past) == chances(past + later) and chances(past).keys() == {1, 2, 3}


def test_without_a_history(spark):
    assert rows(reorder_chances(with_orders(spark, []))) == []
    assert rows(reorder_chances(with_orders(spark, [(1, "2024-12-31")]))) == [(1, COMING, None, 0.5)]
