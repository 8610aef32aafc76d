"""Summaries, price history and customer records, against plain Python over the
rows of the smallest tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from conftest import rows

from ledgerline.jobs import batch
from ledgerline.plans.companies import alike_customer_names

DAY = dt.timedelta(days=1)


class Tables:
    def __init__(self, folder: str):
        self.dir = folder
        for name in ("customers", "employees", "shippers", "products", "sales_orders", "order_details"):
            setattr(self, name, pq.read_table(f"{folder}/{name}.parquet").to_pylist())
        self.customer = {c["custid"]: c for c in self.customers}
        self.order = {o["orderid"]: o for o in self.sales_orders}
        self.lines = []  # of known orders and customers
        for line in self.order_details:
            order = self.order.get(line["orderid"])
            if order and order["custid"] in self.customer:
                self.lines.append(line | order | {"net": net(line), "country": self.customer[order["custid"]]["country"]})


def net(line):
    if line["unitprice"] is None or line["discount"] is None:
        return None
    return line["unitprice"] * line["qty"] * (1 - line["discount"])


def total(amounts):
    """The exact sum of what is not null; null if nothing is."""
    known = [a for a in amounts if a is not None]
    return sum(known) if known else None


@pytest.fixture(scope="module")
def t(data_dir):
    return Tables(f"{data_dir}/sf0.001")


def same(found, expected):
    """Equal rows, with doubles equal but for their last digits."""
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        for got, want in zip(found[key], row, strict=True):
            assert got == want or math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-9), (key, found[key], row)


def test_sales_with_subtotals(spark, t):
    groups = defaultdict(list)
    for line in t.lines:
        values = {"country": line["country"], "empid": line["empid"], "year": line["orderdate"].year}
        for n in range(4):
            for chosen in combinations(values, n):
                groups[",".join(chosen), *(values[c] if c in chosen else None for c in values)].append(line)
    expected = {
        k: (len({x["orderid"] for x in g}), len({x["custid"] for x in g}), s if (s := total(x["net"] for x in g)) is None else float(s)) for k, g in groups.items()
    }
    found = rows(batch.sales_with_subtotals(spark, t.dir))
    same({r[:4]: r[4:] for r in found}, expected)
    assert len(found) == len(expected)


def test_customer_segments(spark, t):
    groups = defaultdict(list)
    for line in t.lines:
        groups[line["custid"]].append(line)
    made = {i: (max(x["orderdate"] for x in g), len({x["orderid"] for x in g}), total(x["net"] for x in g) or 0) for i, g in groups.items()}
    expected = {}
    for i, measures in made.items():
        scores = [1 + 5 * sum(other[k] < m for other in made.values()) // len(made) for k, m in enumerate(measures)]
        expected[i] = (t.customer[i]["companyname"], measures[0], measures[1], float(measures[2]), *scores)
    same({r[0]: r[1:] for r in rows(batch.customer_segments(spark, t.dir))}, expected)


def test_product_abc_classes(spark, t):
    sales = {p["productid"]: total(x["net"] for x in t.lines if x["productid"] == p["productid"] and x["orderdate"].year == 2023) or 0 for p in t.products}
    everything = sum(s for s in sales.values() if s > 0)
    expected = {}
    for p in t.products:
        own = sales[p["productid"]]
        above = sum(s for s in sales.values() if s > own and s > 0)
        name = "C" if own <= 0 or above * 100 >= everything * 95 else "A" if above * 100 < everything * 80 else "B"
        expected[p["productid"]] = (p["productname"], p["discontinued"], float(own), float(max(own, 0) / everything), float(above / everything), name)
    same({r[0]: r[1:] for r in rows(batch.product_abc_classes(spark, t.dir))}, expected)
    assert {row[-1] for row in expected.values()} == {"A", "B", "C"}


def test_order_value_percentiles(spark, t):
    orders, values = defaultdict(list), defaultdict(list)
    for line in t.lines:
        orders[line["orderid"]].append(line)
    for lines in orders.values():
        if (value := total(x["net"] for x in lines)) is not None:
            country = lines[0]["country"]
            values[{"UK": "United Kingdom", "USA": "United States"}.get(country, country)].append(float(value))
    found = {r[0]: r[1:] for r in rows(batch.order_value_percentiles(spark, t.dir))}
    assert {k: r[0] for k, r in found.items()} == {k: len(v) for k, v in values.items()}
    for country, held in values.items():
        for share, figure in zip((0.1, 0.5, 0.9, 0.99), found[country][1:]):
            assert sum(v < figure for v in held) <= (share + 0.01) * len(held)
            assert sum(v <= figure for v in held) >= (share - 0.01) * len(held)


def test_customers_in_period(spark, t):
    buyers = defaultdict(set)
    for order in t.sales_orders:
        if order["custid"] in t.customer:
            buyers[order["orderdate"].replace(day=1)].add(order["custid"])
    found = {r[:2]: r[2] for r in rows(batch.customers_in_period(spark, t.dir))}
    exact = {(a, b): len(set().union(*(s for m, s in buyers.items() if a <= m <= b))) for a in buyers for b in buyers if a <= b}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(3, 0.15 * n) for k, n in exact.items())
    assert sum(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items()) >= 0.95 * len(exact)


def test_open_orders_by_day(spark, t):
    names, expected = {s["shipperid"]: s["companyname"] for s in t.shippers}, defaultdict(lambda: [0, 0])
    for order in t.sales_orders:
        day, end = order["orderdate"], order["requireddate"]
        while end and day <= end:
            expected[order["shipperid"], day][0] += 1
            expected[order["shipperid"], day][1] += day == end
            day += DAY
    found = rows(batch.open_orders_by_day(spark, t.dir))
    assert {r[:2]: r[2:] for r in found} == {k: (names.get(k[0]), *v) for k, v in expected.items()} and len(found) == len(expected)


def test_last_price_paid(spark, t):
    bought = defaultdict(list)
    for line in t.lines:
        line["price"] = None if net(line) is None else line["unitprice"] * (1 - line["discount"])
        bought[line["custid"], line["productid"]].append(line)
    expected = []
    for (custid, productid), lines in bought.items():
        for line in lines:
            before = [x for x in lines if x["orderdate"] < line["orderdate"] and x["price"] is not None]
            last = max(before, key=lambda x: (x["orderdate"], x["orderid"], -x["price"]), default=None)
            change = float(line["price"] - last["price"]) if last and line["price"] is not None else None
            expected.append((
                line["orderid"], custid, productid, line["orderdate"], None if line["price"] is None else float(line["price"]),
                last and last["orderdate"], last and float(last["price"]), change,
            ))
    found = rows(batch.last_price_paid(spark, t.dir))
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert any(r[7] for r in found)


def test_customer_master(spark, t):
    full = {"uk": "United Kingdom", "usa": "United States"}
    companies = defaultdict(list)
    for c in sorted(t.customers, key=lambda c: c["custid"]):
        name, country = ((c[k] or "").strip() if c[k] is not None else None for k in ("companyname", "country"))
        country = country and full.get(country.lower(), country)
        companies[(name.lower(), country and country.lower()) if name else c["custid"]].append((c, name, country))
    expected = {}
    for members in companies.values():
        ids = {c["custid"] for c, *_ in members}
        first, name, country = members[0]
        contact = next((c["contactname"] for c, *_ in members if c["contactname"] is not None), None)
        sales = total(x["net"] for x in t.lines if x["custid"] in ids) or 0
        expected[first["custid"]] = (name, contact, country, len(ids), sum(o["custid"] in ids for o in t.sales_orders), float(sales))
    same({r[0]: r[1:] for r in rows(batch.customer_master(spark, t.dir))}, expected)
    assert len(expected) < len(t.customers)


def one_error_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        apart = [k for k in range(len(a)) if a[k] != b[k]]
        return len(apart) == 1 or len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_alike_customer_names(spark):
    # Made-up names.
    names = ["Acme", "acme ", "Acne", "Acem", "cAme", "Acmee", "Ace", "ac me", "Bolt", "olBt", "Blot", "B", "b ", "C", "", " ", None, "aab", "aba", "abb", "baa", "é", "e", "x" * 300, "x" * 301]
    df = spark.createDataFrame([(k, n) for k, n in enumerate(names)], "custid long, companyname string")
    plain = [n.strip().lower() for n in names if n and n.strip()]
    expected = {(a, b, plain.count(a), plain.count(b)) for a in plain for b in plain if a < b and one_error_apart(a, b)}
    found = rows(alike_customer_names(df))
    assert set(found) == expected and len(found) == len(expected)
