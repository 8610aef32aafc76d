"""The four reports on a hand-computed ten-order data set."""

from __future__ import annotations

from decimal import Decimal

import pytest
from conftest import T0, bag, edge_tables, flag_documents, frame, rows
from ledgerline.plans import audits, reports, views
from ledgerline.sources.flags import read_flag_lookup
from ledgerline.sources.tables import SalesTables

EXPECTED_ORDERS = [
    ("Acme", "Ann", "United Kingdom", "Adams, Zoe", "Rep", "Fast", "A", "2023-01-01", "2023-01-29", 10.0, 150.0, 160.0),
    ("Acme", "Ann", "United Kingdom", "Adams, Zoe", "Rep", "Fast", "A", "2023-01-01", "2023-01-29", 6.0, 10.0, 16.0),
    ("Acme", "Ann", "United Kingdom", "Baker, Yan", "Manager", "Fast", "A", "2022-12-31", "2023-01-28", 5.0, 300.0, 305.0),
    ("Acme", "Ann", "United Kingdom", "Adams, Zoe", "Lead", "Fast", "A", "2021-06-01", "2021-06-29", 1.0, 30.0, 31.0),
    ("Bolt", "Bob", "United States", "Baker, Yan", "Manager", "Fast", "B", "2023-12-31", "2024-01-28", 7.0, 50.0, 57.0),
    ("Dorm", "Eve", "Atlantis", "Clark, Xi", "Rep", "Fast", "E", "2020-02-29", "2020-03-28", 8.0, 25.0, 33.0),
]


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def test_orders_report_merges_groups_and_bills_freight_once(t):
    from collections import Counter

    assert bag(reports.orders_report(t)) == Counter(EXPECTED_ORDERS)


def test_customer_sales_by_year_in_order(t):
    got = rows(reports.customer_sales_by_year(t))
    assert got == [
        ("Acme", 30.0, 300.0, 160.0),
        ("Bolt", 0.0, 0.0, 80.0),
        ("Core", 0.0, 0.0, 80.0),
        ("Dorm", 0.0, 0.0, 0.0),
    ]


def test_trends(t):
    got = rows(views.customer_sales_trends(t))
    assert [r[-2:] for r in got] == [("up", "down"), ("flat", "up"), ("flat", "up"), ("flat", "flat")]


def test_sales_by_country_uses_raw_country(t):
    assert rows(reports.sales_by_country(t)) == [
        ("UK", 150.0), ("France", 80.0), ("USA", 80.0), ("United Kingdom", 10.0), ("Atlantis", 0.0),
    ]


NAMES = ["Acme", "Bolt", "Core", "Dorm"]


def test_top_performers_keeps_ties(t):
    got = rows(reports.top_performers(t, NAMES, n=2))
    assert got == [("Adams, Zoe", "Baker, Yan", "Adams, Zoe", ""), ("Baker, Yan", "Clark, Xi", "", "")]
    assert rows(reports.top_performers(t, NAMES, n=3)) == got


def test_top_performers_shared_company_name_repeats(t):
    got = rows(reports.top_performers(t, ["Acme"], n=4))
    assert got == [("Adams, Zoe",), ("Adams, Zoe",), ("Baker, Yan",)]


def test_top_performers_unlisted_customers_give_blank_rows(t):
    assert rows(reports.top_performers(t, ["Core"], n=2)) == [("Adams, Zoe",), ("",)]


def test_top_performers_has_a_column_per_named_customer(t):
    table = reports.top_performers(t, ["Acme", "Bolt", "Core"], n=2)
    assert table.columns == ["customer_acme", "customer_bolt", "customer_core"]
    assert rows(table) == [("Adams, Zoe", "Baker, Yan", "Adams, Zoe"), ("Baker, Yan", "Clark, Xi", "")]


def test_zero_ties_admit_everyone(t):
    top = reports.top_customers_with_ties(t, year=2019, n=1)
    assert sorted(r["custid"] for r in top.collect()) == [1, 2, 3, 4, 5]
    assert {r["rank"] for r in top.collect()} == {1}


def test_flags_enrich_and_filter(spark, t):
    lookup = read_flag_lookup(flag_documents(spark))
    assert sorted(rows(lookup)) == [("France", "fr.svg"), ("United Kingdom", "gb.svg"), ("United States", "us.svg")]
    report = reports.orders_report(t)
    flagged = views.orders_grid_with_flags(report, lookup)
    assert sorted(r["flag"] or "" for r in flagged.collect()) == ["", "gb.svg", "gb.svg", "gb.svg", "gb.svg", "us.svg"]
    assert views.orders_with_known_flag(report, lookup).count() == 5
    assert rows(views.countries_without_flag(report, lookup)) == [("Atlantis", 1)]


def test_audits_by_hand(t):
    assert sorted(rows(audits.late_loaded_lines(t))) == [(2020, 1, 25.0), (2021, 1, 30.0), (2022, 1, 300.0), (2023, 7, 320.0)]
    assert sorted(rows(audits.reconcile_year_totals(t))) == [
        (2020, 25.0, 25.0, 0.0), (2021, 30.0, 30.0, 0.0), (2022, 300.0, 300.0, 0.0), (2023, 320.0, 210.0, 110.0)
    ]


def test_tenure_keeps_employees_of_one_name_apart(t):
    found = [(r["empid"], r["custid"], r["first_year"], r["last_year"], r["orders"]) for r in reports.employee_customer_tenure(t).collect()]
    assert sorted(found) == [
        (1, 1, 2023, 2023, 2), (1, 3, 2023, 2023, 1), (1, 4, 2023, 2023, 1), (2, 1, 2022, 2022, 1),
        (2, 2, 2023, 2023, 1), (3, 1, 2021, 2021, 1), (4, 2, 2023, 2023, 1), (4, 5, 2020, 2020, 1),
    ]


def test_differences_keep_the_seventh_decimal(spark):
    t = edge_tables(spark)
    lines = [(109, 1, Decimal("0.0001"), 1, Decimal("0.999"), T0), (104, 1, Decimal("0.0003"), 1, Decimal("0"), T0)]
    frames = {name: df for name, df in t.items() if name != "order_details"}
    t = SalesTables(**frames, order_details=frame(spark, "order_details", lines))
    change = {r["customer_name"]: r["change"] for r in views.customer_sales_growth(t, (2020, 2021)).collect()}
    assert change["Dorm"] == -1e-07 and change["Acme"] == 0.0003
