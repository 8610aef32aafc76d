"""Operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import json
import os
import random
from decimal import Decimal as D

import pytest
from conftest import flag_documents, rows
from hypothesis import HealthCheck, settings
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.expressions import (
    canonical_country,
    display_name,
    money_text,
    parse_decimal_comma,
    trend,
    trim_space,
)
from ledgerline.operators.aggregates import column_name_for, pivot_lists, positions_in_lists
from ledgerline.operators.browse import filter_rows, number_rows, paginate, sort_columns
from ledgerline.sources.flags import read_flag_lookup
from ledgerline.sources.tables import TableSchemaError, conform_table, lossless

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_rank(scores, n):
    """rank = 1 + number of strictly higher scores; None ranks below numbers."""
    out = {}
    for k, s in scores.items():
        higher = sum(1 for o in scores.values() if (s is None and o is not None) or (s is not None and o is not None and o > s))
        if higher + 1 <= n:
            out[k] = higher + 1
    return out


def test_number_rows_and_pages_cover_the_sorted_input(spark):
    rnd = random.Random(3)
    data = [(rnd.choice(["a", "b", None]), rnd.randint(0, 5), i) for i in range(137)]
    df = spark.createDataFrame(data, "c string, v int, id int").repartition(5)
    keys = sort_columns(df, [("c", "asc"), ("v", "desc")])
    numbered = rows(number_rows(df, keys).orderBy("row_no"))
    assert [r[0] for r in numbered] == list(range(1, 138))
    want = sorted(data, key=lambda r: (r[0] is not None, r[0] or "", -r[1], r[2]))
    assert [r[1:] for r in numbered] == want
    pages = []
    for page in range(1, 16):
        got = rows(paginate(df, keys, page, 10).orderBy("row_no"))
        assert all(r[-1] == 137 for r in got)
        pages.extend(r[1:-1] for r in got)
    assert pages == want


def test_positions_in_lists_repeat_shared_names(spark):
    data = [("X", "b"), ("X", "a"), ("X", "b"), ("Y", None), ("Y", "c")]
    df = spark.createDataFrame(data, "k string, item string")
    got = sorted(rows(positions_in_lists(df, "k", "item")), key=lambda r: (r[0], r[1]))
    assert got == [("X", 1, "a"), ("X", 2, "b"), ("X", 3, "b"), ("Y", 1, None), ("Y", 2, "c")]


def test_pivot_lists_pads_and_names_columns(spark):
    df = spark.createDataFrame([(1, "Gilvane & Co.", "x"), (2, "Other", "y")], "position int, key string, value string")
    out = pivot_lists(df, "position", "key", "value", ["Gilvane & Co."], prefix="customer_")
    assert out.columns == ["position", "customer_gilvane_co"]
    assert rows(out) == [(1, "x"), (2, "")]
    assert column_name_for("A--B ") == "a_b"


def test_filter_rows_grid_semantics(spark):
    df = spark.createDataFrame(
        [("United Kingdom", 2000.0), ("UNITED", 1500.0), ("France", 5000.0), (None, 9000.0), ("united", 1000.0)],
        "country string, amount double",
    )
    got = rows(filter_rows(df, {"country": [("contains", "united")], "amount": [("gt", 1000)]}))
    assert sorted(got) == [("UNITED", 1500.0), ("United Kingdom", 2000.0)]
    blank = rows(filter_rows(df, {"country": [("blank",)]}))
    assert blank == [(None, 9000.0)]
    ranged = rows(filter_rows(df, {"amount": [("in_range", (1000, 5000))]}))
    assert sorted(r[1] for r in ranged) == [1500.0, 2000.0]
    either = rows(filter_rows(df, {"country": [("starts_with", "fra"), ("ends_with", "dom")]}))
    assert sorted(r[0] for r in either) == ["France", "United Kingdom"]


def test_scalar_expressions(spark):
    # Made-up values: padded and odd country spellings, a missing first name.
    df = spark.createDataFrame(
        [("UK", "Lee", None, D("1.005"), "12,5 kg"), ("USA ", "Ng", "Al", D("-1234.565"), "7.25E3"), (None, None, "Bo", None, "x")],
        "country string, last string, first string, amount decimal(38,7), text string",
    )
    got = rows(
        df.select(
            canonical_country("country"),
            display_name("last", "first"),
            money_text("amount", "USD "),
            money_text("amount", "$", grouping=True),
            parse_decimal_comma("text"),
        )
    )
    assert got == [
        ("United Kingdom", None, "USD 1.01", "$1.01", 12.5),
        ("USA ", "Ng, Al", "USD -1234.57", "$-1,234.57", 7250.0),
        (None, None, None, None, None),
    ]


def test_trim_space_and_trend(spark):
    df = spark.createDataFrame([("\t  France  \n", 1.0, None), ("in ner", float("nan"), 0.0)], "s string, a double, b double")
    assert rows(df.select(trim_space("s"), trend("a", "b"))) == [("France", "up"), ("in ner", "flat")]


def test_flag_lookup_skips_names_that_are_not_text(spark):
    # Made-up document: a numeric name, a missing name, a null image that wins.
    body = '[{"name": 7, "image": "n.svg"}, {"image": "x.svg"}, {"name": " Peru", "image": "p.svg"}, {"name": "Peru\\u00a0", "image": null}]'
    assert rows(read_flag_lookup(flag_documents(spark, body))) == [("Peru", None)]


def test_conform_table_rejects_missing_and_lossy_columns(spark):
    missing = spark.createDataFrame([(1, "x", "y")], "custid int, companyname string, contactname string")
    with pytest.raises(TableSchemaError, match="customers: missing column country"):
        conform_table(missing, "customers")
    lossy = spark.createDataFrame([(1, "x", 2.5)], "custid int, companyname string, contactname double")
    with pytest.raises(TableSchemaError, match="column contactname"):
        conform_table(lossy.withColumn("country", F.lit("c")), "customers")
    ok = conform_table(
        spark.createDataFrame([(1, "x", "y", "z", 9)], "custid int, companyname string, contactname string, country string, extra int"),
        "customers",
    )
    assert ok.schema["custid"].dataType == T.LongType() and ok.columns == ["custid", "companyname", "contactname", "country"]
    assert lossless(T.DecimalType(10, 2), T.DecimalType(19, 4))
    assert not lossless(T.DecimalType(19, 5), T.DecimalType(19, 4))
    assert not lossless(T.DoubleType(), T.DecimalType(19, 4))


def test_read_lookup_from_a_json_file(spark, tmp_path):
    # Made-up lookup file with a padded key and a repeated key.
    path = tmp_path / "lookup.json"
    entries = [{"name": " A\t", "image": "1"}, {"name": "B", "image": "2"}, {"name": "A", "image": "3"}]
    path.write_text(json.dumps(entries, indent=1))
    from ledgerline.sources.flags import read_lookup

    assert sorted(rows(read_lookup(spark, str(path)))) == [("A", "3"), ("B", "2")]


def test_sort_rows_and_map_series(spark):
    from ledgerline.operators.browse import sort_rows
    from ledgerline.plans.views import map_series

    df = spark.createDataFrame([("b", 2.0), (None, 1.0), ("a", None)], "c string, v double")
    assert rows(sort_rows(df, [("v", "desc")])) == [("b", 2.0), (None, 1.0), ("a", None)]
    amounts = spark.createDataFrame([("X", D("1234567.805")), ("Y", None)], "place string, amount decimal(38,7)")
    assert rows(map_series(amounts, "place", "amount")) == [("X", 1234567.805, "$1,234,567.81"), ("Y", None, None)]


def test_load_tables_names_table_of_a_conflicting_file(spark, tmp_path):
    from ledgerline.sources.tables import read_table

    folder = str(tmp_path / "shippers.parquet")
    spark.createDataFrame([(1, "A")], "shipperid long, companyname string").write.parquet(folder + "/one")
    spark.createDataFrame([(2, 7.5)], "shipperid long, companyname double").write.parquet(folder + "/two")
    with pytest.raises(TableSchemaError, match="table shippers"):
        read_table(spark, folder, "shippers", recursiveFileLookup="true", mergeSchema="true").collect()
    assert read_table(spark, folder + "/one", "shippers").count() == 1


def test_a_later_page_and_one_beyond_the_end(spark):
    data = [(i % 7, i) for i in range(60)]
    df = spark.createDataFrame(data, "g int, id int").repartition(4)
    keys = sort_columns(df, [("g", "desc")])
    got = rows(paginate(df, keys, 3, 10).orderBy("row_no"))
    want = sorted(data, key=lambda r: (-r[0], r[1]))[20:30]
    assert [r[0] for r in got] == list(range(21, 31))
    assert [r[1:-1] for r in got] == want and all(r[-1] == 60 for r in got)
    assert rows(paginate(df, keys, 7, 10)) == []
