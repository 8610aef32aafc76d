"""Alerts for silent customers, against plain Python, in any order of arrival."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from conftest import edge_tables, rows

from ledgerline.streaming.alerts import DAYS_DDL, alert_store, current_alerts, start_alerts, update_alerts

START = dt.date(2024, 1, 1)


def expected(orders, known):
    """Every silence longer than all before it, one customer at a time."""
    today, days, found = max(d for _, d in orders), defaultdict(set), []
    for customer, day in orders:
        if customer in known:
            days[customer].add(day)
    for customer, when in days.items():
        when = sorted(when)
        for i in range(1, len(when)):
            longest = max((b - a).days for a, b in zip(when[:i], when[1 : i + 1]))
            back = when[i + 1] if i + 1 < len(when) else None
            if ((back or today) - when[i]).days > longest:
                found.append((customer, when[i], longest, when[i] + dt.timedelta(longest + 1), back))
    return sorted(found)


@pytest.fixture(scope="module")
def orders():
    rng = random.Random(3)
    made = [(c, START + dt.timedelta(rng.randrange(200))) for c in (1, 2, 3, 4, 77, None) for _ in range(7)]
    return made + made[:5] + [(5, START)]


def test_every_batch_leaves_the_alerts_of_its_day(spark, tmp_path, orders):
    customers, store = edge_tables(spark).customers, alert_store(spark, str(tmp_path))
    arrived, late = [], random.Random(1).sample(orders, len(orders))
    seen = set()
    for batch in range(3):
        part = late[batch::3]
        arrived += part
        for _ in range(2):  # a repeated batch changes nothing
            update_alerts(store, batch, spark.createDataFrame(part, DAYS_DDL), customers)
        now = expected(arrived, {1, 2, 3, 4, 5, 6})
        assert sorted(rows(current_alerts(store))) == now
        withdrawn, seen = seen - {a[:2] for a in now}, seen | {a[:2] for a in now}
    assert withdrawn  # late orders did take alerts back


def test_stream_goes_on_after_a_stop(spark, tmp_path, orders):
    for name, df in edge_tables(spark).items():
        df.write.parquet(f"{tmp_path}/tables/{name}.parquet")
    for part in range(2):
        spark.createDataFrame(orders[part::2], DAYS_DDL).coalesce(1).write.parquet(f"{tmp_path}/landing/part={part}")
        start_alerts(spark, f"{tmp_path}/landing", f"{tmp_path}/tables", f"{tmp_path}/state").awaitTermination()
    found = current_alerts(alert_store(spark, f"{tmp_path}/state"))
    assert sorted(rows(found)) == expected(orders, {1, 2, 3, 4, 5, 6})


def test_a_backlog_can_be_taken_in_one_batch(spark, tmp_path, orders):
    for name, df in edge_tables(spark).items():
        df.write.parquet(f"{tmp_path}/tables/{name}.parquet")
    spark.createDataFrame(orders, DAYS_DDL).repartition(3).write.parquet(f"{tmp_path}/landing")
    start_alerts(spark, f"{tmp_path}/landing", f"{tmp_path}/tables", f"{tmp_path}/state", files_per_batch=None).awaitTermination()
    store = alert_store(spark, f"{tmp_path}/state")
    assert len(store.commits()) == 1
    assert sorted(rows(current_alerts(store))) == expected(orders, {1, 2, 3, 4, 5, 6})
