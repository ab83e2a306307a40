"""Alerts on stopped revenue: late rows, restarts and any order of arrival."""

import datetime as dt
import os
import random

import pytest
from ledgers import make_ledger
from oracle import assert_same

from periodlens.operators.customer_sql import CAMPAIGN_STOP_ALERTS_SQL, STOP_ALERTS_SQL
from periodlens.sources import read_ledger
from periodlens.streaming import stop_alerts
from periodlens.streaming.stop_alerts import StopAlerts, start_stop_alerts
from periodlens.streaming.weekly_totals import read_fact_stream


def feed(spark, store, folder, checkpoint):
    start_stop_alerts(read_fact_stream(spark, folder), store, checkpoint).awaitTermination()


def arrive(spark, folder, rows):
    make_ledger(spark, [(day, c, amount, 0, 0) for day, c, amount in rows], []).fact.coalesce(1).write.mode("append").parquet(folder)


def events(store):
    return sorted((r.customer_id, str(r.last_paid_date), r.event) for r in store.events().collect())


def test_late_rows_withdraw_alerts_and_restarts_repeat_none(spark, scratch):
    incoming, store = f"{scratch}/in", StopAlerts(spark, f"{scratch}/store", quiet_days=10)
    arrive(spark, incoming, [("2018-01-01", 1, 5), ("2018-01-01", 2, 5), ("2018-01-02", 2, -9), ("2018-01-10", 3, 1)])
    feed(spark, store, incoming, f"{scratch}/a")
    assert events(store) == []
    arrive(spark, incoming, [("2018-01-11", None, 1)])  # time passes; 1 and 2 have stopped
    feed(spark, store, incoming, f"{scratch}/a")
    raised = [(1, "2018-01-01", "raised"), (2, "2018-01-01", "raised")]
    assert events(store) == raised
    arrive(spark, incoming, [("2018-01-09", 1, 5), ("2018-01-12", 2, 4)])  # 1 had gone on, 2 begins again
    feed(spark, store, incoming, f"{scratch}/a")
    raised.append((1, "2018-01-01", "withdrawn"))
    assert events(store) == sorted(raised)
    (alert,) = store.alerts().collect()
    assert (alert.customer_id, str(alert.alert_date), str(alert.resumed_date), alert.net_before) == (2, "2018-01-11", "2018-01-12", 5)
    feed(spark, store, incoming, f"{scratch}/b")  # a new checkpoint reads every file again
    assert events(store) == sorted(raised) and store.alerts().count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("key,sql", [("customer_id", STOP_ALERTS_SQL), ("campaign_id", CAMPAIGN_STOP_ALERTS_SQL)])
def test_arrival_order_does_not_change_the_alerts(spark, data_dir, scratch, folder, key, sql, monkeypatch):
    """Stored days are merged two by two here: four batches end in one folder."""
    monkeypatch.setattr(stop_alerts, "MERGED", 2)
    root = os.path.join(data_dir, folder)
    weights = [random.Random(4).random() for _ in range(4)]
    for part in read_ledger(spark, root).fact.randomSplit(weights, seed=7):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    store = StopAlerts(spark, f"{scratch}/store", key=key)
    feed(spark, store, f"{scratch}/in", f"{scratch}/checkpoint")
    assert_same(store.alerts(), sql, root)
    assert [batches for _, batches in store.log.last()["days"]] == [4]
    assert store.events().where("event = 'raised'").count() - store.events().where("event = 'withdrawn'").count() == store.alerts().count()


def test_stored_days_are_shuffled_once(spark, scratch):
    """The days of many customers, too many to broadcast."""
    schema = f"customer_id long, {stop_alerts.SCHEMAS['days']}"
    spark.createDataFrame([(1, dt.date(2018, 1, 1), True, 5), (1, dt.date(2018, 1, 1), False, -2)], schema.replace("decimal(38,4)", "int")).write.parquet(f"{scratch}/days")
    days = spark.read.parquet(f"{scratch}/days")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        stops = stop_alerts.stops_of(days, days.select("customer_id").distinct(), 90)
        plan = stops._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 2  # the days and the customers
        assert [(row.last_paid_date, row.net_before) for row in stops.collect()] == [(dt.date(2018, 1, 1), 3)]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
