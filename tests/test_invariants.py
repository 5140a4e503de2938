"""Laws the warehouse keeps on the given tables."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from larder import contracts as K
from larder.operators import dimensions as D
from larder.plans import hourly as H
from larder.plans.model import Warehouse
from larder.plans.store import Store
from larder.queries import daily_jobs, dimension_reports, load_jobs
from larder.session import shared_dir
from larder.sources.tables import with_arrival


def fresh_store(spark, name):
    return Store(spark, f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex}")


def dims(wh):
    return H.Dimensions(wh.customer_keys, wh.driver_keys, wh.agent_keys, wh.restaurant_keys)


def test_rows_in_equals_outcomes(spark, sf):
    m = load_jobs.stream_metrics(spark, sf)
    bad = m.where(F.col("rows_in") != F.col("rows_rejected") + F.col("rows_already_loaded")
                  + F.col("rows_loaded") + F.col("rows_orphaned"))
    assert bad.count() == 0


def test_one_current_version_and_no_overlap(spark, sf):
    h = dimension_reports.scd2_history(spark, sf)
    assert h.groupBy("driver_id").agg(F.count_if("is_current").alias("n")).where("n != 1").count() == 0
    w = Window.partitionBy("driver_id").orderBy("start_date")
    overlaps = h.withColumn("next_start", F.lead("start_date").over(w)).where(
        F.col("next_start").isNotNull() & (F.col("end_date") >= F.col("next_start")))
    assert overlaps.count() == 0


def test_incremental_merge_equals_full_rebuild(spark, sf):
    wh = Warehouse(spark, sf)
    valid = wh.valid_master(K.DRIVERS)
    dates = sorted(r[0] for r in valid.select("batch_date").distinct().collect())
    dim = D.scd2_versions(valid.where(F.col("batch_date") == dates[0]), K.DRIVERS, keep=["hire_date"])
    for d in dates[1:]:
        day = D.daily_rows(valid.where(F.col("batch_date") == d), K.DRIVERS)
        dim = D.scd2_merge(dim, day, K.DRIVERS, d.isoformat(), keep=["hire_date"])
    cols = ["driver_id", "start_date", "end_date", "is_current", "surrogate_key", "rating_avg"]
    full = wh.versions(K.DRIVERS).select(*cols)
    assert sorted(map(tuple, dim.select(*cols).collect())) == sorted(map(tuple, full.collect()))


def test_hourly_load_matches_batch_and_reruns_change_nothing(spark, small):
    wh = Warehouse(spark, small)
    store = fresh_store(spark, "hourly")
    H.run_hourly(store, H.landed_feeds(wh.land), dims(wh))
    assert H.run_hourly(store, H.landed_feeds(wh.land), dims(wh)) is None
    stored = {r[0] for r in store.committed(H.ORDER_FACTS).select("order_id").collect()}
    expected = {r[0] for r in wh.loaded_orders.select("order_id").collect()}
    assert stored == expected
    ids = store.committed(H.ORDER_FACTS).groupBy("order_id").count().where("count > 1")
    assert ids.count() == 0


def test_restart_after_partial_write_equals_clean_run(spark, small):
    wh = Warehouse(spark, small)
    feeds = H.landed_feeds(wh.land)
    clean = fresh_store(spark, "clean")
    H.run_hourly(clean, feeds, dims(wh))
    crashed = fresh_store(spark, "crashed")
    half = H.pending_files(crashed, feeds).where(F.col("source_file") < "stream/2026-03-04")
    H.run_hourly(crashed, feeds, dims(wh), files=half)
    load_id = crashed.next_load_id()
    batch = with_arrival(feeds["orders"].join(H.pending_files(crashed, feeds), "source_file",
                                              "left_semi"))
    H.load_orders(crashed, batch, dims(wh), load_id)
    H.run_hourly(crashed, feeds, dims(wh))
    a = sorted(map(tuple, H.load_report(clean).collect()))
    b = sorted(map(tuple, H.load_report(crashed).collect()))
    assert a == b
    for r in H.load_report(crashed).collect():
        delivered = wh.land.table({"orders": "order_feed", "tickets": "ticket_feed",
                                   "ticket_events": "ticket_event_feed"}[r["feed"]]).count()
        assert r["rows_loaded"] + r["rows_rejected"] + r["rows_orphaned"] + r["rows_skipped"] == delivered


def test_stop_before_the_commit_loses_nothing(spark, small, monkeypatch):
    wh = Warehouse(spark, small)
    feeds = H.landed_feeds(wh.land)
    store = fresh_store(spark, "stopped")
    half = H.pending_files(store, feeds).where(F.col("source_file") < "stream/2026-03-04")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(store, "commit_load", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            H.run_hourly(store, feeds, dims(wh), files=half)
    H.run_hourly(store, feeds, dims(wh))
    delivered = {"orders": "order_feed", "tickets": "ticket_feed", "ticket_events": "ticket_event_feed"}
    for r in H.load_report(store).collect():
        assert r["rows_loaded"] + r["rows_rejected"] + r["rows_orphaned"] + r["rows_skipped"] == \
            wh.land.table(delivered[r["feed"]]).count()
    ids = store.committed(H.ORDER_FACTS).select("order_id")
    assert ids.count() == ids.distinct().count()


def test_joins_with_absent_tables_are_left_out(spark):
    store = fresh_store(spark, "absent")
    rows = spark.range(3).select(F.col("id").cast("string").alias("order_id"))
    for absent in (store.read(H.ORDER_FACTS, H.ORDER_FACT_SCHEMA),
                   store.read_snapshot(H.ORDER_ORPHANS, H.ORDER_ORPHAN_SCHEMA)):
        new = rows.join(absent.select("order_id"), "order_id", "left_anti")
        assert "Join" not in new._jdf.queryExecution().optimizedPlan().toString()
        assert new.count() == 3


def test_replay_looks_for_current_keys_once(spark, small):
    store = fresh_store(spark, "replay")
    reads = []

    class Noted(Store):
        def stage(self, df, name, load_id):
            reads.extend([name] if "_snapshot.parquet" in "".join(df.inputFiles()) else [])
            return super().stage(df, name, load_id)

    daily_jobs.replay_round(Noted(spark, store.root), dims(Warehouse(spark, small)), "all copies")
    assert sorted(reads) == ["agents_keys", "customers_keys", "drivers_keys", "restaurants_keys"]
