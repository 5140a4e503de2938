"""Loading delivered feed files: states of files, bad ones among good ones, corrected rows."""

import json
import os

import pytest
from larder.plans import hourly as H
from larder.plans.store import Store
from larder.sources.tables import with_arrival

# All orders, tickets and events here are made up for the tests.
ORDER = {"order_id": "o1", "customer_id": 1, "restaurant_id": 2, "driver_id": 3, "region_id": 4,
         "order_amount": 10.0, "delivery_fee": 2.5, "discount_amount": 0, "total_amount": 12.5,
         "order_status": "Delivered", "payment_method": "card",
         "order_created_at": "2026-03-02 10:00:00", "delivered_at": "2026-03-02 10:30:00"}
TICKET = {"ticket_id": "t1", "order_id": "o1", "customer_id": 1, "driver_id": 3, "restaurant_id": 2,
          "agent_id": 5, "reason_id": 1, "priority_id": 1, "channel_id": 1, "status": "Closed",
          "refund_amount": 1.5, "created_at": "2026-03-02 11:00:00",
          "first_response_at": "2026-03-02 11:01:00", "resolved_at": "2026-03-02 11:09:00",
          "sla_first_due_at": "2026-03-02 11:01:00", "sla_resolve_due_at": "2026-03-02 11:15:00"}


def deliver(root, name: str, rows) -> None:
    path = os.path.join(root, "stream", "2026-03-02", name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb" if isinstance(rows, bytes) else "w") as fh:
        if isinstance(rows, (bytes, str)):
            fh.write(rows)
        elif name.endswith(".json"):
            json.dump(rows, fh)
        else:
            fh.write("\n".join([",".join(rows[0]), *(",".join(map(str, r.values())) for r in rows)]) + "\n")


@pytest.fixture
def dims(spark):
    def keys(name):
        return spark.createDataFrame([(1, 10), (3, 30), (5, 50)], f"{name}_id long, {name}_sk long")

    return H.Dimensions(keys("customer"), keys("driver"), keys("agent"),
                        spark.createDataFrame([(2,)], "restaurant_id long"))


def test_whole_orders_are_sent_by_key_once(spark, tmp_path, dims, monkeypatch):
    store, plans, stage = Store(spark, str(tmp_path / "dw")), [], Store.stage

    def watched(self, df, name, load_id):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stage(self, df, name, load_id)

    monkeypatch.setattr(Store, "stage", watched)
    feed = spark.createDataFrame([
        ORDER | {"discount_amount": 0.0, "source_file": f"stream/2026-03-02/{hour}/orders-a.json"}
        for hour in ("10", "11")])
    rows = H.load_orders(store, with_arrival(feed), dims, 1)
    assert sorted((r["arrival_hour"], r["status_"]) for r in rows.collect()) == \
        [(10, "loaded"), (11, "already_loaded")]
    # Every window over a staged frame needs all columns of its rows.
    assert sum("Window" in plan for plan in plans) == 1
