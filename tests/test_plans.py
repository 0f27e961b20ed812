"""Physical plan shapes of the hot paths."""

from __future__ import annotations

import uuid

from tierline.operators.upsert import latest_by_key, merge_latest
from tierline.streaming.layers import silver_frame


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_steps_are_one_projection_without_shuffle_or_python(spark, sf001):
    users = spark.read.parquet(f"{sf001}/user_feed.parquet")
    plan = plan_of(silver_frame(users))
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "sha2" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "nonsense_column" not in scan  # the dropped column is never read


def test_reduction_shuffles_once_and_prunes_columns(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/order_feed.parquet").select("id", "timestamp", "price")
    plan = plan_of(latest_by_key(orders, ["id"], "timestamp"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan
    assert "productid" not in plan


def test_merge_reads_a_bucketed_state_without_shuffling_it(spark, sf001, tmp_path):
    orders = spark.read.parquet(f"{sf001}/order_feed.parquet")
    table = f"default.state_{uuid.uuid4().hex[:8]}"
    state = latest_by_key(orders.where("file_id < 205000"), ["id"], "timestamp")
    state.write.format("parquet").option("path", str(tmp_path / "state")).bucketBy(8, "id").sortBy("id") \
        .saveAsTable(table)
    merged = merge_latest(spark.read.table(table), orders.where("file_id >= 205000"), ["id"], "timestamp")
    plan = plan_of(merged)
    join_side = plan.split("SortMergeJoin")[1]
    state_branch = join_side.split("FileScan")[1]
    assert "Bucketed: true" in state_branch
    # Exchanges: the batch's reduction, and the small null-key branch.
    assert plan.count("Exchange hashpartitioning") == 2
    assert merged.count() == latest_by_key(orders, ["id"], "timestamp").count()
