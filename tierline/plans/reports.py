"""Reports over gold tables that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orders_per_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Number and value of current orders for every product ordered or known.

    Orders are counted per product before the join, partly on the map side, so a
    product with very many orders costs one row per task. ``known`` tells whether
    ``products`` holds the id; orders without a product form one row, products
    without an id none.
    """
    # Added as decimals, so that the order of the rows doesn't show in the last digits.
    total = F.sum(F.col("price").cast("decimal(28,6)")).cast("double")
    ordered = orders.groupBy("productid").agg(F.count(F.lit(1)).alias("orders"), total.alias("order_value"))
    known = products.where("id IS NOT NULL").select("id", "product_name", "company_name", "stock")
    return ordered.join(known, F.col("productid") == F.col("id"), "full_outer").select(
        F.coalesce("productid", "id").alias("productid"),
        F.col("id").isNotNull().alias("known"),
        "product_name", "company_name", "stock",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("order_value", F.lit(0.0)).alias("order_value"),
    )


def orders_with_list_price(orders: DataFrame, history: DataFrame, split: int = 8) -> DataFrame:
    """Every order beside the product version valid at its time, nulls if there is none.

    ``history`` has one row per product and time span, as ``merge_history`` keeps it.
    Orders of one product are dealt to ``split`` tasks, each of which gets that
    product's versions, so no task gets all orders of a frequent product (or of none).
    """
    versions = history.where("id IS NOT NULL AND valid_from IS NOT NULL").select(
        F.col("id").alias("version_of"), F.col("price").alias("list_price"), "stock", "valid_from", "valid_to",
        F.explode(F.sequence(F.lit(0), F.lit(split - 1))).alias("copy"),
    )
    dealt = orders.select("id", "productid", "timestamp", "price", F.pmod(F.xxhash64("id", "timestamp", "price"), F.lit(split)).cast("int").alias("part"))
    valid = (
        (F.col("productid") == F.col("version_of")) & (F.col("part") == F.col("copy"))
        & (F.col("valid_from") <= F.col("timestamp"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("timestamp")))
    )
    return dealt.join(versions, valid, "left").select(
        "id", "productid", "timestamp", "price", "list_price", "stock", "valid_from")
