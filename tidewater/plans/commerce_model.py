"""Lazily built layers of the commerce model: silver extracts, order lines and stock."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import as_date
from tidewater.operators import cleaning
from tidewater.session import prepare
from tidewater.sources.tables import read_raw

AS_OF = "2025-12-31"
AS_OF_TS = "2025-12-31 00:00:00"


class CommerceModel:
    def __init__(self, spark: SparkSession, root: str, as_of=AS_OF):
        self.spark = prepare(spark)
        self.root = root
        self.as_of = as_date(as_of)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("order_extract"), self.as_of)

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("product_extract"))

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.clean_customers(self.raw("customer_extract"))

    @cached_property
    def inventory(self) -> DataFrame:
        return cleaning.clean_inventory(self.raw("inventory_updates"), AS_OF_TS)

    @cached_property
    def lines(self) -> DataFrame:
        """Order lines with repeated rows counted once: rows equal in (order_id, line_number) are copies."""
        return self.raw("order_lines").dropDuplicates(["order_id", "line_number"])

    @cached_property
    def stock(self) -> DataFrame:
        """Per silver product: stock summed over warehouses, 0 without readings."""
        per_product = self.inventory.groupBy("product_id").agg(F.sum("quantity").alias("_stock"))
        return self.products.join(per_product, "product_id", "left").withColumn(
            "stock", F.coalesce(F.col("_stock"), F.lit(0)).cast("long")
        ).drop("_stock")

    @cached_property
    def surveys(self) -> DataFrame:
        return self.raw("survey_responses")

    @cached_property
    def web_events(self) -> DataFrame:
        return self.raw("web_events")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.raw("subscriptions")
