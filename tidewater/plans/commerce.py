"""Commerce jobs: silver extracts with quality counters, layer reconciliation and range checks."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import lit_date, lit_timestamp
from tidewater.operators import cleaning, quality
from tidewater.plans.commerce_model import AS_OF, AS_OF_TS, CommerceModel
from tidewater.plans.model import ClaimsModel
from tidewater.plans.publish import output_dir, publish_table
from tidewater.sources import sinks


def _silver_job(spark, out, job, df, name, checks_df, checks) -> DataFrame:
    out = output_dir(spark, out, job)
    table = publish_table(spark, df, out, name, "silver", checks=checks)
    if checks_df is not None:
        sinks.write_layer(checks_df, os.path.join(out, f"{name}_quality"))
    return table


def _typed(m: CommerceModel, name: str) -> DataFrame:
    return cleaning.rename_snake(m.raw(name))


def orders_silver(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Silver orders: valid rows, latest version per order, defaults filled; registered as ``silver.orders``."""
    m = CommerceModel(spark, root, as_of)
    checks = quality.count_violations(_typed(m, "order_extract"), "ORDERS", quality.order_checks())
    return _silver_job(spark, out, "orders_silver", m.orders, "orders", checks, list(quality.order_checks()))


def products_silver(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    m = CommerceModel(spark, root)
    checks = quality.count_violations(_typed(m, "product_extract"), "PRODUCTS", quality.product_checks())
    return _silver_job(spark, out, "products_silver", m.products, "products", checks, list(quality.product_checks()))


def customers_silver(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    m = CommerceModel(spark, root)
    checks = quality.count_violations(_typed(m, "customer_extract"), "CUSTOMERS", quality.customer_checks())
    return _silver_job(spark, out, "customers_silver", m.customers, "customers", checks, list(quality.customer_checks()))


def inventory_silver(spark: SparkSession, root: str, as_of=AS_OF_TS, out: str | None = None) -> DataFrame:
    m = CommerceModel(spark, root)
    df = cleaning.clean_inventory(m.raw("inventory_updates"), as_of)
    return _silver_job(spark, out, "inventory_silver", df, "inventory", None, ["valid_product", "non_negative_quantity"])


def commerce_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Violation counts over the raw order, product and customer extracts, before any filter."""
    m = CommerceModel(spark, root)
    return (
        quality.count_violations(_typed(m, "order_extract"), "ORDERS", quality.order_checks())
        .unionByName(quality.count_violations(_typed(m, "product_extract"), "PRODUCTS", quality.product_checks()))
        .unionByName(quality.count_violations(_typed(m, "customer_extract"), "CUSTOMERS", quality.customer_checks()))
    )


def layer_reconciliation(spark: SparkSession, root: str, as_of=AS_OF_TS) -> DataFrame:
    """Per entity: raw rows read, rows rejected by filters, duplicates removed, silver rows.

    Rejected and repeated rows are counted in the raw table, silver rows in the silver table, so a row that was lost
    or made up on the way shows as ``balanced`` = false.
    """
    cm = ClaimsModel(spark, root, as_of)
    m = CommerceModel(spark, root, as_of)
    parts = [
        ("POLICIES", cm.typed_policies, F.col("policy_id").isNotNull(), ["policy_id", "event_hash"], cm.silver_policies),
        ("CLAIMS", cm.typed_claims, F.col("claim_id").isNotNull(), ["claim_id", "event_hash"], cm.silver_claims),
        ("ORDERS", _typed(m, "order_extract"), cleaning.valid_order(m.as_of), ["order_id"], m.orders),
        ("PRODUCTS", _typed(m, "product_extract"), cleaning.valid_product(), ["product_id"], m.products),
        ("CUSTOMERS", _typed(m, "customer_extract"), cleaning.valid_customer(), ["customer_id"], m.customers),
        ("INVENTORY", _typed(m, "inventory_updates"), cleaning.valid_reading(), ["product_id", "warehouse_id"], m.inventory),
    ]
    return reduce(DataFrame.unionByName, [reconcile(*part) for part in parts])


def reconcile(entity: str, bronze: DataFrame, valid: Column, keys: list[str], silver: DataFrame) -> DataFrame:
    """One row comparing ``silver`` with what the filter ``valid`` and one row per ``keys`` leave of ``bronze``."""
    groups = bronze.groupBy(F.coalesce(valid, F.lit(False)).alias("valid"), *keys).agg(F.count(F.lit(1)).alias("n"))
    raw = groups.select(
        F.col("n").alias("bronze_rows"), F.when(F.col("valid"), 0).otherwise(F.col("n")).alias("rejected_rows"),
        F.when(F.col("valid"), F.col("n") - 1).otherwise(0).alias("duplicate_rows"), F.lit(0).alias("silver_rows"),
    )
    counted = raw.unionByName(silver.select(*[F.lit(int(c == "silver_rows")).alias(c) for c in raw.columns]))
    sums = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in raw.columns])
    balanced = F.col("bronze_rows") == F.col("silver_rows") + F.col("rejected_rows") + F.col("duplicate_rows")
    return sums.select(F.lit(entity).alias("entity"), *raw.columns, balanced.alias("balanced"))


def range_and_freshness_checks(spark: SparkSession, root: str, as_of=AS_OF_TS) -> DataFrame:
    """Date-range, numeric-range and freshness checks over the silver tables."""
    cm = ClaimsModel(spark, root, as_of)
    m = CommerceModel(spark, root, as_of)
    start, end = lit_date("2021-01-01"), lit_date(as_of)
    claims, policies = cm.silver_claims, cm.silver_policies
    return (
        quality.check_range(claims, "claim_date_range", (F.col("claim_date") < start) | (F.col("claim_date") > end))
        .unionByName(quality.check_range(policies, "policy_term_order", F.col("end_date") < F.col("start_date")))
        .unionByName(quality.check_range(m.orders, "order_date_range", F.col("order_date") < start))
        .unionByName(quality.check_range(policies, "customer_age_range", (F.col("customer_age") < 0) | (F.col("customer_age") > 120)))
        .unionByName(quality.check_range(claims, "witness_count_range", F.col("witness_count") < 0))
        .unionByName(quality.check_freshness(claims, "claim_freshness", "ingestion_timestamp", lit_timestamp(as_of)))
    )
