"""Bronze -> silver cleaning of insurance events and commerce extracts.

Each entity has a ``type_*`` step (casts and renames, every row kept, used by
the quality checks and layer reconciliation), a ``keep_*`` filter and a
deduplication; ``clean_*`` chains them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.calendar import lit_date, lit_timestamp
from tidewater.functions.parsing import (
    parse_decimal,
    parse_int,
    parse_iso_date,
    parse_iso_timestamp,
    snake_case,
)
from tidewater.operators.dedupe import latest_by

# Event types the policy silver job reads.
POLICY_EVENT_TYPES = ("policy_created", "policy_updated")

POLICY_COLUMNS = [
    "policy_id", "customer_id", "policy_number", "policy_type", "coverage_amount", "premium_amount",
    "start_date", "end_date", "policy_status", "customer_name", "customer_age", "customer_location",
    "prior_claims_count", "ingestion_timestamp", "event_hash", "silver_processed_timestamp", "data_entity",
]

CLAIM_COLUMNS = [
    "claim_id", "policy_id", "customer_id", "claim_amount", "claim_date", "claim_type", "claim_status",
    "claim_description", "injury_code", "medical_provider", "police_report_number", "witness_count",
    "estimated_repair_cost", "ingestion_timestamp", "event_hash", "silver_processed_timestamp", "data_entity",
]


def union_policy_events(created: DataFrame, updated: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing on one side become null."""
    return created.unionByName(updated, allowMissingColumns=True)


def policy_events_read(events: DataFrame) -> DataFrame:
    """The policy events the silver job reads: event_type exactly policy_created or policy_updated."""
    return events.where(F.col("event_type").isin(*POLICY_EVENT_TYPES))


def type_policies(events: DataFrame, as_of) -> DataFrame:
    """Cast and flatten policy events; every input row is kept."""
    return events.select(
        F.col("policy_id"),
        F.col("customer_id"),
        F.col("policy_number"),
        F.col("policy_type"),
        parse_decimal("coverage_amount").alias("coverage_amount"),
        parse_decimal("premium_amount").alias("premium_amount"),
        parse_iso_date("start_date").alias("start_date"),
        parse_iso_date("end_date").alias("end_date"),
        F.col("policy_status"),
        F.col("customer.name").alias("customer_name"),
        parse_int("customer.age").alias("customer_age"),
        F.col("customer.location").alias("customer_location"),
        parse_int("customer.claim_history_count").alias("prior_claims_count"),
        parse_iso_timestamp("ingestion_timestamp").alias("ingestion_timestamp"),
        F.col("event_hash"),
        lit_timestamp(as_of).alias("silver_processed_timestamp"),
        F.lit("POLICIES").alias("data_entity"),
    )


def type_claims(events: DataFrame, as_of) -> DataFrame:
    """Cast claim events and rename injury_type to injury_code; every input row is kept."""
    return events.select(
        F.col("claim_id"),
        F.col("policy_id"),
        F.col("customer_id"),
        parse_decimal("claim_amount").alias("claim_amount"),
        parse_iso_date("claim_date").alias("claim_date"),
        F.col("claim_type"),
        F.col("claim_status"),
        F.col("claim_description"),
        F.col("injury_type").alias("injury_code"),
        F.col("medical_provider"),
        F.col("police_report_number"),
        parse_int("witness_count").alias("witness_count"),
        parse_decimal("estimated_repair_cost").alias("estimated_repair_cost"),
        parse_iso_timestamp("ingestion_timestamp").alias("ingestion_timestamp"),
        F.col("event_hash"),
        lit_timestamp(as_of).alias("silver_processed_timestamp"),
        F.lit("CLAIMS").alias("data_entity"),
    )


def dedupe_event_versions(typed: DataFrame, id_col: str) -> DataFrame:
    """One row per (id, event_hash): the one ingested last."""
    ts = F.col("ingestion_timestamp")
    return latest_by(typed, [id_col, "event_hash"], [ts.isNotNull(), ts])


def clean_policies(events: DataFrame, as_of) -> DataFrame:
    typed = type_policies(policy_events_read(events), as_of)
    return dedupe_event_versions(typed.where(F.col("policy_id").isNotNull()), "policy_id").select(*POLICY_COLUMNS)


def clean_claims(events: DataFrame, as_of) -> DataFrame:
    """Bad amounts and future dates are kept; only keyless rows are dropped."""
    typed = type_claims(events, as_of)
    return dedupe_event_versions(typed.where(F.col("claim_id").isNotNull()), "claim_id").select(*CLAIM_COLUMNS)


def current_from_typed(typed: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Current versions straight from typed events, in one aggregation.

    Equal to deduplicating on (id, event_hash) and then taking the current
    version per id: the latest (ingestion_timestamp, event_hash) over all of an
    id's rows is also the latest over its per-hash survivors. One shuffle on
    the id instead of two.
    """
    ts = F.col("ingestion_timestamp")
    return latest_by(typed.where(F.col(id_col).isNotNull()), [id_col], [ts.isNotNull(), ts, F.col("event_hash")]).select(*columns)


def current_versions(silver: DataFrame, id_col: str) -> DataFrame:
    """The current version of each entity: latest ingestion_timestamp, ties to the greatest event_hash."""
    ts = F.col("ingestion_timestamp")
    return latest_by(silver, [id_col], [ts.isNotNull(), ts, F.col("event_hash")])


# ---------------------------------------------------------------- commerce


def rename_snake(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(snake_case(c)) for c in df.columns])


def valid_order(as_of) -> Column:
    return (
        F.col("order_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & (F.col("order_amount") > 0)
        & F.col("order_date").isNotNull()
        & (F.col("order_date") <= lit_date(as_of))
    )


def keep_orders(orders: DataFrame, as_of) -> DataFrame:
    return orders.where(valid_order(as_of))


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id: latest updated_date, nulls last."""
    u = F.col("updated_date")
    return latest_by(orders, ["order_id"], [u.isNotNull(), u])


def fill_order_defaults(orders: DataFrame) -> DataFrame:
    """A null updated_date takes created_date; a null shipping country becomes UNKNOWN."""
    return orders.withColumns(
        {
            "updated_date": F.coalesce("updated_date", "created_date"),
            "shipping_country": F.coalesce("shipping_country", F.lit("UNKNOWN")),
        }
    )


def clean_orders(extract: DataFrame, as_of) -> DataFrame:
    return fill_order_defaults(dedupe_orders(keep_orders(rename_snake(extract), as_of)))


def valid_product() -> Column:
    return F.col("product_id").isNotNull() & (F.col("price") >= 0)


def keep_products(products: DataFrame) -> DataFrame:
    return products.where(valid_product())


def product_margin(products: DataFrame) -> DataFrame:
    """profit_margin_pct = (price - cost) / price x 100, half away from zero to 2 places; null for price 0."""
    price, cost = F.col("price"), F.col("cost")
    margin = F.when(price != 0, F.round((price - cost) / price * 100, 2))
    return products.withColumn("profit_margin_pct", margin.cast("decimal(18,2)"))


def clean_products(extract: DataFrame) -> DataFrame:
    kept = keep_products(rename_snake(extract))
    c = F.col("created_date")
    return product_margin(latest_by(kept, ["product_id"], [c.isNotNull(), c]))


def customer_full_name(customers: DataFrame) -> DataFrame:
    """First and last name joined by one space, skipping a null part; both null gives ''."""
    return customers.withColumn("full_name", F.concat_ws(" ", "first_name", "last_name"))


def valid_customer() -> Column:
    return F.col("customer_id").isNotNull() & F.col("email").isNotNull()


def keep_customers(customers: DataFrame) -> DataFrame:
    return customers.where(valid_customer())


def clean_customers(extract: DataFrame) -> DataFrame:
    kept = keep_customers(rename_snake(extract))
    j = F.col("join_date")
    return customer_full_name(latest_by(kept, ["customer_id"], [j.isNotNull(), j]))


def valid_reading() -> Column:
    return F.col("product_id").isNotNull() & (F.col("quantity") >= 0)


def keep_inventory(inventory: DataFrame) -> DataFrame:
    """Valid readings: a product and a non-negative quantity. Runs before deduplication."""
    return inventory.where(valid_reading())


def dedupe_inventory(inventory: DataFrame) -> DataFrame:
    """Latest reading per (product, warehouse); ties go to the larger quantity. Null warehouse is its own key."""
    return latest_by(inventory, ["product_id", "warehouse_id"], [F.col("last_updated"), F.col("quantity")])


def clean_inventory(extract: DataFrame, as_of) -> DataFrame:
    kept = keep_inventory(rename_snake(extract))
    return dedupe_inventory(kept).withColumn("silver_processed_timestamp", lit_timestamp(as_of))
