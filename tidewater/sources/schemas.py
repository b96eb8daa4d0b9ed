"""Explicit schemas of the raw inputs.

Landed insurance events hold every scalar as text, exactly as a JSON reader
sees them; typing happens in the silver jobs so that one bad value loses only
itself. Reading with a fixed schema avoids an inference pass over the data and
keeps fields that happen to be absent from one batch.
"""

from pyspark.sql import types as T

S = T.StringType()

CUSTOMER_STRUCT = T.StructType(
    [T.StructField(n, S) for n in ("name", "age", "location", "claim_history_count")]
)

POLICY_EVENT = T.StructType(
    [
        T.StructField(n, S)
        for n in (
            "event_type", "policy_id", "customer_id", "policy_number", "policy_type",
            "coverage_amount", "premium_amount", "start_date", "end_date", "policy_status",
        )
    ]
    + [T.StructField("customer", CUSTOMER_STRUCT)]
    + [T.StructField(n, S) for n in ("timestamp", "ingestion_timestamp", "event_hash", "source_system")]
)

CLAIM_EVENT = T.StructType(
    [
        T.StructField(n, S)
        for n in (
            "claim_id", "policy_id", "customer_id", "claim_amount", "claim_date", "claim_type",
            "claim_status", "claim_description", "injury_type", "medical_provider",
            "police_report_number", "witness_count", "estimated_repair_cost", "timestamp",
            "ingestion_timestamp", "event_hash", "source_system",
        )
    ]
)

INTAKE_REQUEST = T.StructType(
    [
        T.StructField("request_id", S),
        T.StructField("endpoint", S),
        T.StructField("body", S),
        T.StructField("received_at", T.TimestampType()),
    ]
)

D12 = T.DecimalType(12, 2)
D10 = T.DecimalType(10, 2)

CLAIM_OUTCOME = T.StructType(
    [
        T.StructField("claim_id", S),
        T.StructField("processing_date", T.DateType()),
        T.StructField("approved_amount", D12),
        T.StructField("deductible_amount", D12),
        T.StructField("fraud_confirmed", T.BooleanType()),
        T.StructField("confirmed_at", T.TimestampType()),
        T.StructField("investigator", S),
        T.StructField("team", S),
        T.StructField("processing_cost", D12),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

ORDER_EXTRACT = T.StructType(
    [
        T.StructField("OrderID", S),
        T.StructField("CustomerID", S),
        T.StructField("OrderDate", T.DateType()),
        T.StructField("OrderAmount", D12),
        T.StructField("Currency", S),
        T.StructField("OrderStatus", S),
        T.StructField("ShippingAddress", S),
        T.StructField("ShippingCountry", S),
        T.StructField("PaymentMethod", S),
        T.StructField("CreatedDate", T.TimestampType()),
        T.StructField("UpdatedDate", T.TimestampType()),
    ]
)

ORDER_LINE = T.StructType(
    [
        T.StructField("order_id", S),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", S),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("line_amount", D12),
        T.StructField("returned", T.BooleanType()),
    ]
)

PRODUCT_EXTRACT = T.StructType(
    [
        T.StructField("ProductID", S),
        T.StructField("ProductName", S),
        T.StructField("Category", S),
        T.StructField("Subcategory", S),
        T.StructField("Price", D10),
        T.StructField("Cost", D10),
        T.StructField("SKU", S),
        T.StructField("CurrentStock", T.IntegerType()),
        T.StructField("ReorderLevel", T.IntegerType()),
        T.StructField("IsActive", T.BooleanType()),
        T.StructField("CreatedDate", T.TimestampType()),
    ]
)

CUSTOMER_EXTRACT = T.StructType(
    [
        T.StructField("CustomerID", S),
        T.StructField("FirstName", S),
        T.StructField("LastName", S),
        T.StructField("Email", S),
        T.StructField("Country", S),
        T.StructField("City", S),
        T.StructField("JoinDate", T.DateType()),
        T.StructField("TotalOrders", T.IntegerType()),
        T.StructField("LifetimeValue", D12),
        T.StructField("IsActive", T.BooleanType()),
    ]
)

INVENTORY_UPDATE = T.StructType(
    [
        T.StructField("InventoryID", S),
        T.StructField("ProductID", S),
        T.StructField("WarehouseID", S),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("LastUpdated", T.TimestampType()),
    ]
)

WEB_EVENT = T.StructType(
    [
        T.StructField("event_id", S),
        T.StructField("user_id", S),
        T.StructField("session_id", S),
        T.StructField("ts", T.TimestampType()),
        T.StructField("stage", S),
        T.StructField("page_url", S),
    ]
)

SURVEY_RESPONSE = T.StructType(
    [
        T.StructField("response_id", S),
        T.StructField("customer_id", S),
        T.StructField("survey_date", T.DateType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("comment", S),
    ]
)

SUBSCRIPTION = T.StructType(
    [
        T.StructField("subscription_id", S),
        T.StructField("customer_id", S),
        T.StructField("plan", S),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("monthly_fee", D12),
    ]
)

ACQUISITION_SPEND = T.StructType(
    [T.StructField("spend_id", S), T.StructField("month", T.DateType()), T.StructField("channel", S), T.StructField("amount", D12)]
)

MARKET = T.StructType(
    [
        T.StructField("country", S),
        T.StructField("market", S),
        T.StructField("revenue_target", D12),
        T.StructField("orders_target", T.LongType()),
    ]
)

DEPARTMENT_TARGET = T.StructType(
    [
        T.StructField("metric", S),
        T.StructField("target", D12),
        T.StructField("warn", D12),
        T.StructField("higher_is_better", T.BooleanType()),
    ]
)

CLAIMANT_SURVEY = T.StructType(
    [
        T.StructField("response_id", S),
        T.StructField("claim_id", S),
        T.StructField("survey_date", T.DateType()),
        T.StructField("score", T.IntegerType()),
    ]
)

RAW_TABLES = {
    "intake_requests": INTAKE_REQUEST,
    "policy_events": POLICY_EVENT,
    "claim_events": CLAIM_EVENT,
    "claim_outcomes": CLAIM_OUTCOME,
    "order_extract": ORDER_EXTRACT,
    "order_lines": ORDER_LINE,
    "product_extract": PRODUCT_EXTRACT,
    "customer_extract": CUSTOMER_EXTRACT,
    "inventory_updates": INVENTORY_UPDATE,
    "web_events": WEB_EVENT,
    "survey_responses": SURVEY_RESPONSE,
    "subscriptions": SUBSCRIPTION,
    "acquisition_spend": ACQUISITION_SPEND,
    "markets": MARKET,
    "department_targets": DEPARTMENT_TARGET,
    "claimant_surveys": CLAIMANT_SURVEY,
}
