"""Nightly batch: silver, then gold, then warehouse, with a run summary of every written table."""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import commerce, insurance
from tidewater.plans.model import AS_OF, ClaimsModel
from tidewater.plans.publish import output_dir

WAREHOUSE = "dw_insurance"
STAR_TABLES = ("dim_customer", "dim_policy", "dim_claim_type", "dim_date", "fact_claims", "fact_claims_daily")

# What the gold scores and the warehouse read of a scored claim.
SCORED_COLUMNS = (
    "claim_id", "policy_id", "customer_id", "claim_amount", "claim_date", "claim_type", "claim_status", "claim_description",
    "police_report_number", "witness_count", "fraud_score", "fraud_risk_category", "total_fraud_flags",
)


def daily_batch_run(spark: SparkSession, root: str, as_of=AS_OF, out: str | None = None) -> DataFrame:
    """Run all silver, gold and warehouse jobs in order and report each written table.

    Gold and warehouse read the silver tables just written, and share the claims scored from them. A step that fails, or needs one that did, is reported as
    FAILED; unrelated steps still run. The summary is appended to an audit table beside the outputs, with the error of
    each failed step.
    """
    base = output_dir(spark, out, "daily_batch_run")
    stamp = str(int(time.time() * 1000))
    results: list[tuple[str, int, int, str, str | None]] = []
    done: set[str] = set()

    def step(tables: dict[str, str], job: Callable[[], dict[str, int]], needs: tuple[str, ...] = ()) -> None:
        """Run a job that returns the rows it wrote, by reported name, and read them back from the `tables` it registered."""
        try:
            if missing := [n for n in needs if n not in done]:
                raise RuntimeError(f"not run, since these steps failed: {', '.join(missing)}")
            written = job()
            for name, table in tables.items():
                back = spark.table(table)
                same = back.count() == written[name]
                results.append((name, written[name], len(back.columns), "SUCCESS" if same else "FAILED", None if same else "the table read back has other rows"))
                done.update([name] if same else [])
        except Exception as error:
            known = {r[0] for r in results}
            results.extend((name, 0, 0, "FAILED", f"{type(error).__name__}: {error}"[:2000]) for name in tables if name not in known)

    def single(name: str, table: str, job: Callable[..., DataFrame], needs: tuple[str, ...] = (), **options) -> None:
        step({name: table}, lambda: {name: job(spark, root, out=base, **options).count()}, needs)

    single("policies_silver", "silver.policies", insurance.policies_silver, as_of=as_of)
    single("claims_silver", "silver.claims", insurance.claims_silver, as_of=as_of)
    single("orders_silver", "silver.orders", commerce.orders_silver, as_of=as_of)
    single("products_silver", "silver.products", commerce.products_silver)
    single("customers_silver", "silver.customers", commerce.customers_silver)
    single("inventory_silver", "silver.inventory", commerce.inventory_silver, as_of=as_of)
    silver = ("policies_silver", "claims_silver")
    layers = {}
    if done.issuperset(silver):
        layers = {"silver_policies": spark.table("silver.policies"), "silver_claims": spark.table("silver.claims")}
        layers["features"] = ClaimsModel(spark, root, as_of, **layers).features.select(*SCORED_COLUMNS).persist()
    single("claim_fraud_scores", "gold.claims_fraud_scores", insurance.claim_fraud_scores, silver, as_of=as_of, **layers)
    step(
        {name: f"{WAREHOUSE}.{name}" for name in STAR_TABLES},
        lambda: {r.object_name: r.row_count for r in insurance.warehouse_load(spark, root, as_of, base, WAREHOUSE, **layers).collect()},
        ("claim_fraud_scores",),
    )
    if layers:
        layers["features"].unpersist()
    summary = spark.createDataFrame(results, "table_name string, row_count bigint, column_count int, status string, error string")
    audit = os.path.join(out, "run_audit") if out else os.path.join(base, "run_audit")
    summary.withColumn("run_started", F.lit(stamp)).write.mode("append").parquet(audit)
    return summary.drop("error")
