"""Lazily built layers of the claims model, shared by the insurance jobs and reports.

Every attribute is a DataFrame derived from the raw tables below ``root``;
nothing is computed until an action runs, except dense surrogate keys, which
are materialized when first needed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cleaning, fraud, warehouse
from tidewater.session import prepare
from tidewater.sources.tables import read_raw

AS_OF = "2025-12-31 00:00:00"
CUTOFF = "2025-07-01 00:00:00"

#: Warehouse tables that give out surrogate keys: natural key and key.
KEYED_TABLES = {"dim_customer": ("customer_id", "customer_key"), "dim_policy": ("policy_id", "policy_key"), "fact_claims": ("claim_id", "claim_key")}


def stored_keys(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The surrogate keys that the last load of the warehouse ``database`` holds, by key column."""
    tables = {f"{database}.{table}": columns for table, columns in KEYED_TABLES.items()}
    return {key: spark.table(table).select(natural, key) for table, (natural, key) in tables.items() if spark.catalog.tableExists(table)}


class ClaimsModel:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of=AS_OF,
        rules: fraud.RuleParams = fraud.RuleParams(),
        versions: str = "latest",
        surrogate_keys: bool = True,
        known_keys: dict[str, DataFrame] | None = None,
        **layers: DataFrame,
    ):
        """``layers`` replaces named layers (for example ``claim_events`` or ``silver_claims``) with given frames.

        ``versions="latest"`` scores each claim's current version against each
        policy's current version. ``versions="all"`` joins every silver claim
        version to every silver policy version instead, which multiplies rows
        per policy version and inflates the 90-day count; it exists to
        reproduce scores computed that way.

        ``surrogate_keys=False`` uses natural ids as keys, for reports that
        join on keys but never return them. ``known_keys`` holds keys given out
        before, by key column; they stay as they are.
        """
        if versions not in ("latest", "all"):
            raise ValueError("versions must be 'latest' or 'all'")
        self.spark = prepare(spark)
        self.root = root
        self.as_of = as_of
        self.rules = rules
        self.versions = versions
        self.surrogate_keys = surrogate_keys
        self.known_keys = known_keys or {}
        self._given = set(layers)
        for name, df in layers.items():
            if not isinstance(getattr(type(self), name, None), cached_property):
                raise ValueError(f"unknown layer {name!r}")
            self.__dict__[name] = df

    # raw
    @cached_property
    def policy_events(self) -> DataFrame:
        return read_raw(self.spark, self.root, "policy_events")

    @cached_property
    def claim_events(self) -> DataFrame:
        return read_raw(self.spark, self.root, "claim_events")

    @cached_property
    def outcomes(self) -> DataFrame:
        return read_raw(self.spark, self.root, "claim_outcomes")

    # silver
    @cached_property
    def typed_policies(self) -> DataFrame:
        return cleaning.type_policies(cleaning.policy_events_read(self.policy_events), self.as_of)

    @cached_property
    def typed_claims(self) -> DataFrame:
        return cleaning.type_claims(self.claim_events, self.as_of)

    @cached_property
    def silver_policies(self) -> DataFrame:
        return cleaning.clean_policies(self.policy_events, self.as_of)

    @cached_property
    def silver_claims(self) -> DataFrame:
        return cleaning.clean_claims(self.claim_events, self.as_of)

    @cached_property
    def current_policies(self) -> DataFrame:
        if self.versions == "all":
            return self.silver_policies
        if "silver_policies" in self._given:
            return cleaning.current_versions(self.silver_policies, "policy_id")
        return cleaning.current_from_typed(self.typed_policies, "policy_id", cleaning.POLICY_COLUMNS)

    @cached_property
    def current_claims(self) -> DataFrame:
        if self.versions == "all":
            return self.silver_claims
        if "silver_claims" in self._given:
            return cleaning.current_versions(self.silver_claims, "claim_id")
        return cleaning.current_from_typed(self.typed_claims, "claim_id", cleaning.CLAIM_COLUMNS)

    # gold
    @cached_property
    def features(self) -> DataFrame:
        return fraud.rule_features(self.current_claims, self.current_policies, self.rules, count_after_join=self.versions == "all")

    @cached_property
    def scores(self) -> DataFrame:
        return fraud.score_table(self.features, self.as_of)

    # warehouse
    @cached_property
    def outcomes_now(self) -> DataFrame:
        return warehouse.current_outcomes(self.outcomes)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return warehouse.dim_customer(self.silver_policies, self.surrogate_keys, self.known_keys.get("customer_key"))

    @cached_property
    def dim_policy(self) -> DataFrame:
        return warehouse.dim_policy(self.current_policies, self.surrogate_keys, self.known_keys.get("policy_key"))

    @cached_property
    def dim_claim_type(self) -> DataFrame:
        return warehouse.dim_claim_type(self.spark)

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date(self.spark)

    @cached_property
    def fact_wide(self) -> DataFrame:
        return warehouse.fact_claims_wide(
            self.features, self.outcomes_now, self.dim_policy, self.dim_customer, self.dim_claim_type, self.as_of, self.surrogate_keys,
            self.known_keys.get("claim_key"),
        )

    @cached_property
    def fact(self) -> DataFrame:
        return warehouse.fact_claims(self.fact_wide)

    @cached_property
    def star(self) -> DataFrame:
        """The wide fact with the customer and policy attributes reports slice by."""
        cust = self.dim_customer.select(
            "customer_key", F.col("customer_name"), F.col("age"), F.col("location"),
            F.col("prior_claims_count").alias("customer_prior_claims"), F.col("risk_tier"),
        )
        pol = self.dim_policy.select("policy_key", "policy_type", "coverage_amount")
        return self.fact_wide.join(cust, "customer_key", "left").join(pol, "policy_key", "left")
