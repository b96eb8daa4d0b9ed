"""Hand-worked boundary cases for the fraud rules and the building-block operators."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.functions.calendar import sunday_week
from tidewater.functions.parsing import parse_decimal, parse_int, parse_iso_date
from tidewater.operators import cleaning, fraud
from tidewater.operators.dedupe import latest_by
from tidewater.operators.keys import dense_keys, extend_keys
from tidewater.operators.warehouse import dim_date

CLAIM_COLS = "claim_id string, policy_id string, claim_date date, claim_type string, claim_amount decimal(12,2), police_report_number string, claim_description string"
POLICY_COLS = "policy_id string, policy_type string, coverage_amount decimal(12,2), premium_amount decimal(12,2), customer_age int, prior_claims_count int"
BASE_DAY = dt.date(2025, 3, 1)


def _score(spark, claims, policies):
    c = spark.createDataFrame(claims, CLAIM_COLS)
    p = spark.createDataFrame(policies, POLICY_COLS)
    return {r.claim_id: r for r in fraud.rule_features(c, p).collect()}


def _base(claim_id="C1", policy="P1", day=BASE_DAY, ctype="Property", amount="1000", report="R1", text="hail damage"):
    return (claim_id, policy, day, ctype, Decimal(amount), report, text)


def _policy(policy="P1", coverage="100000", age=40):
    return (policy, "Home", Decimal(coverage), Decimal("900"), age, 0)


CASES = [
    ("base", _base(), _policy(), 0, "NO_RISK"),
    ("at coverage", _base(amount="100000.00"), _policy(), 0, "NO_RISK"),
    ("over coverage", _base(amount="100000.01"), _policy(), 30, "LOW_RISK"),
    ("young at 80 percent", _base(amount="80000.00"), _policy(age=24), 0, "NO_RISK"),
    ("age 25", _base(amount="90000"), _policy(age=25), 0, "NO_RISK"),
    ("young over 80 percent", _base(amount="80000.01"), _policy(age=24), 15, "LOW_RISK"),
    ("auto at limit no report", _base(ctype="Auto", amount="50000.00", report=None), _policy(), 0, "NO_RISK"),
    ("auto empty report", _base(ctype="Auto", amount="60000", report=""), _policy(), 0, "NO_RISK"),
    ("auto over limit no report", _base(ctype="Auto", amount="50000.01", report=None), _policy(), 25, "LOW_RISK"),
    ("keyword inside a word", _base(text="UNINTENTIONAL"), _policy(), 10, "LOW_RISK"),
    ("hyphenated keyword", _base(text="third-party"), _policy(), 0, "NO_RISK"),
    ("null text", _base(text=None), _policy(), 0, "NO_RISK"),
    ("two rules", _base(amount="120000", text="accidental"), _policy(), 40, "MEDIUM_RISK"),
    ("three rules, medium by score", _base(ctype="Auto", amount="120000", report=None, text="accidental"), _policy(), 65, "MEDIUM_RISK"),
    ("high", _base(ctype="Auto", amount="120000", report=None), _policy(age=24), 70, "HIGH_RISK"),
]


@pytest.mark.parametrize("name,claim,policy,score,category", CASES, ids=[c[0] for c in CASES])
def test_rule_boundaries(spark, name, claim, policy, score, category):
    r = _score(spark, [claim], [policy])["C1"]
    assert (r.fraud_score, r.fraud_risk_category) == (score, category)


def test_unknown_policy_keeps_claim(spark):
    r = _score(spark, [_base(policy="NOPE", ctype="Auto", amount="120000", report=None)], [_policy()])["C1"]
    assert (r.fraud_score, r.fraud_risk_category, r.coverage_amount) == (25, "LOW_RISK", None)


def test_all_rules_fire_for_fourth_claim_in_window(spark):
    claims = [_base(claim_id=f"E{i}", day=BASE_DAY - dt.timedelta(days=10 * i)) for i in range(1, 4)]
    claims.append(_base(ctype="Auto", amount="120000", report=None, text="gang related"))
    r = _score(spark, claims, [_policy(age=24)])["C1"]
    assert (r.claims_in_90days, r.fraud_score) == (4, 100)


def test_window_edges(spark):
    first = [_base(claim_id=f"A{d}", day=BASE_DAY + dt.timedelta(days=d)) for d in (0, 30, 60, 90)]
    second = [_base(claim_id=f"B{d}", policy="P2", day=BASE_DAY + dt.timedelta(days=d)) for d in (0, 30, 60, 91)]
    got = _score(spark, first + second, [_policy(), _policy("P2")])
    assert [got[f"A{d}"].claims_in_90days for d in (0, 30, 60, 90)] == [1, 2, 3, 4]
    assert [got[f"B{d}"].claims_in_90days for d in (0, 30, 60, 91)] == [1, 2, 3, 3]


def test_same_day_peers_count_each_other(spark):
    got = _score(spark, [_base(claim_id=f"S{i}") for i in range(4)], [_policy()])
    assert all(r.claims_in_90days == 4 and r.rule2_fraud_flag == 1 for r in got.values())


def test_parsing(spark):
    df = spark.createDataFrame([(" 250000 ", "1.5e5", "12,500.00", "N/A", "-3", "2024-02-30", "2024-1-5", "2024-02-28")], "a string, b string, c string, d string, e string, f string, g string, h string")
    r = df.select(
        parse_decimal("a"), parse_decimal("b"), parse_decimal("c"), parse_decimal("d"), parse_int("e"),
        parse_iso_date("f"), parse_iso_date("g"), parse_iso_date("h"),
    ).first()
    assert list(r) == [Decimal("250000.00"), Decimal("150000.00"), None, None, -3, None, None, dt.date(2024, 2, 28)]


def test_margin_and_full_name(spark):
    products = spark.createDataFrame([("p1", Decimal("80"), Decimal("50")), ("p2", Decimal("50"), Decimal("80")), ("p3", Decimal("0"), Decimal("5"))], "product_id string, price decimal(10,2), cost decimal(10,2)")
    got = {r.product_id: r.profit_margin_pct for r in cleaning.product_margin(products).collect()}
    assert got == {"p1": Decimal("37.50"), "p2": Decimal("-60.00"), "p3": None}
    names = spark.createDataFrame([("Ana", None), (None, None)], "first_name string, last_name string")
    assert [r.full_name for r in cleaning.customer_full_name(names).collect()] == ["Ana", ""]


def test_inventory_filter_runs_before_dedupe(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [("i1", "P", "Main", 5, t), ("i2", "P", "Main", 7, t + dt.timedelta(hours=1)), ("i3", "P", "Main", -1, t + dt.timedelta(hours=2)),
            ("i4", "Q", None, 3, t), ("i5", "Q", None, 4, t)]
    raw = spark.createDataFrame(rows, "InventoryID string, ProductID string, WarehouseID string, Quantity int, LastUpdated timestamp")
    got = {(r.product_id, r.warehouse_id): r.quantity for r in cleaning.clean_inventory(raw, "2025-12-31").collect()}
    assert got == {("P", "Main"): 7, ("Q", None): 4}


def test_latest_by_keeps_null_keys_and_ranks_nulls_last(spark):
    rows = [("k", 1, None), ("k", 2, dt.date(2024, 1, 1)), (None, 3, dt.date(2024, 1, 2)), (None, 4, None)]
    df = spark.createDataFrame(rows, "k string, v int, d date")
    d = F.col("d")
    got = {r.k: r.v for r in latest_by(df, ["k"], [d.isNotNull(), d]).collect()}
    assert got == {"k": 2, None: 3}


def test_calendar_weeks(spark):
    dates = dim_date(spark).where(F.col("full_date") <= F.lit("2021-01-03").cast("date")).orderBy("full_date").collect()
    assert [(r.week, r.day_of_week, r.is_weekend) for r in dates] == [(1, 6, False), (1, 7, True), (2, 1, True)]
    df = spark.createDataFrame([(dt.date(2023, 12, 31),), (dt.date(2024, 1, 6),), (dt.date(2024, 1, 7),)], "d date")
    assert [r[0] for r in df.select(sunday_week("d")).collect()] == [53, 1, 2]


def test_dense_keys_are_contiguous_in_ordinal_order(spark):
    ids = [f"id{i:05d}" for i in range(3000)] + ["Z", "a", "é", None]
    df = spark.createDataFrame([(x,) for x in ids], "id string").repartition(7)
    got = {r.id: r.k for r in dense_keys(df, "id", "k").collect()}
    expected = {x: i + 1 for i, x in enumerate(sorted(x for x in ids if x is not None))}
    assert got == expected


def test_extend_keys_keeps_old_keys(spark):
    old = spark.createDataFrame([("b", 1), ("d", 2)], "id string, k long")
    new = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "id string")
    got = {r.id: (r.k, r.is_new) for r in extend_keys(old, new, "id", "k").collect()}
    assert got == {"b": (1, False), "d": (2, False), "a": (3, True), "c": (4, True), "e": (5, True)}


def test_claim_versions_latest_versus_all(spark):
    # Two policy versions and two same-day claims: only current versions are joined.
    t1, t2 = "2025-01-01T00:00:00", "2025-02-01T00:00:00"
    pol = spark.createDataFrame(
        [("policy_updated", "P1", "C1", "PN", "Home", "100000", "900", None, None, "Active", None, None, t1, "h1", "SRC"),
         ("policy_updated", "P1", "C1", "PN", "Home", "50000", "900", None, None, "Active", None, None, t2, "h2", "SRC")],
        "event_type string, policy_id string, customer_id string, policy_number string, policy_type string, coverage_amount string, premium_amount string, start_date string, end_date string, policy_status string, customer struct<name:string,age:string,location:string,claim_history_count:string>, timestamp string, ingestion_timestamp string, event_hash string, source_system string",
    )
    policies = cleaning.current_versions(cleaning.clean_policies(pol, "2025-12-31"), "policy_id")
    assert [r.coverage_amount for r in policies.collect()] == [Decimal("50000.00")]


def test_versions_all_multiplies_rows_latest_does_not(spark):
    from tidewater.plans.model import ClaimsModel

    # Made-up events: two same-day claims on one policy with two policy versions.
    S = "string"
    pol_schema = (
        f"event_type {S}, policy_id {S}, customer_id {S}, policy_number {S}, policy_type {S}, coverage_amount {S}, premium_amount {S}, "
        f"start_date {S}, end_date {S}, policy_status {S}, customer struct<name:{S},age:{S},location:{S},claim_history_count:{S}>, "
        f"timestamp {S}, ingestion_timestamp {S}, event_hash {S}, source_system {S}"
    )
    pols = spark.createDataFrame(
        [("policy_created", "P1", "C1", "PN", "Home", "100000", "900", None, None, "Active", ("N", "40", "X", "0"), None, "2025-01-01T00:00:00", "h1", "S"),
         ("policy_updated", "P1", "C1", "PN", "Home", "100000", "900", None, None, "Active", ("N", "40", "X", "0"), None, "2025-02-01T00:00:00", "h2", "S")],
        pol_schema,
    )
    claim_schema = ", ".join(f"{c} {S}" for c in (
        "claim_id", "policy_id", "customer_id", "claim_amount", "claim_date", "claim_type", "claim_status", "claim_description", "injury_type",
        "medical_provider", "police_report_number", "witness_count", "estimated_repair_cost", "timestamp", "ingestion_timestamp", "event_hash", "source_system"))
    claims = spark.createDataFrame(
        [(f"CL{i}", "P1", "C1", "1000", "2025-03-01", "Property", "Filed", "hail damage", None, None, "R1", "0", None, None, "2025-03-01T00:00:00", f"c{i}", "S")
         for i in (1, 2)],
        claim_schema,
    )
    latest = ClaimsModel(spark, "unused", policy_events=pols, claim_events=claims).scores.collect()
    every = ClaimsModel(spark, "unused", versions="all", policy_events=pols, claim_events=claims).scores.collect()
    assert sorted(r.fraud_score for r in latest) == [0, 0]
    assert sorted(r.fraud_score for r in every) == [20, 20, 20, 20]


def test_truncated_average_option(spark):
    from tidewater.operators.warehouse import claims_by_risk_category, dim_claim_type

    fact = spark.createDataFrame(
        [("LOW_RISK", 1, 10, False, Decimal("1.00")), ("LOW_RISK", 1, 15, True, Decimal("2.00"))],
        "fraud_risk_category string, claim_type_key int, fraud_score int, fraud_confirmed boolean, claim_amount decimal(12,2)",
    )
    types = dim_claim_type(spark)
    assert claims_by_risk_category(fact, types).first().avg_fraud_score == 12.5
    assert claims_by_risk_category(fact, types, truncate_avg=True).first().avg_fraud_score == 12.0


def test_constraints_of_small_tables(spark):
    from tidewater.operators.quality import audit_constraints

    tables = {
        "parent": spark.createDataFrame([(1, "a"), (2, "b"), (2, "toolong"), (None, None), (None, "b")], "id int, name string"),
        "child": spark.createDataFrame([(1,), (3,), (3,), (None,)], "parent_id int"),
        "empty": spark.createDataFrame([], "id int"),
    }
    rules = {
        "parent": {"not_null": {"id": None}, "unique": {"id": None, "name": None}, "max_length": {"name": 3}},
        "child": {"foreign_key": {"parent_id": ("parent", "id")}}, "empty": {"unique": {"id": None}},
    }
    report = audit_constraints(tables, rules)
    assert {tuple(r) for r in report.collect()} == {
        ("parent", "not_null", "id", 2, 5), ("parent", "unique", "id", 2, 5), ("parent", "unique", "name", 2, 5), ("parent", "max_length", "name", 1, 5),
        ("child", "foreign_key", "parent_id", 2, 4), ("empty", "unique", "id", 0, 0),
    }
