"""Data-quality checks returning violation counts as rows.

All row-level checks on one table share a single scan: they are conditional
counts in one aggregate, unpivoted to ``(entity, check_name, violations, total)``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.calendar import lit_date


def count_violations(df: DataFrame, entity: str, checks: Mapping[str, Column]) -> DataFrame:
    """One row per check: rows where the check's condition is true, and all rows.

    A condition that is null (a null value in a comparison) is not a violation.
    """
    names = list(checks)
    agg = df.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}") for i, cond in enumerate(checks.values())],
        F.count(F.lit(1)).alias("total"),
    )
    stacked = agg.select(
        F.lit(entity).alias("entity"),
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"c{i}").alias("violations")) for i, n in enumerate(names)])
        ).alias("chk"),
        "total",
    )
    return stacked.select("entity", "chk.check_name", F.col("chk.violations").cast("long").alias("violations"), F.col("total").cast("long"))


def policy_checks() -> dict[str, Column]:
    return {
        "null_policy_id": F.col("policy_id").isNull(),
        "null_customer_id": F.col("customer_id").isNull(),
        "non_positive_coverage": F.col("coverage_amount") <= 0,
    }


def claim_checks(as_of) -> dict[str, Column]:
    return {
        "null_claim_id": F.col("claim_id").isNull(),
        "non_positive_amount": F.col("claim_amount") <= 0,
        "future_claim_date": F.col("claim_date") > lit_date(as_of),
    }


def order_checks() -> dict[str, Column]:
    return {
        "null_order_id": F.col("order_id").isNull(),
        "null_customer_id": F.col("customer_id").isNull(),
        "non_positive_amount": F.col("order_amount") <= 0,
    }


def product_checks() -> dict[str, Column]:
    return {
        "null_product_name": F.col("product_name").isNull(),
        "negative_price": F.col("price") < 0,
    }


def customer_checks() -> dict[str, Column]:
    first, last = F.col("first_name"), F.col("last_name")
    blank = F.trim(F.concat_ws(" ", first, last)) == ""
    return {
        "null_email": F.col("email").isNull(),
        "missing_full_name": (first.isNull() & last.isNull()) | blank,
    }


def audit_constraints(tables: Mapping[str, DataFrame], constraints: Mapping[str, Mapping[str, Mapping]]) -> DataFrame:
    """Violations of the declared constraints of several tables: table_name, check_name, column_name, violations, total.

    ``constraints`` has, per table and check, the columns with what the check needs: ``not_null`` and ``unique`` nothing,
    ``max_length`` a number of characters, ``foreign_key`` the table and column referred to. For ``unique`` all rows count
    whose value occurs more than once; a null value is neither repeated nor an orphan.

    Each table is read once. Its rows give one item per constraint, tagged with the constraint's number, and a single
    aggregation by constraint and value counts items in every scan task before it shuffles them.
    """
    checks = [(table, check, column, need) for table, own in constraints.items() for check, columns in own.items() for column, need in columns.items()]
    none, one, text = F.lit(0).cast("long"), F.lit(1).cast("long"), F.lit(None).cast("string")
    item = lambda no, value, rows, parents, bad: F.struct(F.lit(no).alias("no"), value.alias("value"), rows.alias("rows"), parents.alias("parents"), bad.cast("long").alias("bad"))
    items: dict[str, list[Column]] = {}
    for no, (table, check, column, need) in enumerate(checks):
        value, own = F.col(column), items.setdefault(table, [])
        if check == "not_null":
            own.append(item(no, text, one, none, value.isNull()))
        elif check == "max_length":
            own.append(item(no, text, one, none, F.coalesce(F.char_length(value) > need, F.lit(False))))
        else:
            own.append(item(no, value.cast("string"), one, none, none))
        if check == "foreign_key":
            items.setdefault(need[0], []).append(item(no, F.col(need[1]).cast("string"), none, one, none))
    tagged = reduce(DataFrame.unionByName, [tables[table].select(F.explode(F.array(*own)).alias("item")).select("item.*") for table, own in items.items()])
    counted = tagged.groupBy("no", "value").agg(*[F.sum(c).alias(c) for c in ("rows", "parents", "bad")])
    of = lambda check: F.col("no").isin([no for no, row in enumerate(checks) if row[1] == check]) & F.col("value").isNotNull()
    violations = F.when(of("unique"), F.when(F.col("rows") > 1, F.col("rows"))).when(of("foreign_key"), F.when(F.col("parents") == 0, F.col("rows"))).otherwise(F.col("bad"))
    found = counted.groupBy("no").agg(F.sum(violations).alias("violations"), F.sum("rows").alias("total"))
    names = tagged.sparkSession.createDataFrame([(no, *row[:3]) for no, row in enumerate(checks)], "no int, table_name string, check_name string, column_name string")
    return names.join(found, "no", "left").select("table_name", "check_name", "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("violations", "total")])


def check_range(df: DataFrame, name: str, cond: Column) -> DataFrame:
    """Rows where ``cond`` (the out-of-range test) is true; nulls never violate."""
    return df.agg(
        F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias("violations"), F.count(F.lit(1)).cast("long").alias("total")
    ).select(F.lit(name).alias("check_name"), "violations", "total")


def check_freshness(df: DataFrame, name: str, ts_col: str, as_of: Column, hours: int = 24) -> DataFrame:
    """1 when the newest row is more than ``hours`` before ``as_of`` (or there is none), else 0."""
    newest = df.agg(F.max(ts_col).alias("_newest"))
    stale = F.col("_newest").isNull() | (F.col("_newest") < as_of - F.expr(f"INTERVAL {int(hours)} HOURS"))
    return newest.select(
        F.lit(name).alias("check_name"), F.when(stale, 1).otherwise(0).cast("long").alias("violations"), F.lit(1).cast("long").alias("total")
    )
