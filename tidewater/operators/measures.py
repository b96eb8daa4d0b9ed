"""Measures: named aggregate columns evaluated under any grouping.

A measure is a function returning an aggregate ``Column``; ``evaluate`` runs
a set of them grouped by any ``by`` list (an empty list gives one row), which
is what a dashboard's filter context amounts to.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIGH_RISK_SCORE = 70


def evaluate(df: DataFrame, by: Sequence[str | Column], measures: Mapping[str, Column]) -> DataFrame:
    """One row per ``by`` group (one row overall when ``by`` is empty) with every measure."""
    aggs = [c.alias(name) for name, c in measures.items()]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def _rows() -> Column:
    return F.count(F.lit(1)).cast("double")


# Claim measures over fact rows.
def high_risk_claims() -> Column:
    return F.count_if(F.col("fraud_score") >= HIGH_RISK_SCORE)


def fraud_detection_rate() -> Column:
    """100 x confirmed frauds over all rows; 0 when there are none."""
    return F.coalesce(F.try_divide(F.lit(100.0) * F.count_if(F.col("fraud_confirmed")), _rows()), F.lit(0.0))


def avg_processing_days() -> Column:
    return F.avg(F.col("processing_days").cast("double"))


def claims_on_time(days: int = 14) -> Column:
    """100 x rows processed within ``days`` over all rows; rows without processing days stay in the denominator."""
    return F.coalesce(F.try_divide(F.lit(100.0) * F.count_if(F.col("processing_days") <= days), _rows()), F.lit(0.0))


# Commerce measures over order rows.
def total_revenue() -> Column:
    return F.sum("order_amount").cast("decimal(22,2)")


def avg_order_value() -> Column:
    return F.avg(F.col("order_amount").cast("double"))


def known_customer_revenue(flag_col: str = "_known") -> Column:
    """Revenue of orders whose customer is known; ``flag_col`` marks those orders."""
    return F.sum(F.when(F.col(flag_col), F.col("order_amount"))).cast("decimal(22,2)")
