"""Money still to be approved for claims already made, from how the claims of earlier months developed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.calendar import lit_date
from tidewater.plans.model import AS_OF, ClaimsModel


def _months(later: Column, earlier: Column) -> Column:
    return F.months_between(F.trunc(later, "month"), F.trunc(earlier, "month")).cast("int")


def claims_reserve(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Approved, expected and outstanding money per claim month (chain ladder).

    A claim's age is the months from claim to processing. The growth of approved money from one age to the next, over
    all claim months old enough to show it, projects each younger month to the age of the oldest one. Claims are
    summed per month and age first, so everything after that is as small as the calendar.
    """
    m = ClaimsModel(spark, root, as_of)
    today, month = lit_date(as_of), F.col("claim_month")
    dated = m.current_claims.where(F.col("claim_date") <= today).join(F.broadcast(m.dim_date), F.col("claim_date") == F.col("full_date"), "left_semi")
    outcomes = m.outcomes_now.where(F.col("processing_date") <= today).select("claim_id", "processing_date", "approved_amount")
    age = F.greatest(_months(F.col("processing_date"), F.col("claim_date")), F.lit(0))
    sums = dated.select("claim_id", "claim_date").join(outcomes, "claim_id", "left").groupBy(
        F.trunc("claim_date", "month").alias("claim_month"), F.when(F.col("processing_date").isNotNull(), age).alias("age")
    ).agg(F.sum("approved_amount").alias("amount")).checkpoint()

    spine = sums.agg(F.min("claim_month").alias("first")).select(
        _months(today, F.col("first")).alias("oldest"), F.explode(F.sequence("first", F.trunc(today, "month"), F.expr("interval 1 month"))).alias("claim_month")
    )
    known = spine.withColumn("known", _months(today, month))
    by_age = Window.partitionBy("claim_month").orderBy("age")
    cells = known.withColumn("age", F.explode(F.sequence(F.lit(0), "known"))).join(sums, ["claim_month", "age"], "left").withColumn(
        "approved", F.coalesce(F.sum("amount").over(by_age), F.lit(0)).cast("decimal(22,2)")
    )
    steps = cells.withColumn("before", F.lag("approved").over(by_age)).where("age > 0").groupBy("age").agg(
        F.sum("approved").cast("double").alias("after"), F.sum("before").cast("double").alias("before")
    )
    growth = steps.select("age", F.when(F.col("before") != 0, F.col("after") / F.col("before")).otherwise(1.0).alias("growth"))
    # The age after the oldest has no growth; it keeps the oldest month in the result.
    ahead = cells.where("age = known").select("claim_month", "approved", F.explode(F.sequence(F.col("known") + 1, F.col("oldest") + 1)).alias("age"))
    expected = ahead.join(growth, "age", "left").groupBy("claim_month", "approved").agg(F.product(F.coalesce("growth", F.lit(1.0))).alias("growth"))
    total = F.col("approved").cast("double") * F.col("growth")
    return expected.select("claim_month", "approved", total.alias("expected"), (total - F.col("approved").cast("double")).alias("reserve"))
