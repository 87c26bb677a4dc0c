"""Customer segmentation by recency, frequency and spend (RFM).

Each customer gets three quartile scores, 4 being best: R ranks recency
descending, F order count ascending, M spend ascending, NULL lowest and ties
broken by customer id. A large customer base is not ranked: the first customer of each
quartile is found by counting, and the others are compared with these nine. The
approximate variant takes the boundaries from a bounded sample instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.calendar import DEFAULT_AS_OF, days_between, ts_literal
from shelfwise.functions.exact import count, money, pct
from shelfwise.operators.ranking import ROWS_PER_BUCKET, bucket_of, first_places, row_at, sorted_sample
from shelfwise.sources.schema import CANCELLED
from shelfwise.sources.workspace import materialize, materialized

TimeLike = str | dt.datetime | dt.date

# (score column, measure, ascending): the ranking order of each score.
SCORES = (
    ("r_score", "recency_days", False),
    ("f_score", "order_count", True),
    ("m_score", "total_spend", True),
)

OUTPUT = ["first_name", "last_name", "recency_days", "order_count", "total_spend", "segment"]


def customer_activity(customers: DataFrame, orders: DataFrame, as_of: TimeLike = DEFAULT_AS_OF) -> DataFrame:
    """Per customer with a non-cancelled order: recency, order count and spend.

    A NULL status is not counted, lower-case 'cancelled' is. Orders are summed
    per customer before the name join, which sees one row per customer.
    """
    kept = orders.where(
        F.col("status").isNotNull() & (F.col("status") != F.lit(CANCELLED)) & F.col("customer_id").isNotNull()
    )
    stats = kept.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.count("order_id").alias("order_count"),
        F.sum("total_amount").alias("total_spend"),
    )
    joined = stats.join(customers.select("customer_id", "first_name", "last_name"), "customer_id")
    return joined.select(
        "customer_id",
        "first_name",
        "last_name",
        days_between(F.col("last_order"), ts_literal(as_of)).alias("recency_days"),
        count(F.col("order_count")).alias("order_count"),
        money(F.col("total_spend")).alias("total_spend"),
    )


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """First match wins: all 4 → CHAMPION; R 1 → LOST; F 4 → LOYAL; else STANDARD."""
    return (
        F.when((r == 4) & (f == 4) & (m == 4), F.lit("CHAMPION"))
        .when(r == 1, F.lit("LOST"))
        .when(f == 4, F.lit("LOYAL"))
        .otherwise(F.lit("STANDARD"))
    )


def rfm_scores(activity: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET, at_most: int | None = None) -> DataFrame:
    """Add exact r_score, f_score and m_score (ntile(4) semantics) to customer activity.

    Up to `rows_per_bucket` customers, each score is one ordered window. Beyond, activity
    is written once to find the boundaries, which the returned plan holds as values.
    `at_most` is a known bound on the number of customers.
    """
    orders = {score: [(measure, ascending), ("customer_id", True)] for score, measure, ascending in SCORES}
    if (activity.count() if at_most is None else at_most) <= rows_per_bucket:
        for score, measure, ascending in SCORES:
            first = F.col(measure).asc_nulls_first() if ascending else F.col(measure).desc_nulls_last()
            activity = activity.withColumn(score, F.ntile(4).over(Window.orderBy(first, "customer_id")).cast("bigint"))
        return activity
    dtypes = {f.name: f.dataType for f in activity.schema.fields}
    with materialized(activity) as stored:
        n = stored.count()
        bounds = {score: [row_at(stored, order, place, n) for place in first_places(n)] for score, order in orders.items()}
    return activity.withColumns({s: (bucket_of(o, dtypes, bounds[s]) + 1).cast("bigint") for s, o in orders.items()})


def rfm_segments(customers: DataFrame, orders: DataFrame, as_of: TimeLike = DEFAULT_AS_OF) -> DataFrame:
    """Customers labelled CHAMPION, LOST, LOYAL or STANDARD from exact quartiles."""
    scored = rfm_scores(customer_activity(customers, orders, as_of), at_most=customers.count())
    return scored.select(
        *OUTPUT[:-1], segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment")
    )


def _boundaries(sample: list[tuple], n: int) -> list[tuple]:
    """Sample rows standing at the first rank of each quartile after the first."""
    m = len(sample)
    return [sample[min(m - 1, (place * m) // n)] for place in first_places(n) if m]


def rfm_segments_approx(
    customers: DataFrame,
    orders: DataFrame,
    as_of: TimeLike = DEFAULT_AS_OF,
    sample_rows: int = 200_000,
) -> DataFrame:
    """RFM segments whose quartile boundaries come from a bounded sorted sample.

    The sample holds about `sample_rows` (measure, customer id) tuples per score;
    each customer's score is one plus the number of boundaries at or before it.
    With all customers sampled this equals the exact segmentation; otherwise a
    score can be off by one only near a boundary, by the sample's rank error
    (about n / sqrt(sample_rows)). Measures stay exact.
    """
    activity = materialize(customer_activity(customers, orders, as_of))
    n = activity.count()
    dtypes = {f.name: f.dataType for f in activity.schema.fields}
    scored = activity
    for score, measure, ascending in SCORES:
        order = [(measure, ascending), ("customer_id", True)]
        bounds = _boundaries(sorted_sample(activity, order, sample_rows, n=n), n)
        scored = scored.withColumn(score, (bucket_of(order, dtypes, bounds) + F.lit(1)).cast("bigint"))
    return scored.select(
        *OUTPUT[:-1], segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")).alias("segment")
    )


def customers_by_spend(rfm: DataFrame) -> DataFrame:
    """The segmentation report, highest total spend first (NULL last)."""
    return rfm.orderBy(F.col("total_spend").desc_nulls_last())


def rfm_segment_summary(rfm: DataFrame) -> DataFrame:
    """Customers, orders and spend per segment, for campaign sizing."""
    return rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("order_count").alias("orders"),
        money(F.sum("total_spend")).alias("spend"),
    )


def retention_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers who first ordered in one month, and what they order in each later month.

    Orders are summed per customer and month first, so that a busy account is one row a
    month before its first month is looked up.
    """
    kept = orders.where(
        F.col("status").isNotNull() & (F.col("status") != F.lit(CANCELLED)) & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    monthly = (
        kept.groupBy("customer_id", F.trunc(F.to_date("order_date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("spend"))
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    )
    since = F.months_between("month", "cohort_month").cast("long")
    cohorts = monthly.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("orders").alias("orders"), F.coalesce(F.sum("spend"), F.lit(0)).alias("total_spend")
    )
    # Everyone is active in the first month. One row per month and cohort is left here.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        pct(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
        "orders",
        money(F.col("total_spend")).alias("total_spend"),
    )
