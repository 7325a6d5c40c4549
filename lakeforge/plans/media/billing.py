"""Subscription revenue and the monthly balance of subscribers, from billing events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.dedup import latest_per_key
from lakeforge.operators.ranking import share_pct
from lakeforge.sources.tables import read_table


def subscription_revenue(events: DataFrame) -> DataFrame:
    """Payments, paying users and exact revenue per month and currency.

    Failed payments and events without an amount do not count; copies of an event count
    once.  Unknown months and currencies form groups of their own.
    """
    paid = events.where(F.col("amount").isNotNull() & ~F.col("event_type").eqNullSafe("payment_failed")).select(
        "id", "user_id", "amount", F.trunc(F.to_date("event_date"), "month").alias("event_month"),
        F.upper(F.trim("currency")).alias("currency"))
    return paid.dropDuplicates(["id"]).groupBy("event_month", "currency").agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("user_id").alias("paying_users"),
        F.sum("amount").cast("decimal(38,2)").alias("revenue"))


def subscriber_movements(events: DataFrame) -> DataFrame:
    """Subscribers at the start and end of each month, and how many were gained, won back and lost.

    A user is subscribed from any event until a cancellation; failed payments and undated
    events change nothing, and of events at one instant the greatest id counts.  Someone who
    starts and cancels within a month never counts as new, only as returning if they come
    back later.  Months without events have rows too.
    """
    dated = events.where(~F.col("event_type").eqNullSafe("payment_failed") & F.col("event_date").isNotNull()).select(
        "user_id", "event_date", "id", (~F.col("event_type").eqNullSafe("cancellation")).alias("subscribed"))
    valid = latest_per_key(dated, ["user_id", "event_date"], [F.col("id").desc(), F.col("subscribed")])
    months = valid.groupBy("user_id", F.trunc(F.to_date("event_date"), "month").alias("month")).agg(
        F.max_by("subscribed", "event_date").alias("closing"), F.max("subscribed").alias("ever"))
    order = Window.partitionBy("user_id").orderBy("month")
    opening = F.lag("closing", 1, False).over(order)
    earlier = F.coalesce(F.max("ever").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    moves = months.withColumns({"opening": opening, "earlier": earlier}).groupBy("month").agg(
        F.count_if(F.expr("closing and not earlier")).alias("new_subscribers"),
        F.count_if(F.expr("closing and not opening and earlier")).alias("returning_subscribers"),
        F.count_if(F.expr("opening and not closing")).alias("lost_subscribers"))
    counts = ["new_subscribers", "returning_subscribers", "lost_subscribers"]
    calendar = moves.agg(F.explode(F.expr("sequence(min(month), max(month), interval 1 month)")).alias("month"))
    every = calendar.join(moves, "month", "left").fillna(0, counts).withColumn(
        "net", F.expr("new_subscribers + returning_subscribers - lost_subscribers"))
    balance = every.withColumn("closing", F.sum("net").over(Window.orderBy("month"))).withColumn(
        "opening", F.col("closing") - F.col("net"))
    return balance.select("month", "opening", *counts, "closing", share_pct(
        F.col("lost_subscribers"), F.col("opening"), 1).cast("decimal(5,1)").alias("churn_pct"))


def subscriber_movements_job(spark, root):
    return subscriber_movements(read_table(spark, root, "subscription_events"))


def subscription_revenue_job(spark, root):
    return subscription_revenue(read_table(spark, root, "subscription_events"))
