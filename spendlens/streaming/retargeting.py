"""Keep a live list of customers who clicked but have not bought since.

A customer's state is the latest purchase, the latest click and the times of all
clicks, eight bytes each: a purchase can arrive late and then closes the clicks
before it.  The result does not depend on the order or the batches in which rows
arrive.  All of it is built-in aggregation, so a batch costs no Python call for
each customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.schemas import TOUCHPOINTS
from spendlens.streaming.groups import arriving, current_groups, write_groups


def open_clicks(touches: DataFrame) -> DataFrame:
    """Per customer, the clicks after the latest purchase: their number, and the last one's time and place."""
    clicked = (F.col("touchpoint_type") == "click") & F.col("timestamp").isNotNull()
    known = touches.groupBy("customer_id").agg(
        F.max("conversion_timestamp").alias("bought"),
        F.max(F.when(clicked, F.struct("timestamp", "touchpoint_id", "platform", "campaign_id"))).alias("last"),
        F.collect_list(F.when(clicked, F.col("timestamp"))).alias("clicks"))
    still_open = F.filter("clicks", lambda at: F.col("bought").isNull() | (at > F.col("bought")))
    count = F.size(still_open).cast("long")

    def of_last(field: str) -> Column:
        return F.when(F.col("open_clicks") > 0, F.col(f"last.{field}"))

    return known.withColumn("open_clicks", count).select(
        "customer_id", "open_clicks", of_last("timestamp").alias("last_click"), of_last("platform").alias("platform"),
        of_last("campaign_id").alias("campaign_id"))


def run_retargeting_stream(spark: SparkSession, source_path: str, checkpoint_path: str, sink_path: str,
                           files_per_trigger: int = 1) -> DataFrame:
    """Process every touchpoint file available under ``source_path``; return the list."""
    touches = arriving(spark, source_path, TOUCHPOINTS, files_per_trigger).select(
        "customer_id", "touchpoint_id", "touchpoint_type", "timestamp", "conversion_timestamp", "platform", "campaign_id")
    clicks_or_sales = touches.where((F.col("touchpoint_type") == "click") | F.col("conversion_timestamp").isNotNull())
    listed = open_clicks(clicks_or_sales.dropDuplicates(["touchpoint_id"]))
    write_groups(listed, checkpoint_path, sink_path)
    return current_groups(spark, sink_path, ["customer_id"], listed.schema).where("open_clicks > 0")
