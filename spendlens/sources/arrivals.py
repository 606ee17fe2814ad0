"""Profiles of arriving tables by month of arrival, kept without rereading the past.

A profile holds counts and sketches: one of the different values of a column and
one of its distribution.  Sketches merge, so a month is the sum of what was
stored for it, and all months together need stored profiles only.  An update
reads the rows that arrived since the last one; the filter on the arrival time
reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

#: Log2 of the buckets that count different values: about 0.8 % error.
DISTINCT_BITS = 14
#: Size of the sketch of a distribution: ranks are off by well under 1 %.
RANK_SIZE = 800
PROFILE = ("table_name string, arrival_month date, arrived_until timestamp_ntz, column_name string, rows long, "
           "nulls long, different binary, spread binary")


def profile_arrivals(rows: DataFrame, table: str, arrived: str) -> DataFrame:
    """``PROFILE`` rows: one for each month of arrival and column.

    One pass over the rows: all columns are aggregated side by side.
    """
    def sketches(name: str, numeric: bool) -> Column:
        value = F.col(f"`{name}`")
        spread = (F.kll_sketch_agg_double(F.when(~F.isnan(value.cast("double")), value.cast("double")), F.lit(RANK_SIZE))
                  if numeric else F.lit(None).cast("binary"))
        # -0.0 equals 0.0
        text = (value + F.lit(0)).cast("string") if numeric else value.cast("string")
        return F.struct(F.lit(name).alias("column_name"), F.count_if(value.isNull()).alias("nulls"),
                        F.hll_sketch_agg(text, F.lit(DISTINCT_BITS)).alias("different"), spread.alias("spread"))

    columns = [sketches(f.name, isinstance(f.dataType, NumericType)) for f in rows.schema.fields]
    months = rows.groupBy(F.trunc(F.to_date(arrived), "month").alias("arrival_month")).agg(
        F.max(arrived).alias("arrived_until"), F.count(F.lit(1)).alias("rows"), F.array(*columns).alias("columns"))
    return months.select(F.lit(table).alias("table_name"), "arrival_month", "arrived_until", "rows",
                         F.inline("columns")).select(*(p.split()[0] for p in PROFILE.split(", ")))


def stored_profiles(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(PROFILE).parquet(path)
    except AnalysisException:  # nothing has been stored yet
        return spark.createDataFrame([], PROFILE)


def update_profiles(spark: SparkSession, tables: dict[str, tuple[DataFrame, str]], path: str) -> None:
    """Store profiles of the rows that arrived since the last update.

    ``tables`` has each table with its column of arrival times, which must not
    fall behind what was profiled before.
    """
    seen: dict[str, dt.datetime] = dict(
        stored_profiles(spark, path).groupBy("table_name").agg(F.max("arrived_until")).collect())
    for name, (rows, arrived) in tables.items():
        if seen.get(name) is not None:
            rows = rows.where(F.col(arrived) > F.lit(seen[name]).cast("timestamp_ntz"))
        profile_arrivals(rows, name, arrived).coalesce(1).write.mode("append").parquet(path)


def arrival_quality(profiles: DataFrame) -> DataFrame:
    """Each column by month of arrival, and over all months (NULL), from stored profiles."""
    merged = profiles.groupingSets(
        [["table_name", "column_name", "arrival_month"], ["table_name", "column_name"]],
        "table_name", "column_name", "arrival_month").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"),
        F.hll_sketch_estimate(F.hll_union_agg("different")).alias("distinct_values"),
        F.kll_merge_agg_double("spread").alias("spread"))
    has_values = F.coalesce(F.kll_sketch_get_n_double("spread") > 0, F.lit(False))
    return merged.select(
        "table_name", "arrival_month", "column_name", "rows", (F.col("nulls") / F.col("rows")).alias("null_rate"),
        "distinct_values", F.when(has_values, F.kll_sketch_get_quantile_double("spread", F.lit(0.5))).alias("median"))
