"""Data-quality checks over the raw tables, as received (no cleaning)."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from spendlens.functions import guarded_corr

HIGH_NULL_SHARE = 0.3
ROWS_PER_TASK = 100_000
MOST_TASKS = 200
NEGATIVE_CHECK_COLUMNS = ("impressions", "clicks", "spend", "sales", "orders")
NEGATIVE_CHECK_TABLES = ("campaign_reports", "keyword_reports")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each different row once, with the number of its copies as ``_copies``.

    Rows are dealt over more tasks the more there are, so that a task holds few
    of them.  Up to ``MOST_TASKS``, Spark writes rows straight to their files
    when dealing; for more it would first gather all rows of a task in memory.
    """
    tasks = min(MOST_TASKS, max(1, math.ceil(df.count() / ROWS_PER_TASK)))
    return df.repartition(tasks, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def quality_row(name: str, df: DataFrame) -> DataFrame:
    """One row for a table: rows, mean null share, duplicates, issues, status.

    All counts come from a single aggregate over the distinct rows.
    """
    cols = df.columns

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_copies"))), F.lit(0))

    aggs = [rows_where(F.lit(True)).alias("rows"), F.count(F.lit(1)).alias("_distinct")]
    aggs += [rows_where(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)]
    neg_cols = [c for c in NEGATIVE_CHECK_COLUMNS if c in cols] \
        if name in NEGATIVE_CHECK_TABLES else []
    aggs += [rows_where(F.col(c) < 0).alias(f"_neg_{c}") for c in neg_cols]
    has_date = "date" in cols
    if has_date:
        aggs += [F.min("date").alias("_dmin"), F.max("date").alias("_dmax")]
    wide = distinct_rows(df).agg(*aggs)
    rows = F.col("rows")
    share = [F.when(rows > 0, F.col(f"_null_{i}") / rows).otherwise(F.lit(0.0))
             for i in range(len(cols))]
    null_rate = F.when(rows > 0, sum(share, F.lit(0.0)) / F.lit(float(len(cols)))) \
        .otherwise(F.lit(0.0))
    high = [F.when(s > HIGH_NULL_SHARE, F.lit(c)) for s, c in zip(share, cols)]
    high_list = F.array_compact(F.array(*high)) if high else F.array().cast("array<string>")
    issues = [F.when(F.size(high_list) > 0, F.concat(F.lit("high_nulls:"),
                                                      F.array_join(high_list, ","))),
              F.when(rows - F.col("_distinct") > 0, F.lit("duplicates"))]
    issues += [F.when(F.col(f"_neg_{c}") > 0, F.lit(f"negative:{c}")) for c in neg_cols]
    if has_date:
        issues.append(F.when(F.datediff(F.col("_dmax"), F.col("_dmin")) < 1,
                             F.lit("single_date")))
    issue_list = F.array_compact(F.array(*issues))
    status = (F.when(rows == 0, F.lit("empty"))
              .when(F.size(issue_list) > 0, F.lit("issues_found")).otherwise(F.lit("good")))
    return wide.select(F.lit(name).alias("table_name"), rows.cast("bigint").alias("rows"),
                       null_rate.alias("null_rate"),
                       (rows - F.col("_distinct")).cast("bigint").alias("duplicate_rows"),
                       status.alias("status"), issue_list.alias("issues"))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        row = quality_row(name, df)
        out = row if out is None else out.unionByName(row)
    return out


PROFILE_COLUMNS = ("impressions", "clicks", "spend", "sales", "orders", "acos", "roas", "cpc",
                   "ctr", "conversion_rate", "ad_group_id", "portfolio_id")


def column_profile(df: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """Nulls, range, distinct values, sample deviation and constancy per column.

    The table is unpivoted to (column_name, value) so one grouped aggregate
    profiles every column; the distinct count is pre-aggregated map-side.
    """
    present = [c for c in columns if c in df.columns
               and isinstance(df.schema[c].dataType, NumericType)]
    long = df.select(*[F.col(c).cast("double").alias(c) for c in present]).unpivot(
        [], present, "column_name", "value")
    v = F.col("value")
    per = long.groupBy("column_name").agg(
        F.count_if(v.isNull()).alias("nulls"), F.min(v).alias("min"), F.max(v).alias("max"),
        F.count_distinct(v).alias("distinct_count"), F.stddev_samp(v).alias("sd"))
    return per.select("column_name", "nulls", "min", "max", "distinct_count", "sd",
                      F.when(F.col("min").isNotNull(), F.col("min") == F.col("max"))
                      .alias("is_constant"))


LEAKAGE_FEATURES = ("impressions", "clicks", "spend", "orders", "cpc", "ctr", "conversion_rate",
                    "acos", "roas")


def leakage_scan(daily: DataFrame, target: str = "sales", features=LEAKAGE_FEATURES,
                 threshold: float = 0.99) -> DataFrame:
    """Correlation of each feature with the target, leak flags, constant target."""
    wide = daily.agg(*[guarded_corr(f, target).alias(f) for f in features],
                     (F.min(target) == F.max(target)).alias("_constant"))
    long = wide.unpivot(["_constant"], list(features), "feature", "correlation")
    return long.select(
        "feature", "correlation",
        F.coalesce(F.abs(F.col("correlation")) > threshold, F.lit(False)).alias("leaks"),
        F.coalesce(F.col("_constant"), F.lit(True)).alias("target_constant"))
