"""The stored warehouse: cleaned tables, the daily campaign table, batch appends.

Appends are idempotent: a row equal (NULL-safe, all columns) to a stored
row is skipped, so rerunning a batch after a stop adds nothing.  Stored
tables are partitioned by a key derived from a column (the month of
ingestion, or of the report date), so rows that could equal a new row are
read from the matching partitions only.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators.campaigns import daily_rollup, rolling_metrics
from spendlens.schemas import WAREHOUSE_TABLES
from spendlens.sources.tables import require_columns

BATCH_COLUMN = "_batch_date"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def null_safe_equal(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(right[c]) for c in columns])


def append_distinct(spark: SparkSession, rows: DataFrame, path: str,
                    batch_key: Column) -> DataFrame:
    """Append the rows of ``rows`` not yet stored at ``path``; return the table.

    ``batch_key`` is an expression over the row (for example the date of
    ingestion).  Equal rows have equal keys, so the anti-join only reads the
    stored partitions of the keys present in the batch.  The write is
    rebalanced, so a key with many rows is spread over many tasks and files.
    """
    cols = rows.columns
    batch = rows.dropDuplicates().withColumn(BATCH_COLUMN, batch_key)
    stored = _read_or_none(spark, path)
    if stored is not None:
        keys = [r[0] for r in batch.select(BATCH_COLUMN).distinct().collect()]
        known = [k for k in keys if k is not None]
        in_keys = F.col(BATCH_COLUMN).isin(known) if known else F.lit(False)
        if len(known) < len(keys):
            in_keys = in_keys | F.col(BATCH_COLUMN).isNull()
        seen = stored.where(in_keys)
        cond = null_safe_equal(batch, seen, cols)
        batch = batch.join(seen, cond, "left_anti")
    (batch.hint("rebalance", BATCH_COLUMN)
     .write.mode("append").partitionBy(BATCH_COLUMN).parquet(path))
    return spark.read.parquet(path).drop(BATCH_COLUMN).select(*cols)


def clean_touchpoint_batch(batch: DataFrame) -> DataFrame:
    """Null conversion_value and attribution_weight become 0; other NULLs stay."""
    return batch.fillna(0, subset=["conversion_value", "attribution_weight"])


def ingestion_month(col: str = "ingested_at") -> Column:
    """Storage key of appended touchpoints: the month of ingestion."""
    return F.trunc(F.to_date(F.col(col)), "month")


def append_touchpoints(spark: SparkSession, batch: DataFrame, path: str) -> DataFrame:
    """Append one cleaned touchpoint batch, stored by month of ingestion."""
    return append_distinct(spark, clean_touchpoint_batch(batch), path, ingestion_month())


def append_in_batches(spark: SparkSession, touchpoints: DataFrame, path: str,
                      batch_key: Column, group_key: Column) -> DataFrame:
    """Append touchpoints batch group by batch group in ``group_key`` order.

    Each group (for example a month of ingestion dates) is one append job;
    the result does not depend on how rows are grouped into batches.
    """
    groups = sorted(r[0] for r in touchpoints.select(group_key.alias("g")).distinct().collect()
                    if r[0] is not None)
    stored = None
    for g in groups:
        part = touchpoints.where(group_key == F.lit(g))
        stored = append_distinct(spark, clean_touchpoint_batch(part), path, batch_key)
    nulls = touchpoints.where(group_key.isNull())
    if stored is None or not nulls.isEmpty():
        stored = append_distinct(spark, clean_touchpoint_batch(nulls), path, batch_key)
    return stored


VERSIONS_TABLE = "_versions"


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest complete version of a versioned table at ``base``."""
    log = _read_or_none(spark, f"{base}/{VERSIONS_TABLE}")
    if log is None:
        return None
    row = log.orderBy(F.col("counter").desc(), F.col("version").desc()).first()
    return None if row is None else f"{base}/{row['version']}"


def write_version(spark: SparkSession, df: DataFrame, base: str,
                  partition_by: str | None = None) -> str:
    """Write ``df`` as a new version folder of the table at ``base``.

    Earlier versions are kept; the version is recorded in a small log table
    after its data is complete, so readers never see a partial version.
    """
    log = _read_or_none(spark, f"{base}/{VERSIONS_TABLE}")
    last = None if log is None else log.agg(F.max("counter").alias("m")).first()["m"]
    counter = (last or 0) + 1
    version = f"v={counter:06d}.{uuid.uuid4().hex[:12]}"
    writer = df.write
    if partition_by:
        writer = df.repartition(partition_by).write.partitionBy(partition_by)
    writer.parquet(f"{base}/{version}")
    spark.createDataFrame([(counter, version)], "counter long, version string") \
        .write.mode("append").parquet(f"{base}/{VERSIONS_TABLE}")
    return f"{base}/{version}"


# Storage keys of the tables: equal rows share them, so a reload only reads
# the partitions its rows could repeat.
TABLE_KEYS = {
    "keyword_reports": lambda: F.trunc(F.col("date"), "month"),
    "product_sales": lambda: F.trunc(F.col("date"), "month"),
    "product_costs": lambda: F.trunc(F.col("date"), "month"),
    "touchpoints": lambda: ingestion_month(),
}


def stored_table(spark: SparkSession, warehouse_path: str, name: str) -> DataFrame:
    """A stored table with NULL numbers as 0."""
    return spark.read.parquet(f"{warehouse_path.rstrip('/')}/{name}").drop(BATCH_COLUMN).fillna(0)


def load_warehouse(spark: SparkSession, tables: dict[str, DataFrame], warehouse_path: str
                   ) -> DataFrame:
    """Validate and store the five tables; rebuild the daily campaign table.

    A missing required column fails the load.  Every table is appended,
    skipping rows already stored, so a reload adds nothing and nothing is
    deleted.  Rows are stored as they came, so one with a NULL and one with a
    0 both stay; :func:`stored_table` turns NULL numbers into 0.  The daily rollup with trailing metrics is recomputed over all
    stored campaign lines, so windows never restart at a batch edge, and
    written as a new version partitioned by date.
    """
    for name in WAREHOUSE_TABLES:
        require_columns(tables[name], name)
    base = warehouse_path.rstrip("/")
    for name, key in TABLE_KEYS.items():
        append_distinct(spark, tables[name], f"{base}/{name}", key())
    lines = append_distinct(spark, tables["campaign_reports"], f"{base}/campaign_lines",
                            F.trunc(F.col("date"), "month"))
    daily = rolling_metrics(daily_rollup(lines))
    path = write_version(spark, daily, f"{base}/campaign_daily", partition_by="date")
    return spark.read.parquet(path).select(*daily.columns)
