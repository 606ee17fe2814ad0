"""Summaries of groups of rows, kept current by the micro-batches of a stream.

What a batch needs to know of earlier rows is in the query's keyed state: which
rows it has seen, and what is known of each group so far.  Spark looks up only
the keys of the rows that arrive, so a batch costs what it changes, however
long the history is.  There is no watermark: a row counts once and counts
whenever it arrives.  For a long history, keep the state on disk (RocksDB), as
sessions from :mod:`spendlens.session` do.

A batch writes the groups that it changed to a folder of its own and is entered
in a log when they are complete.  Readers follow the log: an unfinished write is
never read, and a batch that is replayed after a failure replaces nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from spendlens.sources.warehouse import null_safe_equal

LOG = "batch_id long, attempt string"


def arriving(spark: SparkSession, source_path: str, schema: StructType, files_per_trigger: int) -> DataFrame:
    """The Parquet files of a folder as a stream, in the order in which they land."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(source_path)


def write_groups(groups: DataFrame, checkpoint_path: str, sink_path: str) -> StreamingQuery:
    """Process all rows that have arrived, store the groups that changed, and stop."""
    base = sink_path.rstrip("/")

    def write(changed: DataFrame, batch_id: int) -> None:
        attempt = f"a{uuid.uuid4().hex}"
        changed.write.parquet(f"{base}/groups/batch_id={batch_id}/attempt={attempt}")
        changed.sparkSession.createDataFrame([(batch_id, attempt)], LOG).coalesce(1) \
            .write.mode("append").parquet(f"{base}/log")

    query = (groups.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def current_groups(spark: SparkSession, sink_path: str, group: Sequence[str], schema: StructType) -> DataFrame:
    """Each group as the last batch that changed it left it."""
    base, whole = sink_path.rstrip("/"), StructType([*schema.fields, *StructType.fromDDL(LOG).fields])
    try:
        log = spark.read.schema(LOG).parquet(f"{base}/log")
    except AnalysisException:  # no batch has completed yet
        return spark.createDataFrame([], schema)
    # attempts of a replayed batch hold the same groups: one of them counts
    complete = log.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    groups = (spark.read.schema(whole).parquet(f"{base}/groups")
              .join(complete, ["batch_id", "attempt"], "left_semi").drop("attempt"))
    last = groups.groupBy(*group).agg(F.max("batch_id").alias("batch_id"))
    return groups.join(last, null_safe_equal(groups, last, [*group, "batch_id"]), "left_semi").drop("batch_id")
