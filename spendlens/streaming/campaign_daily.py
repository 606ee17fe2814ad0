"""Keep the daily campaign rollup current from a stream of report lines.

Lines arrive as Parquet files in any order.  Exact repeated lines
(ingested_at included) count once, also across batches, and a line that lands
weeks after its report date still updates its day.  A restart resumes from the
query's checkpoint without losing or double counting lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators.campaigns import DAILY_KEY, daily_rollup
from spendlens.schemas import CAMPAIGN_REPORTS
from spendlens.streaming.groups import arriving, current_groups, write_groups


def run_campaign_daily_stream(spark: SparkSession, source_path: str, checkpoint_path: str,
                              sink_path: str, files_per_trigger: int = 1) -> DataFrame:
    """Process every line file available under ``source_path`` and stop.

    Call again after more files land: the query restarts from its
    checkpoint and only reads the new files.  Returns the daily table.
    """
    lines = arriving(spark, source_path, CAMPAIGN_REPORTS, files_per_trigger)
    daily = daily_rollup(lines.dropDuplicates().fillna(0), cleaned=True)
    write_groups(daily, checkpoint_path, sink_path)
    return current_groups(spark, sink_path, list(DAILY_KEY), daily.schema)
