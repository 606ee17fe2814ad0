"""Keep the bandit's reward state current from the reward stream.

State per campaign is the count and sum of non-null rewards; it does not
depend on arrival order, so late events simply count when they arrive.  A
replayed event (same event_id, an exact copy) counts once, also across
batches.  The allocation follows from the state of all campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.operators import budget as B
from spendlens.schemas import REWARD_EVENTS
from spendlens.streaming.groups import arriving, current_groups, write_groups

ALLOCATION_COLUMNS = ("portfolio_id", "campaign_id", "rewards", "value", "allocation")


def run_bandit_stream(spark: SparkSession, source_path: str, checkpoint_path: str,
                      sink_path: str, portfolios: DataFrame, bounds: DataFrame,
                      files_per_trigger: int = 1) -> DataFrame:
    """Process every reward file available under ``source_path`` and stop."""
    state = B.reward_state(arriving(spark, source_path, REWARD_EVENTS, files_per_trigger))
    write_groups(state, checkpoint_path, sink_path)
    known = current_groups(spark, sink_path, ["campaign_id"], state.schema)
    return B.bandit_allocation(known, portfolios, bounds).select(*ALLOCATION_COLUMNS)
