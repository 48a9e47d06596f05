"""Hot key detection and salting for heavily duplicated order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbflow.operators.salting import ROWS_PER_TASK, Salts, hot_keys
from ebbflow.plans.enrichment import CRM_KEY
from ebbflow.session import run_concurrently
from ebbflow.sources.schemas import Schema
from ebbflow.sources.tables import Table

HOT_KEYS_SCHEMA: Schema = {
    "side": "string",
    **dict.fromkeys(CRM_KEY, "string"),
    "salts": "bigint",
}


class HotLineKeys:
    """Hot order-line keys in a job's inputs. Empty until :meth:`find` has run.

    Adaptive query execution cannot split skewed keys in stateful operators, and checkpointed state is
    partitioned by salt. Hot keys are therefore detected once, before the first run, and stored with the checkpoint.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str):
        self._table = Table(
            spark, f"{checkpoint_dir}/hot_lines", HOT_KEYS_SCHEMA, "side"
        )

    def find(
        self, rows_per_task: int = ROWS_PER_TASK, **dfs_by_side: DataFrame
    ) -> None:
        """Detect and store the hot keys in each named input's historical data."""
        hot_key_dfs = [
            hot_keys(df, CRM_KEY, rows_per_task) for df in dfs_by_side.values()
        ]
        run_concurrently(
            self._table.spark, self._table.replace_partition, hot_key_dfs, dfs_by_side
        )

    def salts(self, side: str) -> Salts:
        """Return the salts for one input."""
        return Salts(self._table.read_partitions([side]).drop("side"))
