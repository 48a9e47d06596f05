"""Two-stage sketch merging for jobs with very many tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import spark_partition_id

MERGE_BUCKETS = 512


def lane() -> Column:
    """Return a salt key that distributes the merging of a group's sketches across tasks.

    Each task emits one sketch per group, and there are few groups. Merging per salt bucket first bounds
    the number of sketches in the final aggregation, regardless of the number of input tasks.
    """
    return (spark_partition_id() % MERGE_BUCKETS).alias("lane")
