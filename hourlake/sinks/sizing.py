"""Control output file sizes by sizing write tasks.

Spark can limit files by row count but not by bytes. Rows are therefore shuffled by partition key,
and adaptive query execution sizes each task's shuffle input to roughly the file size limit. The
Parquet output is smaller than that. A large hourly partition is split across many tasks, while
small ones share a task and still get one file each. File sizing depends only on the limit, not on
the size of the input or the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Partitions are hashed into this many buckets, so splitting a skewed one rarely splits others.
PARTITION_BUCKETS = 1000


def balanced(df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Rebalance ``df``, colocating each partition's rows as far as the task size allows."""
    if not partition_keys:
        return df.hint("rebalance")
    return df.hint("rebalance", PARTITION_BUCKETS, *partition_keys)


def write_settings(
    partition_keys: Sequence[str], max_file_bytes: int
) -> dict[str, str]:
    """Return the SQL settings that size a ``balanced`` DataFrame's tasks to ``max_file_bytes``."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(max_file_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Small partitions produce one file each anyway, so write them in parallel.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": str(
            bool(partition_keys)
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
