"""Skew-aware repartitioning by key, with a partition size that does not grow with the table.

When nearly all rows are distinct, map-side aggregation fills a hash table without reducing the
shuffle. It only helps for hot keys, so a first pass finds them by counting rows per hash bucket.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sorting this many rows of a few short columns takes about 64 MB.
_ROWS_PER_TASK = 500_000
# Caps the number of counts held by each task and the driver, regardless of table size.
_NUM_BUCKETS = 8192


def gather_by_key(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by ``key``, adding a ``count`` of the identical rows that each row represents.

    Aggregations and windows that include the key need no further shuffle. Duplicate rows of a hot
    key are pre-aggregated; other duplicates may stay separate. The table is read twice, or three
    times if it has a hot key.
    """
    bucket = F.pmod(F.hash(*key), F.lit(_NUM_BUCKETS))
    bucket_counts = dict(table.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    # A key is hot if it would fill a quarter of a task by itself.
    hot_threshold = total_rows / _NUM_BUCKETS + _ROWS_PER_TASK / 4
    is_hot = bucket.isin(
        [
            bucket_id
            for bucket_id, num_rows in bucket_counts.items()
            if num_rows > hot_threshold
        ]
    )

    cold_df = table.filter(~is_hot).withColumn("count", F.lit(1))
    hot_df = table.filter(is_hot).groupBy(*table.columns).count()
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_rows / _ROWS_PER_TASK))
    return cold_df.unionByName(hot_df).repartition(num_partitions, *key)
