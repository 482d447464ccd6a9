"""Dense surrogate keys 1..n in a chosen order, without a single-partition window.

A global ``row_number()`` pulls every row into one task. Instead the rows
are range-partitioned on the ordering columns and sorted within each partition;
each row records its partition and its position there; the result is
checkpointed so those positions are fixed; per-partition counts (one row per
partition, a bounded table) give each partition's offset; key = offset +
position + 1. The ordering columns must identify rows uniquely, which makes the
keys independent of the input order and of the partition count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_dense_key(df: DataFrame, order_by: list[str], key: str, *, start: int = 0,
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbering rows ``start + 1, start + 2, ...`` in ascending ``order_by``.

    ``start`` lets new rows continue after the largest key already stored. Rows are
    dealt to as many partitions as the session shuffles to, unless told otherwise.
    """
    checkpoint_dir(df.sparkSession)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
              .withColumn("_kp", F.spark_partition_id())
              .withColumn("_kpos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_kp").cast("long"), _POS_BITS)))
    ranged = ranged.checkpoint(eager=True)
    # One row per partition: the bounded table of offsets.
    sizes = ranged.groupBy("_kp").agg(F.count(F.lit(1)).alias("_kn"))
    before = Window.orderBy("_kp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_kp", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_koff"))
    keyed = ranged.join(F.broadcast(offsets), "_kp")
    base = F.col("_koff") + F.col("_kpos") + F.lit(int(start) + 1)
    return keyed.withColumn(key, base.cast("long")).drop("_kp", "_kpos", "_koff")
