"""Key partitioning and dense positions inside a partition.

Publishing keyed by user needs, for every event, a topic partition (the same
for all events of a user) and its position inside that partition in time
order.  A window over the topic partition would put a whole topic partition
in one task, so positions are numbered the way ``zipWithIndex`` does it:

1. range-partition and sort by (partition, order columns); a large topic
   partition spreads over many tasks, and a hot user over several;
2. number rows inside each task (``monotonically_increasing_id``);
3. count rows per (task, partition), and turn the counts into starting
   offsets with a running sum over tasks (a table of at most
   tasks + partitions rows);
4. add the offset back with a broadcast join of that small table.

The sorted, numbered rows are checkpointed to the shared folder first, so
both uses see the same numbering even if a task is re-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import enable_checkpoints


def sequence_within(df: DataFrame, group_col: str, order_cols: list[str], out_col: str = "seq",
                    num_partitions: int | None = None, few_groups: bool = True) -> DataFrame:
    """Add ``out_col``: 0-based dense position of each row inside its ``group_col`` value,
    ordered by ``order_cols``.

    A group is numbered by as many tasks as its rows fill.  With ``few_groups``
    the tasks' offsets are broadcast, which suits the partitions of a topic;
    pass False where groups grow with the data, as users do.
    """
    spark = df.sparkSession
    enable_checkpoints(spark)
    keys = [group_col] + order_cols
    # A row id as the last key splits even identical rows over tasks; positions among them are arbitrary.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = (tied.repartitionByRange(num_partitions, *keys, "_tie") if num_partitions
              else tied.repartitionByRange(*keys, "_tie"))
    tagged = (ranged.sortWithinPartitions(*keys, "_tie").drop("_tie")
              .withColumn("_task", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    spans = tagged.groupBy("_task", group_col).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(group_col).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    spans = spans.select("_task", group_col, "_offset", "_first")
    out = tagged.join(F.broadcast(spans) if few_groups else spans, ["_task", group_col])
    return (out.withColumn(out_col, (F.col("_offset") + F.col("_row") - F.col("_first")).cast("long"))
            .drop("_task", "_row", "_offset", "_first"))
