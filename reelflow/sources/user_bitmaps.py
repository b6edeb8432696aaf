"""Exact distinct users of any days from bitmaps.

Every user gets a lasting number, and a batch's users of a day are bits in
bitmaps of 32,768 users each.  Bitmaps of other batches and days are united by
OR, so replays and users who return never count twice, and a state takes one
bit or less a user where a list of users takes a row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.daily import is_start, with_day
from ..operators.partitioning import sequence_within
from .tables import read_table, write_partitioned

USER_NUMBER = T.StructType([T.StructField("user_id", T.StringType()), T.StructField("number", T.LongType())])
USER_BITMAP = T.StructType([T.StructField("date", T.DateType()), T.StructField("starters", T.BooleanType()),
                            T.StructField("bucket", T.LongType()), T.StructField("users", T.BinaryType()),
                            T.StructField("batch_id", T.LongType())])


@dataclass(frozen=True)
class UserNumbers:
    """Numbers from 1 up, one for each user id ever seen; one writer at a time."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, USER_NUMBER)

    def add(self, users: DataFrame) -> None:
        """Number the users that have none yet; a repeated call adds nobody."""
        spark = users.sparkSession
        known = self.read(spark)
        new = users.where("user_id IS NOT NULL").select("user_id").distinct().join(known, "user_id", "left_anti")
        last = known.agg(F.max("number")).first()[0] or 0
        numbered = sequence_within(new.withColumn("_all", F.lit(0)), "_all", ["user_id"])
        numbered.select("user_id", (F.col("seq") + last + 1).alias("number")).write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class UserBitmaps:
    """Per batch and day, the users with any event and those who started a view."""

    root: str

    @property
    def numbers(self) -> UserNumbers:
        return UserNumbers(f"{self.root.rstrip('/')}/user_numbers")

    @property
    def path(self) -> str:
        return f"{self.root.rstrip('/')}/user_bitmap_states"

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, USER_BITMAP)

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Add one batch of events, replacing what the same batch wrote before."""
        users = with_day(events).groupBy("date", "user_id").agg((F.count_if(is_start()) > 0).alias("started"))
        self.numbers.add(users)
        kinds = F.explode(F.when(F.col("started"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False))))
        rows = users.join(self.numbers.read(events.sparkSession), "user_id").select("date", "number", kinds.alias("starters"))
        bitmaps = rows.groupBy("date", "starters", F.bitmap_bucket_number("number").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users"))
        write_partitioned(bitmaps.withColumn("batch_id", F.lit(int(batch_id)).cast("long")), self.path, ["batch_id"])


def count_users(bitmaps: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, users): exact distinct users of the bitmap rows that share ``keys``."""
    united = bitmaps.groupBy(*keys, "bucket").agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("users"))
    return united.groupBy(*keys).agg(F.sum("users").cast("long").alias("users"))
