"""The metrics table, keyed by (metric_date, metric_name), and its upsert.

Parquet has no MERGE, so the table is partitioned by metric_date and an
upsert rewrites only the days it touches: for each such day the new rows
are the updates plus the day's existing rows whose keys are not updated,
and a dynamic partition overwrite replaces just those days.  Other days are
not read or written, and other metrics of a touched day keep their rows.

For a relational database, ``jdbc_upsert`` writes the rows to a staging table
with Spark's JDBC writer and merges them with one statement.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..session import enable_checkpoints
from .tables import path_exists, read_table, write_partitioned

KEY = ["metric_date", "metric_name"]
PARTITION = ["metric_date"]
COLUMNS = [f.name for f in S.METRICS.fields]


class DuplicateKeyError(ValueError):
    """Two update rows share a (metric_date, metric_name) key."""


def check_unique_keys(updates: DataFrame) -> None:
    """Fail when two updates share a key, instead of keeping one of them silently."""
    dup = updates.groupBy(*KEY).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        row = dup[0]
        raise DuplicateKeyError(f"duplicate metric key {row['metric_date']} {row['metric_name']} in one write")


def with_retries(action, retries: int = 3, first_wait: float = 1.0, sleep=time.sleep):
    """Run ``action``; after a failure wait 1 s, 2 s, 4 s, ... and retry, at most ``retries`` times."""
    for attempt in range(retries + 1):
        try:
            return action()
        except Exception:
            if attempt == retries:
                raise
            sleep(first_wait * (2 ** attempt))
    return None


@dataclass(frozen=True)
class MetricsTable:
    path: str

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, S.METRICS).select(*COLUMNS)

    def seed(self, spark: SparkSession, rows: DataFrame) -> bool:
        """Create the table from existing rows when it is absent; returns whether it was created."""
        if self.exists(spark):
            return False
        write_partitioned(rows.select(*COLUMNS).repartition(*PARTITION), self.path, PARTITION)
        return True

    def upsert(self, updates: DataFrame, computed_at: dt.datetime | None = None, retries: int = 3,
               first_wait: float = 1.0) -> dt.datetime:
        """Insert or replace (value, computed_at) for the keys in ``updates``.

        All rows get one run time.  Duplicate keys fail the write before
        anything is written.  A failed write is retried (1 s, then 2 s); a
        rerun rewrites the same partitions, so retrying is safe.
        """
        computed_at = computed_at or dt.datetime.now(dt.timezone.utc)
        spark = updates.sparkSession
        enable_checkpoints(spark)
        updates = updates.select(*KEY, "value").checkpoint(eager=True)  # read by the check and by the merge
        check_unique_keys(updates)
        stamped = updates.select(*KEY, "value", F.lit(computed_at).cast("timestamp").alias("computed_at"))
        days = stamped.select("metric_date").distinct()
        kept = (self.read(spark).join(days, "metric_date", "left_semi")
                .join(stamped.select(*KEY), KEY, "left_anti"))
        # Pin the merged days (a few rows per day) before their partitions are replaced.
        merged = kept.unionByName(stamped).checkpoint(eager=True)
        with_retries(lambda: write_partitioned(merged.repartition(*PARTITION), self.path, PARTITION),
                     retries, first_wait)
        return computed_at


def merge_statement(table: str, staging: str) -> str:
    """Upsert from a staging table into a relational metrics table (PostgreSQL syntax)."""
    return (f"INSERT INTO {table} (metric_date, metric_name, value, computed_at) "
            f"SELECT metric_date, metric_name, CAST(value AS JSONB), computed_at FROM {staging} "
            f"ON CONFLICT (metric_date, metric_name) DO UPDATE "
            f"SET value = EXCLUDED.value, computed_at = EXCLUDED.computed_at")


def jdbc_upsert(spark: SparkSession, updates: DataFrame, url: str, table: str, properties: dict,
                retries: int = 3, first_wait: float = 1.0) -> None:
    """Upsert metric rows into a relational table through JDBC.

    Spark's JDBC writer has no upsert mode, so the rows are written to a
    staging table (overwrite) and merged with one statement on the driver's
    connection; the whole step is retried on failure.
    """
    check_unique_keys(updates)
    staging = f"{table}_staging"

    def run():
        updates.write.mode("overwrite").jdbc(url, staging, properties=properties)
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in properties.items():
            props.setProperty(k, str(v))
        conn = jvm.java.sql.DriverManager.getConnection(url, props)
        try:
            stmt = conn.createStatement()
            stmt.executeUpdate(merge_statement(table, staging))
            stmt.close()
        finally:
            conn.close()

    with_retries(run, retries, first_wait)
