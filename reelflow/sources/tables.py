"""Reading the source tables and writing the library's own tables.

Source tables are Parquet files named ``<table>.parquet`` in one folder.  The
library's tables (event table, rollup states, metrics, quarantine) are
Parquet folders partitioned by day, so day filters prune files and rewrites
replace whole partitions (dynamic partition overwrite).  A rerun of the same
write therefore replaces its own partitions and never doubles rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "view_events": S.STORED_EVENT,
    "topic_messages": S.AVRO_MESSAGE,
    "json_messages": S.JSON_MESSAGE,
    "event_requests": S.REQUEST,
    "movie_view_states": S.MOVIE_VIEW_STATE,
    "type_count_states": S.TYPE_COUNT_STATE,
    "watch_time_states": S.WATCH_TIME_STATE,
}


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema."""
    path = source_path(source_dir, name)
    schema = SOURCE_SCHEMAS.get(name)
    if name == "daily_metrics":
        return read_metrics_source(spark, path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_metrics_source(spark: SparkSession, path: str) -> DataFrame:
    """The metrics table as landed: computed_at is a zoneless timestamp holding UTC.

    It is read as TIMESTAMP_NTZ and turned into the instant whose UTC wall-clock
    time it holds, whatever the session time zone (the cast reads the wall
    clock in the session zone; shifting back by that zone's offset undoes it).
    """
    raw = spark.read.parquet(path)
    ntz = F.col("computed_at").cast("timestamp_ntz")
    return raw.select(
        F.col("metric_date").cast("date").alias("metric_date"),
        F.col("metric_name").cast("string").alias("metric_name"),
        F.col("value").cast("string").alias("value"),
        F.from_utc_timestamp(ntz.cast("timestamp"), F.current_timezone()).alias("computed_at"))


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], mode: str = "overwrite",
                      bloom_filter: str | None = None) -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    With ``mode='overwrite'`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); others are left as they are.
    ``bloom_filter`` names a column of random ids: an equality filter on it then
    skips row groups without the value.  Such a column has no use for a dictionary.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if bloom_filter:
        writer = (writer.option(f"parquet.bloom.filter.enabled#{bloom_filter}", "true")
                  .option("parquet.bloom.filter.adaptive.enabled", "true")  # sized by the values written
                  .option(f"parquet.enable.dictionary#{bloom_filter}", "false"))
    writer.partitionBy(*partition_cols).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (through Hadoop, so it works for any store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one of the library's tables; an absent table reads as empty with its schema."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def register_views(spark: SparkSession, source_dir: str, names: list[str] | None = None) -> list[str]:
    """Register the source tables as temporary views for ad-hoc SQL.

    ``view_events`` also gets a ``date`` column (its UTC day), so day filters
    read naturally: ``spark.sql("SELECT ... FROM view_events WHERE date = :d", args={"d": day})``.
    """
    from ..operators.daily import with_day

    registered = []
    for name in names or list(SOURCE_SCHEMAS) + ["daily_metrics"]:
        df = read_source(spark, source_dir, name)
        if name == "view_events":
            df = with_day(df)
        df.createOrReplaceTempView(name)
        registered.append(name)
    return registered


def adhoc_sql(spark: SparkSession, query: str, args: dict | None = None) -> DataFrame:
    """Run ad-hoc SQL over registered views with bound (named) parameters, never string formatting."""
    return spark.sql(query, args=args or {})
