"""The rollup-state tables on disk.

Each state table is a Parquet folder partitioned by ``batch_id``.  A
micro-batch (or a batch load) writes its states under its own batch id with
dynamic partition overwrite, so replaying a batch replaces exactly what that
batch wrote before, and other batches stay untouched.  Inside a batch the
rows are clustered by day, so a day filter skips row groups by their
statistics; a batch that touches 25 days still writes one or two files per
table rather than one per day.  Compacted copies are partitioned by ``date``
and live in a new folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..operators import rollups
from ..operators.report import RETENTION_OFFSETS, days_frame
from .tables import read_table, write_partitioned

STATE_PARTITIONS = ["batch_id"]

STATE_SCHEMAS: dict[str, T.StructType] = {
    "movie_view_states": S.MOVIE_VIEW_STATE,
    "type_count_states": S.TYPE_COUNT_STATE,
    "watch_time_states": S.WATCH_TIME_STATE,
    "user_sketch_states": S.USER_SKETCH_STATE,
    "user_set_states": S.USER_SET_STATE,
    "starter_set_states": S.STARTER_SET_STATE,
}


FOLDS = {
    "movie_view_states": rollups.compact_movie_views,
    "type_count_states": rollups.compact_type_counts,
    "watch_time_states": rollups.compact_watch_time,
    "user_sketch_states": rollups.compact_user_sketches,
    "user_set_states": lambda df: df.select("date", "user_id").distinct(),
    "starter_set_states": lambda df: df.select("date", "user_id").distinct(),
}


def spread(rows: DataFrame) -> DataFrame:
    """Rows clustered by day and key for writing; a day with many users or movies is split over tasks."""
    keys = ["date", *(c for c in ("user_id", "movie_id", "event_type") if c in rows.columns)]
    cut = rows.repartitionByRange(*keys) if len(keys) > 1 else rows.repartition(*keys)
    return cut.sortWithinPartitions(*keys)


@dataclass(frozen=True)
class StateStore:
    """Locations of the state tables under one root folder.

    ``base`` is an optional folded snapshot of the batches up to ``base_upto``;
    reads then take the snapshot plus this store's later batches, so a
    long-running stream does not read an ever-growing number of batch
    partitions.
    """

    root: str
    base: StateStore | None = None
    base_upto: int | None = None

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def write_batch(self, states: dict[str, DataFrame], batch_id: int) -> None:
        """Write one batch's states, replacing only that batch's partitions."""
        for name, df in states.items():
            cols = [f.name for f in STATE_SCHEMAS[name].fields]
            out = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).select(*cols)
            write_partitioned(spread(out), self.path(name), STATE_PARTITIONS)

    def write_events_batch(self, events: DataFrame, batch_id: int) -> None:
        self.write_batch(rollups.all_states(events), batch_id)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        live = read_table(spark, self.path(name), STATE_SCHEMAS[name])
        if self.base is None:
            return live
        return self.base.read(spark, name).unionByName(live.where(F.col("batch_id") > F.lit(self.base_upto)))

    def fold(self, spark: SparkSession, target_root: str, upto_batch: int) -> StateStore:
        """Fold every batch up to ``upto_batch`` into one snapshot batch at ``target_root``.

        Only committed batches should be folded.  The snapshot holds one row
        per key (sums added, sketches united, user sets de-duplicated) under
        batch id ``upto_batch``; this store's files are only read.  Returns the
        layered store to read from (and keep writing later batches to).
        """
        snapshot = StateStore(target_root)
        for name, fold in FOLDS.items():
            rows = self.read(spark, name).where(F.col("batch_id") <= F.lit(int(upto_batch)))
            cols = [f.name for f in STATE_SCHEMAS[name].fields]
            out = fold(rows).withColumn("batch_id", F.lit(int(upto_batch)).cast("long")).select(*cols)
            write_partitioned(spread(out), snapshot.path(name), STATE_PARTITIONS)
        return StateStore(self.root, base=snapshot, base_upto=int(upto_batch))

    def read_days(self, spark: SparkSession, name: str, days) -> DataFrame:
        """States of the given days only (the filter reaches the Parquet scan)."""
        return self.read(spark, name).where(F.col("date").isin(*sorted(set(days))))

    def report(self, spark: SparkSession, days=None) -> DataFrame:
        """The daily report from the merged states; with ``days``, only those days are read
        (plus the days 1 and 7 later, which their retention needs)."""
        needed, report_days = None, None
        if days is not None:
            days = sorted(set(days))
            needed = sorted({d + dt.timedelta(days=n) for d in days for n in (0,) + RETENTION_OFFSETS})
            report_days = days_frame(spark, days)

        def read(name: str) -> DataFrame:
            return self.read(spark, name) if needed is None else self.read_days(spark, name, needed)

        return rollups.states_report(read("watch_time_states"), read("movie_view_states"),
                                     read("type_count_states"), read("user_set_states"),
                                     read("starter_set_states"), report_days)


def compact_into(spark: SparkSession, movies: DataFrame, types: DataFrame, watch: DataFrame,
                 target_root: str, sketches: DataFrame | None = None) -> dict[str, str]:
    """Fold per-batch states into one row per key and write them to a new folder.

    Inputs are only read.  The target is partitioned by date, so compacting
    the same states again rewrites the same partitions with the same rows.
    """
    out = {
        "movie_view_states": rollups.compact_movie_views(movies),
        "type_count_states": rollups.compact_type_counts(types),
        "watch_time_states": rollups.compact_watch_time(watch),
    }
    if sketches is not None:
        out["user_sketch_states"] = rollups.compact_user_sketches(sketches)
    paths = {}
    for name, df in out.items():
        paths[name] = f"{target_root.rstrip('/')}/{name}"
        write_partitioned(df, paths[name], ["date"])
    return paths
