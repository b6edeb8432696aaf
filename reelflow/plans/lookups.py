"""Finding stored events by id without reading the whole event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.event_ids import EventIdIndex
from ..sources.event_table import EventTable
from ..sources.tables import read_source
from .metrics import LOOKUP_EVENT_SQL


def _landed(spark: SparkSession, source_dir: str) -> tuple[EventTable, EventIdIndex]:
    root = new_run_dir(spark, "indexed-events")
    table, index = EventTable(f"{root}/events"), EventIdIndex(f"{root}/event_ids")
    table.write(read_source(spark, source_dir, "view_events"))
    index.add(table.events(spark), 0)
    return table, index


def event_id_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the events with an index beside them; returns the days and copies of every event id."""
    return _landed(spark, source_dir)[1].read(spark)


EVENT_ID_INDEX_SQL = """
SELECT event_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date, count(*) AS copies FROM view_events GROUP BY ALL
"""


def find_landed_event(spark: SparkSession, source_dir: str, event_id: str | None = None) -> DataFrame:
    """Every stored row of one event (default: the smallest stored id), found through the index."""
    table, index = _landed(spark, source_dir)
    if event_id is None:
        event_id = index.read(spark).agg(F.min("event_id")).first()[0]
    return index.find(spark, table, event_id)


FIND_LANDED_EVENT_SQL = LOOKUP_EVENT_SQL
