"""Compares what a sink holds with what its job would have stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING, UNFED, CURRENT, STALE = "missing", "unfed", "current", "stale"


def audit(entries: DataFrame, due: DataFrame) -> DataFrame:
    """The state of each id in a sink.

    ``entries`` has a row ``(sensor_id, held)`` per stored entry, ``due`` one row ``(sensor_id,
    expected, due_temperature)`` per id, with ``expected`` in the form in which the sink holds
    it. One row per id of either: ``sensor_id``, ``due_temperature``, ``entries`` and ``status``:
    ``missing`` without an entry, ``unfed`` if nothing is due, ``current`` if all entries hold
    what is due, else ``stale``. Entries are counted per held value first, so an id with very
    many entries isn't gathered in one place. A null id is an id like any other.
    """
    held = entries.groupBy("sensor_id", "held").agg(F.count("*").alias("n"))
    due = due.withColumnRenamed("sensor_id", "_id")
    both = held.join(due, held["sensor_id"].eqNullSafe(due["_id"]), "full_outer")
    found = both.groupBy(F.coalesce("sensor_id", "_id").alias("sensor_id")).agg(
        F.max("due_temperature").alias("due_temperature"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("entries"),
        F.count("expected").alias("_due"),
        F.count_if(~F.col("held").eqNullSafe(F.col("expected"))).alias("_other"),
    )
    status = (
        F.when(F.col("entries") == 0, MISSING).when(F.col("_due") == 0, UNFED).when(F.col("_other") == 0, CURRENT).otherwise(STALE)
    )
    return found.select("sensor_id", "due_temperature", "entries", status.alias("status"))
