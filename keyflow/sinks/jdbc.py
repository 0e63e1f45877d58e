"""Relational sink: update-else-insert of each sensor's latest temperature.

The target table has no primary key, so an upsert cannot rely on one: rows
whose id has new readings are all updated, and an id with no row gains exactly
one. A batch is reduced to one row per id first, written in parallel to a
staging table with Spark's JDBC writer, and applied with one ``UPDATE`` and one
``INSERT ... WHERE NOT EXISTS`` in a single transaction. Applying the same batch
again leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.rolling import usable
from keyflow.sinks.kv import latest_per_key


def writable(readings: DataFrame, key: str = "sensor_id", value: str = "temperature",
             max_id_length: int = 20) -> DataFrame:
    """Readings the table can hold: a finite temperature and an id that fits the column."""
    t = F.col(value)
    finite = usable(value) & (F.abs(t) != F.lit(float("inf")))
    return readings.filter(finite & (F.length(key) <= max_id_length))


def table_updates(readings: DataFrame, key: str = "sensor_id", value: str = "temperature") -> DataFrame:
    """``id, temp`` of each id's latest writable reading."""
    latest = latest_per_key(writable(readings, key, value), key, value)
    return latest.select(F.col(key).alias("id"), F.col(value).alias("temp"))


def merge_table(before: DataFrame, updates: DataFrame) -> DataFrame:
    """The table after applying ``updates`` with update-else-insert semantics.

    Every existing row of an updated id takes the new temperature (repeated
    rows included); other rows stay exactly as they were; ids with no row gain
    one.
    """
    new = updates.select("id", F.col("temp").alias("_new"))
    updated = before.join(new, on="id", how="left").select(
        "id", F.coalesce(F.col("_new"), F.col("temp")).alias("temp")
    )
    inserted = updates.join(before.select("id").distinct(), on="id", how="left_anti")
    return updated.unionByName(inserted.select("id", "temp"))


def upsert_statements(table: str, staging: str) -> list[str]:
    """The two statements that apply a staged batch, in order."""
    return [
        f"UPDATE {table} SET temp = (SELECT s.temp FROM {staging} s WHERE s.id = {table}.id) "
        f"WHERE EXISTS (SELECT 1 FROM {staging} s WHERE s.id = {table}.id)",
        f"INSERT INTO {table} (id, temp) SELECT s.id, s.temp FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.id = s.id)",
    ]


def jdbc_upsert(
    updates: DataFrame,
    url: str,
    table: str = "sensor_temp",
    staging: str | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Apply ``id, temp`` updates to ``table`` over JDBC in one transaction.

    The caller supplies the URL and connection properties (user, password,
    driver). The staging table is replaced by Spark's parallel JDBC writer; the
    statements then run on one connection of the JVM's ``DriverManager`` with
    auto-commit off, and are rolled back together on failure.
    """
    properties = dict(properties or {})
    staging = staging or f"{table}_staging"
    updates.select("id", "temp").write.jdbc(url, staging, mode="overwrite", properties=properties)
    spark = updates.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in upsert_statements(table, staging):
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()
