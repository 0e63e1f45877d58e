"""Search-index sink: one text-only document per reading.

Documents carry the fields ``id``, ``temp`` and ``ts``, all strings. Their id is
derived from the reading (``<sensor_id>-<seq>``), so indexing the same reading
twice replaces the document instead of adding a copy. Documents go out in bulk
requests, one request per chunk of a partition.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from itertools import islice
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import java_double_text


class BulkClient(Protocol):
    def bulk(self, body: str) -> None:
        """Send one newline-delimited bulk request."""

    def close(self) -> None: ...


def reading_documents(
    readings: DataFrame, key: str = "sensor_id", value: str = "temperature", ts: str = "ts_s"
) -> DataFrame:
    """``doc_id, id, temp, ts`` for every reading."""
    return readings.select(
        F.concat(F.col(key), F.lit("-"), F.col("seq").cast("string")).alias("doc_id"),
        F.col(key).alias("id"),
        java_double_text(value).alias("temp"),
        F.col(ts).cast("string").alias("ts"),
    )


def merge_index(before: DataFrame, documents: DataFrame) -> DataFrame:
    """The index after adding ``documents``, whose ids differ: a document replaces one with its id.

    Documents with other ids stay as they were, copies under different ids included. Only
    the ids that both sides share are sought, so new documents aren't shuffled while the
    index before is small.
    """
    replaced = documents.select("doc_id").join(before.select("doc_id"), "doc_id", "left_semi")
    return before.join(replaced, "doc_id", "left_anti").unionByName(documents)


def repeated_documents(index: DataFrame) -> DataFrame:
    """The ``doc_id`` of documents that a replay left, written without an id of their own.

    A document is keyed if its id is ``<id>-<digits>``, as :func:`reading_documents` makes it.
    Keyed ones stand for one reading each and stay. Of documents that agree in ``id``,
    ``temp`` and ``ts``, an unkeyed one goes if there is a keyed one, or an unkeyed one with
    a lower ``doc_id``. Documents with a null field stay. Each set of equal documents is
    reduced to one row before it meets its members again.
    """
    suffix = F.substr("doc_id", F.length("id") + 1)
    keyed = F.startswith("doc_id", "id") & suffix.rlike(r"\A-[0-9]+\z")
    docs = index.dropna(subset=["id", "temp", "ts"]).withColumn("_keyed", keyed)
    sets = docs.groupBy("id", "temp", "ts").agg(
        F.count("*").alias("_n"), F.max("_keyed").alias("_any_keyed"), F.min(F.when(~F.col("_keyed"), F.col("doc_id"))).alias("_stays")
    )
    members = docs.join(sets.filter("_n > 1"), ["id", "temp", "ts"])
    return members.filter(~F.col("_keyed") & (F.col("_any_keyed") | (F.col("doc_id") > F.col("_stays")))).select("doc_id")


def bulk_body(docs: Iterable[dict], index: str, doc_type: str) -> str:
    lines = []
    for doc in docs:
        action = {"index": {"_index": index, "_type": doc_type, "_id": doc["doc_id"]}}
        lines.append(json.dumps(action, separators=(",", ":")))
        lines.append(json.dumps({"id": doc["id"], "temp": doc["temp"], "ts": doc["ts"]},
                                separators=(",", ":"), ensure_ascii=False))
    return "\n".join(lines) + "\n"


def delete_body(doc_ids: Iterable[str], index: str, doc_type: str) -> str:
    actions = ({"delete": {"_index": index, "_type": doc_type, "_id": doc_id}} for doc_id in doc_ids)
    return "".join(json.dumps(action, separators=(",", ":"), ensure_ascii=False) + "\n" for action in actions)


def delete_documents(
    doc_ids: DataFrame,
    client_factory: Callable[[], BulkClient],
    index: str = "sensor",
    doc_type: str = "readingdata",
    chunk_docs: int = 1000,
) -> None:
    """Delete documents by ``doc_id`` in bulk requests, one client per partition. Repeating it changes nothing."""

    def send(rows: Iterable) -> None:
        client, ids = client_factory(), (r["doc_id"] for r in rows)
        try:
            while chunk := list(islice(ids, chunk_docs)):
                client.bulk(delete_body(chunk, index, doc_type))
        finally:
            client.close()

    doc_ids.select("doc_id").foreachPartition(send)


def write_index(
    documents: DataFrame,
    client_factory: Callable[[], BulkClient],
    index: str = "sensor",
    doc_type: str = "readingdata",
    chunk_docs: int = 1000,
) -> None:
    """Send documents in bulk requests, one client per partition."""

    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            chunk: list[dict] = []
            for r in rows:
                chunk.append(r.asDict())
                if len(chunk) >= chunk_docs:
                    client.bulk(bulk_body(chunk, index, doc_type))
                    chunk = []
            if chunk:
                client.bulk(bulk_body(chunk, index, doc_type))
        finally:
            client.close()

    documents.select("doc_id", "id", "temp", "ts").foreachPartition(send)
