"""Key-value hash sink: each sensor's latest temperature, the last arrival wins.

The hash holds text values keyed by sensor id. A batch is first reduced to one
row per key (the arrival with the highest ``seq``), so a key costs one write per
batch however many readings it had. Writes go out per partition in pipelined
chunks. Each write carries its ``seq`` and is applied only when it is newer than
what the store already has, so replaying a batch or a late older batch changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import java_double_text


class HashClient(Protocol):
    """What the sink needs from a key-value store."""

    def set_if_newer(self, name: str, rows: list[tuple[str, str, int]]) -> None:
        """Set ``field -> value`` for each ``(field, value, seq)`` whose seq is newer."""

    def close(self) -> None: ...


def latest_per_key(
    readings: DataFrame, key: str = "sensor_id", value: str = "temperature", order: str = "seq"
) -> DataFrame:
    """``key, seq, value`` of each key's arrival with the highest ``order``.

    A hash aggregation: partial ``max_by`` per task, then one row per key.
    """
    best = F.max_by(F.struct(F.col(order).alias("s"), F.col(value).alias("v")), F.col(order))
    return readings.groupBy(key).agg(best.alias("_b")).select(
        key, F.col("_b.s").alias(order), F.col("_b.v").alias(value)
    )


def hash_updates(
    readings: DataFrame, key: str = "sensor_id", value: str = "temperature"
) -> DataFrame:
    """``field, value, seq``: the text each field of the hash is set to."""
    latest = latest_per_key(readings, key, value)
    return latest.select(
        F.col(key).alias("field"), java_double_text(value).alias("value"), "seq"
    )


def merge_hash(before: DataFrame, updates: DataFrame) -> DataFrame:
    """The hash after applying ``updates``: updated fields take the new text, others stay."""
    new = updates.select("field", F.col("value").alias("_new"))
    return (
        before.join(new, on="field", how="full_outer")
        .select("field", F.coalesce(F.col("_new"), F.col("value")).alias("value"))
    )


def write_hash(
    updates: DataFrame,
    client_factory: Callable[[], HashClient],
    name: str = "sensor_temp",
    chunk_rows: int = 500,
) -> None:
    """Send ``field, value, seq`` rows to the store, one client per partition."""

    def send(rows: Iterable) -> None:
        client = client_factory()
        try:
            for chunk in _chunks(((r["field"], r["value"], r["seq"]) for r in rows), chunk_rows):
                client.set_if_newer(name, chunk)
        finally:
            client.close()

    updates.select("field", "value", "seq").foreachPartition(send)


def _chunks(items: Iterator, size: int) -> Iterator[list]:
    chunk: list = []
    for item in items:
        chunk.append(item)
        if len(chunk) >= size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


# Compare-and-set in one round trip: a companion hash keeps the seq of each field.
_REDIS_SET_IF_NEWER = """
for i = 1, #ARGV, 3 do
  local field, value, seq = ARGV[i], ARGV[i + 1], tonumber(ARGV[i + 2])
  local seen = tonumber(redis.call('HGET', KEYS[2], field))
  if seen == nil or seq > seen then
    redis.call('HSET', KEYS[1], field, value)
    redis.call('HSET', KEYS[2], field, seq)
  end
end
return 1
"""


class RedisHashClient:
    """A :class:`HashClient` over the ``redis`` package, when it is installed."""

    def __init__(self, **connection):
        import redis

        self._redis = redis.Redis(**connection)
        self._script = self._redis.register_script(_REDIS_SET_IF_NEWER)

    def set_if_newer(self, name: str, rows: list[tuple[str, str, int]]) -> None:
        args: list = []
        for field, value, seq in rows:
            args += [field, value, seq]
        self._script(keys=[name, f"{name}:seq"], args=args)

    def close(self) -> None:
        self._redis.close()
