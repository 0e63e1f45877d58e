"""Sends a batch's rows to an outside system so that each arrives once.

A batch that is repeated after a failure sends the same chunks under the same tokens.
The receiving client stores a chunk and its token in one transaction and ignores a token
that it already holds, so its store is the ledger of what has arrived.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import islice
from typing import Protocol

from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Sends the rows of one output of a batch, given the batch's number.
Writer = Callable[[DataFrame, int], None]


class LedgerClient(Protocol):
    def commit(self, token: str, rows: list[dict]) -> None:
        """Store the rows and the token together, or nothing if the token is there already."""

    def close(self) -> None: ...


def once(client_factory: Callable[[], LedgerClient], key: str, parts: int = 64, chunk_rows: int = 1000) -> Writer:
    """A writer that delivers every row once, with one client per task.

    Rows are dealt by ``key`` to a fixed number of parts and sorted there, so a repeated
    batch gives the same chunks whatever the cluster looks like by then.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        def send(own: Iterable) -> None:
            client, part, number = client_factory(), TaskContext.get().partitionId(), 0
            own = iter(own)
            try:
                while chunk := [row.asDict() for row in islice(own, chunk_rows)]:
                    client.commit(f"{batch_id}-{part}-{number}", chunk)
                    number += 1
            finally:
                client.close()

        rows.repartition(parts, key).sortWithinPartitions(*rows.columns).foreachPartition(send)

    return write
