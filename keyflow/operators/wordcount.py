"""Word counts over text lines.

Tokens come from splitting at single spaces with trailing empty tokens dropped;
they are compared exactly, with no case folding or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import split_keep_leading
from keyflow.operators.scan import Agg, Buckets, running


def tokenize(
    lines: DataFrame, value: str = "value", keep: list[str] | None = None, delimiter: str = " "
) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (0-based) and ``word``."""
    keep = keep if keep is not None else ["line_id"]
    return lines.select(
        *keep, F.posexplode(split_keep_leading(value, delimiter)).alias("pos", "word")
    )


def word_count(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Final count per distinct word.

    A hash aggregation with map-side combining: a very frequent word is
    pre-counted in every task and only partial counts are shuffled.
    """
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def running_word_count(
    tokens: DataFrame,
    word: str = "word",
    order: list[str] | None = None,
    buckets: Buckets | None = None,
) -> DataFrame:
    """The count so far at every occurrence of a word, in ``order``.

    Frequent words are split by ranges of the first ordering column
    (see :mod:`keyflow.operators.scan`), so one word never lands in one task.
    """
    order = order or ["line_id", "pos"]
    return running(
        tokens, [Agg("count", "count", F.lit(1))], keys=[word], order=order, buckets=buckets
    )
