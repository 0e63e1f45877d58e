"""Column expressions for splitting lines and rendering numbers as text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_leading(value: Column | str, delimiter: str, limit: int = -1) -> Column:
    """Split at every ``delimiter`` and drop the trailing empty pieces.

    This is the classic ``String.split`` rule of the JVM: an empty line gives one
    empty piece, a line made only of delimiters gives none, and leading or inner
    empty pieces stay. Only the delimiter itself is trimmed, so a final
    carriage return is kept as part of the last piece. With a positive
    ``limit`` the last piece holds the rest of the line unsplit.
    """
    v = _col(value)
    # Trimming a single character needs no regular expression; the split of a
    # single literal character takes the JVM's fast path as well.
    stripped = F.rtrim(v, F.lit(delimiter))
    return (
        F.when(v == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(delimiter), limit))
    )


def java_double_text(value: Column | str) -> Column:
    """A double rendered as the JVM's ``Double.toString`` renders it.

    Spark's cast from double to string uses that form: ``33.0``, ``35.8``,
    ``1.0E7``, ``1.0E-4``, ``NaN``, ``Infinity``, ``-Infinity`` and ``-0.0``.
    """
    return _col(value).cast("string")


def code_points(value: Column | str) -> Column:
    """Number of Unicode code points; a character outside the BMP counts once."""
    return F.length(_col(value))
