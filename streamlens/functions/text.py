"""String splitting and lengths with the semantics the sensor jobs expect.

Readings and words are split the way a JVM ``String.split`` with a one
character separator does: inner empty pieces are kept, trailing empty pieces
are dropped, an empty string gives one empty piece and a string made only of
separators gives no piece.  Spark's ``split`` keeps trailing pieces, so the
trailing separators are removed first.  Lengths count UTF-16 code units, so a
character outside the Basic Multilingual Plane counts two.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_inner(c, sep: str) -> Column:
    """Split on a single literal character, dropping trailing empty pieces.

    ``"a  b "`` on ``" "`` gives ``["a", "", "b"]``; ``""`` gives ``[""]``;
    ``"  "`` gives ``[]``; null gives null.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    c = _col(c)
    esc = re.escape(sep)
    trimmed = F.regexp_replace(c, esc + "+\\z", "")
    return (F.when(c.isNull(), F.lit(None))
            .when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, esc, -1)))


def split_lines(c) -> Column:
    """Split a text into lines at ``\\n``, as a file reader would.

    A ``\\r`` before the newline stays in the line, and a text that ends in
    ``\\n`` has no extra empty last line.  An empty text has no lines.
    """
    c = _col(c)
    body = F.regexp_replace(c, "\n\\z", "")
    return (F.when(c.isNull() | (c == ""), F.array().cast("array<string>"))
            .otherwise(F.split(body, "\n", -1)))


def utf16_length(c) -> Column:
    """Length in UTF-16 code units (null for null)."""
    c = _col(c)
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")
