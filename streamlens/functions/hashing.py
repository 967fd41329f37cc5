"""The 32-bit polynomial string hash used as a sensor fingerprint.

``h = 31 * h + unit`` over the UTF-16 code units of the string, wrapping at
32 bits, is the classic JVM string hash.  It is computed JVM-side by folding
over the string's code points (``ascii`` of each one-character substring):
a code point in the Basic Multilingual Plane is one unit, any other is two
surrogate units folded in one step.  ``h`` stays in ``[0, 2^32)`` inside a
long, so nothing overflows under ANSI arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO32 = 1 << 32
_TWO31 = 1 << 31
INT_MIN = -(1 << 31)
INT_MAX = (1 << 31) - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _to_signed(unsigned: Column) -> Column:
    # maps [0, 2^32) onto the signed int range with one reference to the input
    return F.pmod(unsigned + F.lit(_TWO31), F.lit(_TWO32)) - F.lit(_TWO31)


def _fold(h: Column, cp: Column) -> Column:
    high = F.lit(0xD800) + F.shiftright(cp - F.lit(0x10000), 10)
    low = F.lit(0xDC00) + (cp - F.lit(0x10000)).bitwiseAND(F.lit(0x3FF))
    one_unit = h * F.lit(31) + cp
    two_units = h * F.lit(961) + high * F.lit(31) + low
    return F.pmod(F.when(cp < F.lit(0x10000), one_unit).otherwise(two_units), F.lit(_TWO32))


def string_hash32(c) -> Column:
    """Signed 32-bit string hash (as a long column holding an int value)."""
    s = _col(c)
    points = F.transform(F.sequence(F.lit(1), F.length(s)), lambda i: F.ascii(F.substring(s, i, 1)).cast("long"))
    folded = F.aggregate(points, F.lit(0).cast("long"), _fold)
    return (F.when(s.isNull(), F.lit(None).cast("long"))
            .when(F.length(s) == 0, F.lit(0).cast("long"))
            .otherwise(_to_signed(folded)))


def hash_times_int(c, factor: int = 23) -> Column:
    """Hash times an integer factor, wrapping to a signed 32-bit int."""
    return _to_signed(string_hash32(c) * F.lit(factor)).cast("int")


def hash_times_double(c, factor: float = 1.23) -> Column:
    """Hash times a double factor, truncated toward zero and saturated."""
    truncated = (string_hash32(c).cast("double") * F.lit(float(factor))).cast("long")
    clamped = F.least(F.greatest(truncated, F.lit(INT_MIN)), F.lit(INT_MAX))
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(clamped).cast("int")
