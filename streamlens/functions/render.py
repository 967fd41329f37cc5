"""Text forms of readings for sinks and topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(c) -> Column:
    """A double as the JVM writes it: ``36.0``, ``-0.0``, ``1.0E7``, ``1.0E-4``.

    Spark's cast to string follows the JVM's ``Double.toString``: always a
    ``.`` with at least one fraction digit, scientific form at magnitude 1e7
    or more and below 1e-3.  Where that has more digits than it takes to read the same
    double back (older JVMs write 1.0E23 as 9.999999999999999E22), the fewest are taken.
    """
    value = _col(c).cast("double")
    written = value.cast("string")
    # Up to 15 digits survive the way through a double, so rounding to 15 finds any shorter form.
    fewest = F.coalesce(*(F.when(short.cast("double") == value, short) for short in (
        F.regexp_replace(F.format_string(f"%.{digits - 1}E", value), r"(\.\d+?)0*E\+?(-?)0*(\d+)$", "$1E$2$3") for digits in (15, 16))))
    scientific = written.contains("E") & (F.length(F.regexp_replace(written, r"E.*|[-.]", "")) > 15)
    return F.when(scientific, F.coalesce(fewest, written)).otherwise(written)


def reading_text(id_col, ts_col, temp_col) -> Column:
    """Render a reading as ``SensoReading{id='..', timestamp=.., temperature=..}``."""
    return F.concat(
        F.lit("SensoReading{id='"), _col(id_col),
        F.lit("', timestamp="), _col(ts_col).cast("long").cast("string"),
        F.lit(", temperature="), double_text(temp_col),
        F.lit("}"),
    )
