"""Per-key running aggregates and look-back frames in arrival order.

All of them run on :mod:`streamlens.operators.ordered`, so a hot sensor is
processed by many tasks, one per order bucket, instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators.ordered import (
    BUCKET, HALO, Running, add_order_buckets, keyed_window, running, with_lookback,
)


def _readings_with_temp(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("id").isNotNull() & F.col("temperature").isNotNull())


def rolling_max(readings: DataFrame, buckets: int | None = None) -> DataFrame:
    """Running maximum temperature; ts stays that of the sensor's first row."""
    df = add_order_buckets(_readings_with_temp(readings), ["id"], "seq", buckets)
    out = running(df, ["id"], ["seq"], [
        Running("max_temp", "max", F.col("temperature")),
        Running("_first", "min", F.struct("seq", "ts")),
    ])
    return out.select("seq", "id", F.col("_first.ts").alias("ts"), "max_temp")


def rolling_max_by(readings: DataFrame, buckets: int | None = None) -> DataFrame:
    """The whole row holding the running maximum; the earliest row wins a tie."""
    df = add_order_buckets(_readings_with_temp(readings), ["id"], "seq", buckets)
    best = F.struct(F.col("temperature"), (-F.col("seq")).alias("neg_seq"),
                    F.col("seq").alias("max_seq"), F.col("ts"))
    out = running(df, ["id"], ["seq"], [Running("_best", "max", best)])
    return out.select("seq", "id", F.col("_best.max_seq").alias("max_seq"),
                      F.col("_best.ts").alias("ts"), F.col("_best.temperature").alias("temperature"))


def rolling_reduce(readings: DataFrame, buckets: int | None = None) -> DataFrame:
    """Running maximum temperature with the current row's own ts."""
    df = add_order_buckets(_readings_with_temp(readings), ["id"], "seq", buckets)
    out = running(df, ["id"], ["seq"], [Running("max_temp", "max", F.col("temperature"))])
    return out.select("seq", "id", "ts", "max_temp")


def keyed_running_count(readings: DataFrame, buckets: int | None = None) -> DataFrame:
    """Number each sensor's rows 1, 2, 3, ... in arrival order."""
    df = add_order_buckets(readings.filter(F.col("id").isNotNull()), ["id"], "seq", buckets)
    out = running(df, ["id"], ["seq"], [Running("cnt", "sum", F.lit(1).cast("bigint"))])
    return out.select("seq", "id", "cnt")


def keyed_history(readings: DataFrame, n: int = 5, buckets: int | None = None) -> DataFrame:
    """Per row, the sensor's last ``n`` temperatures up to this one, oldest first."""
    df = add_order_buckets(_readings_with_temp(readings).select("seq", "id", "temperature"), ["id"], "seq", buckets)
    framed = with_lookback(df, ["id"], ["seq"], n - 1)
    w = keyed_window(["id"], ["seq"]).rowsBetween(-(n - 1), 0)
    return (framed.withColumn("history", F.collect_list("temperature").over(w))
            .filter(~F.col(HALO)).select("seq", "id", "history"))


def count_window_avg(readings: DataFrame, size: int = 10, slide: int = 2,
                     buckets: int | None = None) -> DataFrame:
    """At every ``slide``-th row of a sensor, the mean of its last ``size`` rows."""
    df = add_order_buckets(_readings_with_temp(readings).select("seq", "id", "temperature"), ["id"], "seq", buckets)
    numbered = running(df, ["id"], ["seq"], [Running("k", "sum", F.lit(1).cast("bigint"))])
    framed = with_lookback(numbered, ["id"], ["seq"], size - 1)
    w = keyed_window(["id"], ["seq"]).rowsBetween(-(size - 1), 0)
    return (framed.withColumn("avg_temp", F.avg("temperature").over(w))
            .filter(~F.col(HALO) & (F.col("k") % slide == 0))
            .select("id", "seq", F.least(F.col("k"), F.lit(size)).cast("int").alias("n"), "avg_temp"))


def over_rows_last3(readings: DataFrame, preceding: int = 2, buckets: int | None = None) -> DataFrame:
    """Count and mean of each row with its sensor's ``preceding`` earlier rows in event time."""
    base = readings.filter(F.col("id").isNotNull() & F.col("ts").isNotNull()) \
        .select("seq", "id", "ts", "temperature")
    df = add_order_buckets(base, ["id"], ["ts", "seq"], buckets)
    framed = with_lookback(df, ["id"], ["ts", "seq"], preceding)
    w = keyed_window(["id"], ["ts", "seq"]).rowsBetween(-preceding, 0)
    return (framed.withColumn("cnt", F.count(F.lit(1)).over(w))
            .withColumn("avg_temp", F.avg("temperature").over(w))
            .filter(~F.col(HALO)).select("seq", "id", "ts", "cnt", "avg_temp"))


def counted(readings: DataFrame) -> DataFrame:
    """What each reading with an id adds to its sensor's count, sum and number of known temperatures."""
    return readings.filter(F.col("id").isNotNull()).select(
        "seq", "id", F.lit(1).cast("bigint").alias("_n"), F.col("temperature").alias("_sum"), F.col("temperature").isNotNull().cast("bigint").alias("_known"))


def running_means(rows: DataFrame, buckets: int | None = None) -> DataFrame:
    """Running totals (cnt, s, nn) of :func:`counted` rows, and those before each row (p_cnt, p_s, p_nn)."""
    parts = {"cnt": "_n", "s": "_sum", "nn": "_known"}
    return running(add_order_buckets(rows, ["id"], "seq", buckets), ["id"], ["seq"], [
        *(Running(name, "sum", F.col(part)) for name, part in parts.items()),
        *(Running(f"p_{name}", "sum", F.col(part), inclusive=False) for name, part in parts.items())])


def mean_changes(means: DataFrame) -> DataFrame:
    """An add per row of :func:`running_means`, and a retraction of the result before it."""
    def avg(s: Column, nn: Column) -> Column:
        return F.when(nn > 0, s / nn)

    rows = F.array(
        F.when(F.col("p_cnt").isNotNull(),
               F.struct(F.col("seq"), F.lit(False).alias("is_add"), F.col("id"),
                        F.col("p_cnt").alias("cnt"), avg(F.col("p_s"), F.col("p_nn")).alias("avg_temp"))),
        F.struct(F.col("seq"), F.lit(True).alias("is_add"), F.col("id"),
                 F.col("cnt").alias("cnt"), avg(F.col("s"), F.col("nn")).alias("avg_temp")),
    )
    return means.select(F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("r")).select("r.*")


def count_avg_changelog(readings: DataFrame, buckets: int | None = None) -> DataFrame:
    """Retract stream of per-sensor (count, mean): an add per row, a retraction
    of the previous result for every row but a sensor's first.

    The retraction carries exactly the values the previous add carried, since
    both come from the same running sums.
    """
    return mean_changes(running_means(counted(readings), buckets))


def resettable_fold(readings: DataFrame, reset: Column | None = None,
                    buckets: int | None = None) -> DataFrame:
    """A per-sensor running fold (count, sum, max of temperature) cleared by a reset.

    ``reset`` marks rows that clear the fold before adding themselves; by
    default a reading at or below freezing (0.0) starts a new fold.  Output:
    seq, id, segment (number of resets so far), and the fold after the row.
    """
    if reset is None:
        reset = F.col("temperature") <= F.lit(0.0)
    base = _readings_with_temp(readings).select("seq", "id", "temperature") \
        .withColumn("_reset", reset.cast("bigint"))
    df = add_order_buckets(base, ["id"], "seq", buckets)
    seg = running(df, ["id"], ["seq"], [Running("segment", "sum", F.col("_reset"))])
    # Dealt anew, a task sorts its rows once: by sensor for the segments, or by segment for the folds.
    folded = running(seg.repartition("id", "segment", BUCKET), ["id", "segment"], ["seq"], [
        Running("fold_count", "sum", F.lit(1).cast("bigint")),
        Running("fold_sum", "sum", F.col("temperature")),
        Running("fold_max", "max", F.col("temperature")),
    ])
    return folded.select("seq", "id", "segment", "fold_count", "fold_sum", "fold_max")
