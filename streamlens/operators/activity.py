"""What sensors do over time: bursts, how many are active at once, and the state of all at every hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.ordered import Running, add_order_buckets, running
from streamlens.operators.windows import session_count, with_sessions

HOUR, DAY = 3600, 86400


def burst_profiles(readings: DataFrame, gap_s: int = 900, buckets: int | None = None) -> DataFrame:
    """Each burst of a sensor's activity: size, exact median, time of the peak and largest step between neighbours.

    A burst may hold any number of rows, so none is gathered: steps come from the ordered
    pass that finds the bursts, and the median and the peak from running counts over the
    burst's distinct temperatures.  Rows without a temperature count in ``cnt`` only.
    The aggregates are plain numbers: for structures Spark would sort all rows once more.
    """
    burst = ["id", "session_start"]
    known = F.col("temperature").isNotNull()
    last = F.when(known, F.struct("ts", "seq", "temperature"))
    rows = with_sessions(readings, gap_s, buckets, ("temperature",), (Running("_last", "max", last, inclusive=False),))
    step = F.when(F.col("_last.ts") >= F.col("session_start"), F.abs(F.col("temperature") - F.col("_last.temperature")))
    profiles = rows.groupBy(*burst).agg(
        F.count(F.lit(1)).alias("cnt"), F.count("temperature").alias("_known"), F.max(step).alias("max_step"))

    values = rows.where(known).groupBy(*burst, "temperature").agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"))
    ranked = running(add_order_buckets(values, burst, "temperature", buckets), burst, ["temperature"], [Running("_upto", "sum", F.col("_n"))])
    # The middle ranks are (n + 1) / 2 and n / 2 + 1, rounded down; one value may hold both.
    middle = (F.col("_upto") >= F.floor((F.col("_known") + 1) / 2)) & (F.col("_upto") - F.col("_n") < F.floor(F.col("_known") / 2) + 1)
    value = F.when(middle, F.col("temperature"))
    of_values = ranked.join(profiles.select(*burst, "_known"), burst).groupBy(*burst).agg(
        ((F.min(value) + F.max(value)) / 2).alias("median_temp"), F.max(F.when(F.col("_upto") == F.col("_known"), F.col("_first"))).alias("peak_at"))
    return profiles.join(of_values, burst, "left").select("id", F.col("session_start").alias("burst_start"), "cnt", "median_temp", "peak_at", "max_step")


def active_peaks(readings: DataFrame, gap_s: int = 900) -> DataFrame:
    """Per UTC day the largest number of sensors active in one second, and the first such second.

    Sessions become changes of +1 and -1, which are summed by second before the running
    sum, so that a day has 86,400 rows at most however many sensors there are.
    """
    days = F.sequence(F.floor(F.col("session_start") / DAY), F.floor((F.col("session_end") - 1) / DAY))
    touched = session_count(readings, gap_s).select("session_start", "session_end", F.explode(days).alias("_day"))
    begins = F.struct(F.greatest("session_start", F.col("_day") * DAY).alias("at"), F.lit(1).alias("by"))
    ends = F.when(F.col("session_end") < (F.col("_day") + 1) * DAY, F.struct(F.col("session_end").alias("at"), F.lit(-1).alias("by")))
    changes = touched.select("_day", F.explode(F.array(begins, ends)).alias("c")).where("c is not null")
    seconds = changes.groupBy("_day", "c.at").agg(F.sum("c.by").alias("by"))
    so_far = Window.partitionBy("_day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = seconds.select("_day", F.struct(F.sum("by").over(so_far).alias("peak"), (-F.col("at")).alias("neg_at")).alias("_a"))
    return active.groupBy("_day").agg(F.max("_a").alias("_a")).select(
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), "_a.peak", (-F.col("_a.neg_at")).alias("peak_at"))


def hourly_snapshot(readings: DataFrame, max_age_s: int = DAY) -> DataFrame:
    """Each sensor's latest reading at every full UTC hour at which it is younger than ``max_age_s``.

    Only the last reading before each hour can be current at one, so an aggregate leaves
    a row for each sensor and hour before anything is ordered.
    """
    full = readings.where(F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull())
    first_hour = F.col("ts") + F.pmod(-F.col("ts"), F.lit(HOUR))
    last = full.groupBy("id", first_hour.alias("_from")).agg(F.max(F.struct("ts", "seq", "temperature")).alias("r"))
    following = F.lead("_from").over(Window.partitionBy("id").orderBy("_from"))
    oldest = F.col("r.ts") + max_age_s - 1
    until = F.least(following - HOUR, oldest - F.pmod(oldest, F.lit(HOUR)))
    hours = last.withColumn("_until", until).where("_until >= _from").select(
        "id", "r", F.explode(F.sequence("_from", "_until", F.lit(HOUR).cast("bigint"))).alias("_hour"))
    return hours.select("id", F.timestamp_seconds("_hour").alias("hour"), F.col("r.temperature").alias("temp"), (F.col("_hour") - F.col("r.ts")).alias("age_s"))


def hottest_daily(readings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sensors with the highest temperatures of each UTC day; ties go by id."""
    full = readings.where(F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("temperature").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("ts") / DAY).cast("int"))
    peaks = full.groupBy(day.alias("day"), "id").agg(F.max("temperature").alias("max_temp"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("max_temp"), "id"))
    return peaks.withColumn("rank", rank).where(F.col("rank") <= k).select("day", "rank", "id", "max_temp")
