"""Jobs over typed sensor readings (``sensor_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.hashing import hash_times_double, hash_times_int
from streamlens.functions.text import split_keep_inner, utf16_length
from streamlens.operators import (
    alerts, approx, keyed_state, lateness, partitioning, quality, rolling, routing, timers, udfs, windows,
)
from streamlens.plans.sql_snippets import java_split_sql, utf16_length_sql
from streamlens.sources.tables import events, readings_from_events, sensor_readings

# ---------------------------------------------------------------- tables as tables


def select_where(spark: SparkSession, data_dir: str, sensor_id: str = "sensor_1") -> DataFrame:
    """Every reading of one sensor: seq, id, temperature."""
    return routing.select_where(sensor_readings(spark, data_dir), sensor_id)


SELECT_WHERE_SQL = "SELECT seq, id, temperature FROM sensor_readings WHERE id = 'sensor_1'"


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor."""
    return (sensor_readings(spark, data_dir).filter(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("cnt")))


GROUP_COUNT_SQL = "SELECT id, count(*) AS cnt FROM sensor_readings WHERE id IS NOT NULL GROUP BY id"


def group_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean temperature per sensor."""
    return (sensor_readings(spark, data_dir).filter(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("cnt"), F.avg("temperature").alias("avg_temp")))


GROUP_COUNT_AVG_SQL = """SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp
FROM sensor_readings WHERE id IS NOT NULL GROUP BY id"""

GROUP_COUNT_AVG_SPARK_SQL = """SELECT id, count(*) AS cnt, avg(temperature) AS avg_temp
FROM {view} WHERE id IS NOT NULL GROUP BY id"""


def udaf_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per sensor through a mergeable (sum, count) user aggregate."""
    r = sensor_readings(spark, data_dir).filter(F.col("id").isNotNull())
    return udfs.mergeable_mean(r, ["id"], "temperature")


UDAF_AVG_SQL = "SELECT id, avg(temperature) AS avg_temp FROM sensor_readings WHERE id IS NOT NULL GROUP BY id"

# ---------------------------------------------------------------- routing


def high_low_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings tagged high (above 30 degrees) or low, selectable by tag."""
    return routing.high_low_split(sensor_readings(spark, data_dir))


HIGH_LOW_SPLIT_SQL = """SELECT seq, id, temperature,
  CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END AS tag
FROM sensor_readings WHERE temperature IS NOT NULL"""


def high_low_connect(spark: SparkSession, data_dir: str) -> DataFrame:
    """High readings as warnings and other readings as normal notices, in one stream of rows."""
    return routing.high_low_connect(sensor_readings(spark, data_dir))


HIGH_LOW_CONNECT_SQL = """SELECT seq, id,
  CASE WHEN temperature > 30.0 THEN temperature END AS temp,
  CASE WHEN temperature > 30.0 THEN 'high temp warning' ELSE 'normal' END AS status
FROM sensor_readings WHERE temperature IS NOT NULL"""


def union_all_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the high branch, the low branch and all readings (every reading twice)."""
    return routing.union_all_branches(sensor_readings(spark, data_dir))


UNION_ALL_THREE_SQL = """SELECT seq, id, ts, temperature FROM sensor_readings WHERE temperature > 30.0
UNION ALL SELECT seq, id, ts, temperature FROM sensor_readings WHERE temperature <= 30.0
UNION ALL SELECT seq, id, ts, temperature FROM sensor_readings WHERE temperature IS NOT NULL"""


def side_output_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main output above 30 degrees; other readings to two side outputs (record, bare temperature)."""
    return routing.side_output_routing(sensor_readings(spark, data_dir))


SIDE_OUTPUT_ROUTING_SQL = """SELECT seq, 'main' AS branch, id, ts, temperature FROM sensor_readings WHERE temperature > 30.0
UNION ALL SELECT seq, 'low', id, ts, temperature FROM sensor_readings WHERE temperature <= 30.0
UNION ALL SELECT seq, 'low_temp', NULL, NULL, temperature FROM sensor_readings WHERE temperature <= 30.0"""


def labelled_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The high, low and all branches of the readings in one output, each row under its label."""
    return routing.labelled_branches(sensor_readings(spark, data_dir))


LABELLED_OUTPUT_SQL = """SELECT CASE WHEN temperature > 30.0 THEN 'high' ELSE 'low' END AS label, seq, id, ts, temperature
FROM sensor_readings WHERE temperature IS NOT NULL
UNION ALL SELECT 'all', seq, id, ts, temperature FROM sensor_readings WHERE temperature IS NOT NULL"""

# ---------------------------------------------------------------- column functions


def key_hash_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint: 32-bit string hash of the id times 23, wrapping."""
    r = sensor_readings(spark, data_dir).filter(F.col("id").isNotNull())
    return r.select("seq", "id", "ts", hash_times_int("id", 23).alias("hash"))


def key_hash_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint: 32-bit string hash of the id times 1.23, truncated and saturated."""
    r = sensor_readings(spark, data_dir).filter(F.col("id").isNotNull())
    return r.select("seq", "id", "ts", hash_times_double("id", 1.23).alias("hash"))


def lateral_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading paired with each ``_``-separated piece of its id and its length."""
    r = sensor_readings(spark, data_dir).filter(F.col("id").isNotNull())
    return (r.select("seq", "id", "ts", F.posexplode(split_keep_inner("id", "_")).alias("position", "word"))
            .withColumn("length", utf16_length("word")))


LATERAL_SPLIT_SPARK_SQL = """SELECT r.seq, r.id, r.ts, p.position, p.word, p.length
FROM {view} AS r, LATERAL split_pieces(r.id, '_') AS p WHERE r.id IS NOT NULL"""

_ID_PIECES = java_split_sql("id", "_")
LATERAL_SPLIT_SQL = f"""SELECT seq, id, ts, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS position,
  unnest(p) AS word
FROM (SELECT seq, id, ts, {_ID_PIECES} AS p FROM sensor_readings WHERE id IS NOT NULL)"""
LATERAL_SPLIT_SQL = f"""SELECT seq, id, ts, position, word, {utf16_length_sql('word')} AS length
FROM ({LATERAL_SPLIT_SQL})"""


def left_lateral_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`lateral_split`, keeping a row with nulls where there is no piece."""
    r = sensor_readings(spark, data_dir)
    return (r.select("seq", "id", "ts",
                     F.posexplode_outer(F.coalesce(split_keep_inner("id", "_"), F.array().cast("array<string>")))
                     .alias("position", "word"))
            .withColumn("length", utf16_length("word")))


LEFT_LATERAL_SPLIT_SQL = f"""{LATERAL_SPLIT_SQL}
UNION ALL SELECT seq, id, ts, NULL, NULL, NULL FROM sensor_readings
WHERE id IS NULL OR len({_ID_PIECES}) = 0"""

# ---------------------------------------------------------------- running aggregates


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum temperature per sensor, with the ts of the sensor's first reading."""
    return rolling.rolling_max(sensor_readings(spark, data_dir))


_RUN = "OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_CLEAN = "FROM sensor_readings WHERE id IS NOT NULL AND temperature IS NOT NULL"

ROLLING_MAX_SQL = f"""SELECT seq, id, first(ts ORDER BY seq) {_RUN} AS ts,
  max(temperature) {_RUN} AS max_temp {_CLEAN}"""


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, the whole reading that holds the sensor's running maximum (earliest on a tie)."""
    return rolling.rolling_max_by(sensor_readings(spark, data_dir))


ROLLING_MAX_BY_SQL = f"""SELECT seq, id, b.s AS max_seq, b.t AS ts, b.v AS temperature FROM (
  SELECT seq, id, arg_max({{'s': seq, 't': ts, 'v': temperature}}, {{'a': temperature, 'b': -seq}}) {_RUN} AS b
  {_CLEAN})"""


def rolling_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running maximum temperature per sensor, with each reading's own ts."""
    return rolling.rolling_reduce(sensor_readings(spark, data_dir))


ROLLING_REDUCE_SQL = f"SELECT seq, id, ts, max(temperature) {_RUN} AS max_temp {_CLEAN}"


def keyed_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's readings numbered 1, 2, 3, ... in arrival order."""
    return rolling.keyed_running_count(sensor_readings(spark, data_dir))


KEYED_RUNNING_COUNT_SQL = """SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS cnt
FROM sensor_readings WHERE id IS NOT NULL"""


def keyed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading, the sensor's last five temperatures up to and including it."""
    return rolling.keyed_history(sensor_readings(spark, data_dir), n=5)


KEYED_HISTORY_SQL = f"""SELECT seq, id,
  list(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS history
{_CLEAN}"""


def count_window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """At every second reading of a sensor, the mean temperature of its last ten readings."""
    return rolling.count_window_avg(sensor_readings(spark, data_dir), size=10, slide=2)


COUNT_WINDOW_AVG_SQL = f"""SELECT id, seq, CAST(least(k, 10) AS INTEGER) AS n, a AS avg_temp FROM (
  SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS k,
    avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS a
  {_CLEAN}) WHERE k % 2 = 0"""


def over_rows_last3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean of each reading with its sensor's two previous readings in event-time order."""
    return rolling.over_rows_last3(sensor_readings(spark, data_dir), preceding=2)


OVER_ROWS_LAST3_SQL = """SELECT seq, id, ts,
  count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temp
FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"""


def count_avg_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retract stream of per-sensor (count, mean): a retraction of the previous result and an add per reading."""
    return rolling.count_avg_changelog(sensor_readings(spark, data_dir))


COUNT_AVG_CHANGELOG_SQL = """WITH r AS (
  SELECT seq, id,
    count(*) OVER w AS cnt, sum(temperature) OVER w AS s, count(temperature) OVER w AS nn
  FROM sensor_readings WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT *, lag(cnt) OVER (PARTITION BY id ORDER BY seq) AS pc,
        lag(s) OVER (PARTITION BY id ORDER BY seq) AS ps,
        lag(nn) OVER (PARTITION BY id ORDER BY seq) AS pn FROM r)
SELECT seq, true AS is_add, id, cnt, CASE WHEN nn > 0 THEN s / nn END AS avg_temp FROM p
UNION ALL
SELECT seq, false, id, pc, CASE WHEN pn > 0 THEN ps / pn END FROM p WHERE pc IS NOT NULL"""


def keyed_resettable_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count, sum and max per sensor, cleared by a reading at or below 0.0."""
    return rolling.resettable_fold(sensor_readings(spark, data_dir))


KEYED_RESETTABLE_FOLD_SQL = f"""WITH s AS (
  SELECT seq, id, temperature,
    sum(CASE WHEN temperature <= 0.0 THEN 1 ELSE 0 END) {_RUN} AS segment {_CLEAN})
SELECT seq, id, CAST(segment AS BIGINT) AS segment,
  count(*) OVER w AS fold_count, sum(temperature) OVER w AS fold_sum, max(temperature) OVER w AS fold_max
FROM s WINDOW w AS (PARTITION BY id, segment ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

# ---------------------------------------------------------------- alerts and timers


def jump_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts where a sensor's temperature moves by 10 degrees or more from its previous reading."""
    return alerts.jump_alert(sensor_readings(spark, data_dir), threshold=10.0)


JUMP_ALERT_SQL = f"""SELECT seq, id, prev_temp, temperature AS temp FROM (
  SELECT seq, id, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temp {_CLEAN})
WHERE abs(temperature - prev_temp) >= 10.0"""


def rising_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts when a sensor's temperature rises and does not fall for 10 s of arrival time."""
    return alerts.rising_alert(sensor_readings(spark, data_dir), interval_s=10.0)


RISING_ALERT_SQL = f"""WITH p AS (
  SELECT seq, id, temperature AS t, arrived,
    coalesce(lag(temperature) OVER (PARTITION BY id ORDER BY seq), 5e-324::DOUBLE) AS pt {_CLEAN}),
g AS (SELECT *, sum(CASE WHEN t < pt THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM p),
rises AS (SELECT id, run, min(seq) AS seq, arg_min(arrived, seq) AS at FROM g WHERE t > pt GROUP BY id, run),
falls AS (SELECT id, run - 1 AS run, arrived AS ft FROM g WHERE t < pt)
SELECT r.id, r.seq, r.at + INTERVAL 10 SECOND AS fire_time
FROM rises r LEFT JOIN falls f ON r.id = f.id AND r.run = f.run
WHERE f.ft IS NULL OR f.ft >= r.at + INTERVAL 10 SECOND"""


def sensor_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump and sustained-rise alerts in one labelled feed."""
    r = sensor_readings(spark, data_dir)
    previous = alerts.with_previous(r, ["seq", "id", "temperature", "arrived"])
    return alerts.alert_feed(alerts.jump_alert(r, carry=("arrived",), previous=previous),
                             alerts.rising_alert(r, previous=previous))


SENSOR_ALERT_FEED_SQL = f"""SELECT 'jump' AS kind, j.id, j.seq, s.arrived AS alert_time
FROM ({JUMP_ALERT_SQL}) j JOIN sensor_readings s ON s.seq = j.seq
UNION ALL SELECT 'rise', id, seq, fire_time FROM ({RISING_ALERT_SQL})"""


def idle_sensor_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow-up notice 10 s after a reading unless the sensor reports again within those 10 s."""
    return timers.idle_sensor_notice(sensor_readings(spark, data_dir), delay_s=10)


IDLE_SENSOR_NOTICE_SQL = """SELECT id, ts, ts + 10 AS notice_at FROM (
  SELECT id, ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS nx FROM (
    SELECT DISTINCT id, ts FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL))
WHERE nx IS NULL OR nx > ts + 10"""


def keyed_timer_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading the length of its sensor id, and per sensor a notice 10 s of processing time later."""
    return timers.keyed_timer_notices(sensor_readings(spark, data_dir), delay_s=10)


KEYED_TIMER_NOTICES_SQL = f"""SELECT 'length' AS kind, seq, id, {utf16_length_sql('id')} AS len,
  NULL::TIMESTAMPTZ AS notice_time FROM sensor_readings WHERE id IS NOT NULL
UNION ALL SELECT DISTINCT 'notice', NULL::BIGINT, id, NULL::INTEGER,
  date_trunc('millisecond', arrived) + INTERVAL 10 SECOND FROM sensor_readings WHERE id IS NOT NULL"""

# ---------------------------------------------------------------- windows


def rowtime_column(spark: SparkSession, data_dir: str, unit: str = "seconds") -> DataFrame:
    """Readings with an event-time column made from the epoch field in the given unit."""
    r = sensor_readings(spark, data_dir).select("seq", "id", "ts", "temperature")
    return windows.with_event_time(r, "ts", unit)


ROWTIME_COLUMN_SQL = "SELECT seq, id, ts, temperature, to_timestamp(ts) AS rt FROM sensor_readings"


def proctime_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with the wall-clock time at which each row is processed."""
    r = sensor_readings(spark, data_dir).select("seq", "id", "ts", "temperature")
    return windows.with_processing_time(r)


def tumble_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean temperature per sensor and 10-s event-time window."""
    return windows.tumble_count_avg(sensor_readings(spark, data_dir), size_s=10)


TUMBLE_COUNT_AVG_SQL = """SELECT id, CAST((floor(ts / 10.0) + 1) * 10 AS BIGINT) AS window_end,
  count(*) AS cnt, avg(temperature) AS avg_temp
FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""


def hop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 10-s event-time windows sliding by 4 s."""
    return windows.hop_count(sensor_readings(spark, data_dir), size_s=10, slide_s=4)


HOP_COUNT_SQL = """SELECT id, s + 10 AS window_end, count(*) AS cnt FROM (
  SELECT id, ts, CAST(floor(ts / 4.0) * 4 AS BIGINT) - 4 * i AS s
  FROM sensor_readings, range(0, 3) AS t(i) WHERE id IS NOT NULL AND ts IS NOT NULL)
WHERE s + 10 > ts GROUP BY id, s"""


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per burst of a sensor's activity, bursts split by more than 15 minutes of silence."""
    return windows.session_count(sensor_readings(spark, data_dir), gap_s=900)


SESSION_COUNT_SQL = """WITH o AS (
  SELECT id, ts, seq, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS p
  FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT id, ts, sum(CASE WHEN p IS NULL OR ts - p > 900 THEN 1 ELSE 0 END)
        OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM o)
SELECT id, min(ts) AS session_start, max(ts) + 900 AS session_end, count(*) AS cnt FROM s GROUP BY id, sn"""


def tumble_sum_first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of temperature per sensor and 15-s window, with seq and ts of its first-arriving row."""
    return windows.tumble_sum_first_row(sensor_readings(spark, data_dir), size_s=15)


TUMBLE_SUM_FIRST_ROW_SQL = """SELECT id, CAST((floor(ts / 15.0) + 1) * 15 AS BIGINT) AS window_end,
  min(seq) AS seq, arg_min(ts, seq) AS ts, sum(temperature) AS sum_temp
FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2"""


def tumble_min_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coldest whole reading per sensor and 15-second event-time window."""
    return windows.tumble_min_by(sensor_readings(spark, data_dir), size_s=15)


TUMBLE_MIN_BY_SQL = """SELECT id, CAST((floor(ts / 15.0) + 1) * 15 AS BIGINT) AS window_end,
  arg_min(seq, (temperature, seq)) AS seq, arg_min(ts, (temperature, seq)) AS ts, min(temperature) AS temperature
FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2"""


def processing_time_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor in 15-s windows of arrival time, ends in epoch milliseconds."""
    return windows.processing_time_window_count(sensor_readings(spark, data_dir), size_s=15)


PROCESSING_TIME_WINDOW_COUNT_SQL = """SELECT id,
  CAST((floor(epoch_us(arrived) / 15000000.0) + 1) * 15000 AS BIGINT) AS window_end, count(*) AS cnt
FROM sensor_readings WHERE id IS NOT NULL GROUP BY 1, 2"""


def daily_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: number of readings and minimum, maximum and mean temperature."""
    return windows.daily_summary(sensor_readings(spark, data_dir))


DAILY_SENSOR_SUMMARY_SQL = """SELECT id, DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER) AS day,
  count(*) AS cnt, min(temperature) AS min_temp, max(temperature) AS max_temp, avg(temperature) AS avg_temp
FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"""

# ---------------------------------------------------------------- late data


def late_row_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading classed on time, late update or too late for 15-s windows (2 s delay, 60 s lateness)."""
    c = lateness.late_row_classes(sensor_readings(spark, data_dir), 15, 2, 60)
    return c.select("seq", "id", "ts", "window_end", "wm", "class")


_LATE_CLASSES = """WITH b AS (
  SELECT seq, id, ts, temperature, ts * 1000 AS t,
    CAST((floor(ts * 1000 / 15000.0) + 1) * 15000 AS BIGINT) AS window_end,
    max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
  FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < window_end - 1 THEN 'on_time'
                     WHEN wm < window_end - 1 + 60000 THEN 'late_update' ELSE 'too_late' END AS class FROM b)"""

LATE_ROW_CLASSES_SQL = _LATE_CLASSES + "\nSELECT seq, id, ts, window_end, wm, class FROM c"


def event_time_min_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coldest reading per sensor and 15-s window, fired on time and again for each late update."""
    c = lateness.late_row_classes(sensor_readings(spark, data_dir), 15, 2, 60, keep_bucket=True)
    return lateness.event_time_min_with_lateness(c)


EVENT_TIME_MIN_WITH_LATENESS_SQL = _LATE_CLASSES + """,
k AS (SELECT *, arg_min({'s': seq, 't': ts, 'v': temperature}, {'a': temperature, 'b': seq})
        OVER (PARTITION BY id, window_end ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
      FROM c WHERE class <> 'too_late'),
l AS (SELECT id, window_end, max(seq) AS last_seq FROM c WHERE class = 'on_time' GROUP BY 1, 2),
f AS (SELECT k.* FROM k LEFT JOIN l ON k.id = l.id AND k.window_end = l.window_end
      WHERE k.class = 'late_update' OR k.seq = l.last_seq)
SELECT id, window_end, CAST(row_number() OVER (PARTITION BY id, window_end ORDER BY seq) AS INTEGER) AS firing,
  m.s AS seq, m.t AS ts, m.v AS temperature FROM f"""


def out_of_order_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings behind the largest event time seen before them, with how far behind."""
    return lateness.out_of_order_readings(sensor_readings(spark, data_dir))


OUT_OF_ORDER_READINGS_SQL = """SELECT seq, id, ts, m AS max_prior_ts, m - ts AS lag_s FROM (
  SELECT seq, id, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL) WHERE ts < m"""


def stream_window_count_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final table of the append-mode hourly aggregate with a 10-minute delay."""
    return lateness.window_count_after_watermark(sensor_readings(spark, data_dir), 3600, 600)


STREAM_WINDOW_COUNT_APPEND_SQL = """SELECT id, CAST((floor(ts / 3600.0) + 1) * 3600 AS BIGINT) AS window_end,
  count(*) AS cnt, avg(temperature) AS avg_temp FROM (
  SELECT id, ts, temperature,
    max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600 AS wm
  FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL)
WHERE wm IS NULL OR ts >= wm GROUP BY 1, 2"""

# ---------------------------------------------------------------- keyed state, top-k, hygiene


def top2_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two highest temperatures of each sensor with their ranks."""
    return keyed_state.top_k_per_key(sensor_readings(spark, data_dir), k=2)


TOP2_PER_KEY_SQL = f"""SELECT id, temperature AS temp, CAST(rk AS INTEGER) AS rank FROM (
  SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY temperature DESC, seq) AS rk {_CLEAN})
WHERE rk <= 2"""


def top2_table_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two highest temperatures of each sensor, through a table function that SQL calls on partitions of a table."""
    return udfs.highest_temperatures_sql(sensor_readings(spark, data_dir), k=2)


TOP2_TABLE_FUNCTION_SQL = TOP2_PER_KEY_SQL


def keyed_latest_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor (from events), a map from event type to the value of its latest event."""
    ev = events(spark, data_dir).filter(F.col("user_id").isNotNull())
    return keyed_state.keyed_latest_map(readings_from_events(ev))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without re-sent copies: the first arrival of each (id, ts, temperature)."""
    return quality.dedupe_readings(sensor_readings(spark, data_dir))


DEDUPE_READINGS_SQL = """SELECT min(seq) AS seq, id, ts, temperature, arg_min(arrived, seq) AS arrived
FROM sensor_readings GROUP BY id, ts, temperature"""


def partition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings hash-partitioned by sensor id, tagged with the task that holds them."""
    r = sensor_readings(spark, data_dir)
    placed = partitioning.with_task_index(partitioning.repartition_by_key(r, "id"))
    return placed.select("seq", "id", "ts", "temperature", "task")


def rich_map_task_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the index of the task that handled it, with per-task setup and teardown."""
    r = sensor_readings(spark, data_dir).filter(F.col("id").isNotNull())
    return udfs.map_with_task_index(r, ["seq", "id"])

# ---------------------------------------------------------------- approximate


def approx_distinct_sensors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct active sensors per UTC hour of event time (HyperLogLog++)."""
    return approx.approx_distinct_per_hour(sensor_readings(spark, data_dir))


def approx_temperature_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile temperature per sensor and UTC day."""
    return approx.approx_quantiles_daily(sensor_readings(spark, data_dir))
