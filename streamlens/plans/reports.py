"""Reports on the sensors as a fleet, and checks of one table against another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import activity, quality
from streamlens.operators.as_of import as_of_join
from streamlens.plans.messages import SENSOR_TOPIC_INGEST_SQL
from streamlens.plans.readings import SESSION_COUNT_SQL
from streamlens.sources.messages import valid_readings
from streamlens.sources.tables import sensor_lines, sensor_readings, sensor_temp


def burst_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each burst of a sensor's activity as a whole: size, median, time of the peak, largest step."""
    return activity.burst_profiles(sensor_readings(spark, data_dir))


BURST_PROFILES_SQL = """WITH o AS (
  SELECT *, lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS p FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN p IS NULL OR ts - p > 900 THEN 1 ELSE 0 END)
        OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sn FROM o),
k AS (SELECT id, sn, median(temperature) AS median_temp, max(step) AS max_step, max({'t': temperature, 'n': -ts}) AS peak
      FROM (SELECT *, abs(temperature - lag(temperature) OVER (PARTITION BY id, sn ORDER BY ts, seq)) AS step
            FROM s WHERE temperature IS NOT NULL) GROUP BY id, sn),
b AS (SELECT id, sn, min(ts) AS burst_start, count(*) AS cnt FROM s GROUP BY id, sn)
SELECT b.id, burst_start, cnt, median_temp, -peak.n AS peak_at, max_step FROM b LEFT JOIN k ON b.id = k.id AND b.sn = k.sn"""


def active_sensor_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity: per day the largest number of sensors active at once, and when that was first reached."""
    return activity.active_peaks(sensor_readings(spark, data_dir))


ACTIVE_SENSOR_PEAKS_SQL = f"""WITH s AS ({SESSION_COUNT_SQL}),
d AS (SELECT s.*, unnest(range(session_start // 86400, (session_end - 1) // 86400 + 1)) AS day FROM s),
points AS (SELECT DISTINCT day, greatest(session_start, day * 86400) AS sec FROM d),
active AS (SELECT p.day, p.sec, count(*) AS n FROM points p JOIN d ON d.day = p.day AND d.session_start <= p.sec AND p.sec < d.session_end GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(active.day AS INTEGER) AS day, max(n) AS peak, arg_min(sec, {{'n': -n, 'sec': sec}}) AS peak_at FROM active GROUP BY active.day"""


def hourly_fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor's temperature as last reported by each full hour, unless it is a day old."""
    return activity.hourly_snapshot(sensor_readings(spark, data_dir))


HOURLY_FLEET_SNAPSHOT_SQL = """WITH r AS (
  SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY ts, seq) AS until FROM sensor_readings
  WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL),
h AS (SELECT *, unnest(range(CAST(ceil(ts / 3600.0) AS BIGINT) * 3600, least(coalesce(until, ts + 86400), ts + 86400), 3600)) AS h FROM r)
SELECT id, to_timestamp(h) AS hour, temperature AS temp, h - ts AS age_s FROM h"""


def hottest_sensors_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten sensors that reached the highest temperatures on each day."""
    return activity.hottest_daily(sensor_readings(spark, data_dir), k)


HOTTEST_SENSORS_DAILY_SQL = """SELECT day, CAST(rank AS INTEGER) AS rank, id, max_temp FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY max_temp DESC, id) AS rank FROM (
    SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, id, max(temperature) AS max_temp FROM sensor_readings
    WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 10"""


def topic_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid message of the topic beside its sensor's last stored reading as of the message's event time."""
    messages = valid_readings(sensor_lines(spark, data_dir)).drop("msg_time")
    stored = sensor_readings(spark, data_dir).where(F.col("temperature").isNotNull()).select("id", "ts", "seq", "temperature")
    return as_of_join(messages, stored, "id", "ts", "seq", out="last").select(
        *messages.columns, *[F.col(f"last.{c}").alias(name) for c, name in (("seq", "last_seq"), ("ts", "last_ts"), ("temperature", "last_temp"))])


TOPIC_LAST_READING_SQL = f"""WITH m AS ({SENSOR_TOPIC_INGEST_SQL}),
r AS (SELECT id, ts, max(seq) AS seq, arg_max(temperature, seq) AS temperature FROM sensor_readings
      WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL GROUP BY id, ts)
SELECT m.kafka_partition, m.msg_offset, m.id, m.ts, m.temperature, r.seq AS last_seq, r.ts AS last_ts, r.temperature AS last_temp
FROM m ASOF LEFT JOIN r ON m.id = r.id AND m.ts >= r.ts"""


def sensor_temp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sensors the table of current temperatures lacks, holds outdated or does not know from the readings."""
    return quality.audit_latest(sensor_readings(spark, data_dir), sensor_temp(spark, data_dir))


SENSOR_TEMP_AUDIT_SQL = """WITH l AS (
  SELECT id, arg_max(temperature, seq) AS latest_temp FROM sensor_readings WHERE id IS NOT NULL AND temperature IS NOT NULL GROUP BY id),
t AS (SELECT s.id, count(*) AS n, count(*) FILTER (WHERE s.temp = l.latest_temp) AS same FROM sensor_temp s LEFT JOIN l ON s.id = l.id GROUP BY s.id)
SELECT coalesce(l.id, t.id) AS id, coalesce(n, 0) AS stored_rows, latest_temp,
  CASE WHEN n IS NULL THEN 'missing' WHEN latest_temp IS NULL THEN 'unknown' WHEN same = n THEN 'current' ELSE 'outdated' END AS status
FROM l FULL JOIN t ON l.id = t.id"""
