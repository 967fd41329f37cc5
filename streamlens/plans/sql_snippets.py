"""DuckDB expression templates shared by the reference SQL of the jobs."""


def java_split_sql(value: str, sep: str) -> str:
    """Split keeping inner empty pieces and dropping trailing ones."""
    trimmed = f"regexp_replace({value}, '{sep}+$', '')"
    return (f"(CASE WHEN {value} IS NULL THEN NULL WHEN {value} = '' THEN [''] "
            f"WHEN {trimmed} = '' THEN []::VARCHAR[] ELSE string_split({trimmed}, '{sep}') END)")


def utf16_length_sql(value: str) -> str:
    """Length in UTF-16 code units."""
    return (f"CAST(length({value}) + length(regexp_replace({value}, "
            f"'[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER)")


def text_lines_sql(value: str) -> str:
    """Lines of a text: split at newline, no extra empty line after a final newline."""
    return (f"(CASE WHEN {value} IS NULL OR {value} = '' THEN []::VARCHAR[] "
            f"ELSE string_split(regexp_replace({value}, '\\n$', ''), chr(10)) END)")


def parsed_messages_sql() -> str:
    """Distinct sensor messages with their parse: id, ts, temperature, reason."""
    f = java_split_sql("value", ",")
    return f"""
    WITH m AS (SELECT DISTINCT kafka_partition, msg_offset, msg_time, value FROM sensor_lines),
    s AS (SELECT *, {f} AS fs FROM m),
    c AS (SELECT *, fs[2] AS f2,
                 regexp_replace(fs[3], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f3
          FROM s),
    v AS (SELECT *,
            CASE WHEN value IS NULL THEN 'null'
                 WHEN len(fs) < 3 THEN 'fields'
                 WHEN NOT (regexp_full_match(f2, '[+-]?[0-9]+')
                           AND TRY_CAST(ltrim(f2, '+') AS BIGINT) IS NOT NULL) THEN 'ts'
                 WHEN NOT regexp_full_match(f3, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN 'temperature'
            END AS reason
          FROM c)
    SELECT kafka_partition, msg_offset, msg_time, value, reason,
           CASE WHEN reason IS NULL THEN fs[1] END AS id,
           CASE WHEN reason IS NULL THEN TRY_CAST(ltrim(f2, '+') AS BIGINT) END AS ts,
           CASE WHEN reason IS NULL THEN TRY_CAST(f3 AS DOUBLE) END AS temperature
    FROM v"""
