"""Reference SQL (DuckDB dialect) for parsing the ``events`` topic of the log.

Used by the tests as an independent statement of what the event reports
return. ``PARSED_EVENT_LOG_SQL`` is a CTE chain ending in ``ev``: one row per
``events`` record with the envelope, ``is_object``, the payload fields and
the parsed UTC ``event_time``.
"""

PARSED_EVENT_LOG_SQL = r"""
raw AS (
  SELECT "partition", "offset", "timestamp", key, value AS raw_value,
         CASE WHEN value IS NOT NULL THEN TRY(decode(value)) END AS t
  FROM event_log WHERE topic = 'events'
),
obj AS (
  SELECT *, coalesce(TRY(json_valid(t) AND json_type(t) = 'OBJECT'), false) AS is_object FROM raw
),
fld AS (
  SELECT "partition", "offset", "timestamp", key, raw_value, t, is_object,
    CASE WHEN is_object AND json_type(t, '$.id') = 'VARCHAR' THEN json_extract_string(t, '$.id') END AS id,
    CASE WHEN is_object AND json_type(t, '$.user_id') = 'VARCHAR' THEN json_extract_string(t, '$.user_id') END AS user_id,
    CASE WHEN is_object AND json_type(t, '$.event_type') = 'VARCHAR' THEN json_extract_string(t, '$.event_type') END AS event_type,
    CASE WHEN is_object AND json_type(t, '$.event_time') = 'VARCHAR' THEN json_extract_string(t, '$.event_time') END AS event_time_text,
    CASE WHEN is_object AND json_type(t, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
         THEN CAST(json_extract(t, '$.value') AS DOUBLE) END AS value
  FROM obj
),
ev AS (
  SELECT *,
    CASE WHEN regexp_matches(event_time_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)$')
           OR regexp_matches(event_time_text, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
         THEN TRY_CAST(replace(regexp_replace(event_time_text, '(Z|\+00:00)$', ''), 'T', ' ') AS TIMESTAMP)
    END AS event_time
  FROM fld
)
"""

# Parsed events with a user and a parseable time, every row counted.
USER_EVENTS_SQL = "WITH " + PARSED_EVENT_LOG_SQL + """,
pe AS (SELECT * FROM ev WHERE is_object AND user_id IS NOT NULL AND event_time IS NOT NULL)
"""

# Each distinct id once: its first row in log order.
FIRST_USER_EVENTS_SQL = USER_EVENTS_SQL + """,
fe AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") AS _rn
    FROM pe WHERE id IS NOT NULL) WHERE _rn = 1
)
"""
