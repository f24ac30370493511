"""DuckDB reference queries over the full log for two of the assistant's streaming jobs."""

_ON_TIME_EVENTS = (
    "SELECT DISTINCT * FROM dialogue_events WHERE received_at <= ts + INTERVAL 24 HOUR"
)

ON_TIME_EVENT_SESSIONS = f"""
WITH flagged AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY conversation_id ORDER BY ts) + INTERVAL 60 MINUTE AS opens
    FROM ({_ON_TIME_EVENTS}) WHERE received_at >= ts - INTERVAL 1 HOUR
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY conversation_id ORDER BY ts) AS session FROM flagged
)
SELECT conversation_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_events,
       count(*) FILTER (event_type = 'user') AS n_messages
FROM numbered GROUP BY conversation_id, session
"""

ON_TIME_FORM_PROGRESS = rf"""
WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY ts, event_id) AS turn FROM ({_ON_TIME_EVENTS})
), forms AS (
    SELECT title AS form, step, name FROM bot_training WHERE kind = 'form'
), conversations AS (
    SELECT conversation_id, coalesce(max(turn) FILTER (event_type = 'action' AND name = 'reset_slots'), 0) AS reset,
           arg_max(name, turn) FILTER (event_type = 'action' AND name IN (SELECT form FROM forms)) AS opened
    FROM events GROUP BY conversation_id
), entries AS (
    SELECT conversation_id, turn, name, CASE
        WHEN name IN ('place', 'origin', 'destination') THEN nullif(text, '')
        WHEN name IN ('depart_date', 'return_date') THEN nullif(regexp_extract(text, '^\d\d\d\d-\d\d-\d\d$'), '')
        WHEN name IN ('people', 'rooms') THEN nullif(regexp_extract(text, '^ *\+?0*([1-9]\d*) *$', 1), '')
        ELSE text END AS value
    FROM events JOIN conversations USING (conversation_id) WHERE event_type = 'slot' AND turn > reset
), last_entries AS (
    SELECT *, arg_max_null(value, turn) FILTER (name = 'people') OVER so_far AS people
    FROM entries WINDOW so_far AS (PARTITION BY conversation_id ORDER BY turn)
    QUALIFY turn = max(turn) OVER (PARTITION BY conversation_id, name)
), filled AS (
    SELECT conversation_id, name, value FROM last_entries
    WHERE name != 'rooms' OR people IS NULL OR (length(value), value) <= (length(people), people)
)
SELECT conversation_id, form, count(value)::INT AS n_filled, arg_min(name, step) FILTER (value IS NULL) AS next_slot,
       count(value) = count(*) AS complete, form IS NOT DISTINCT FROM opened AS is_latest
FROM (FROM conversations, forms) LEFT JOIN filled USING (conversation_id, name) GROUP BY conversation_id, form, opened
"""
