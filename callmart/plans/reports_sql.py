"""DuckDB statements of what the reports return, over the same feed tables.

They restate each report in plain SQL on top of `sql/star_schema.sql`
(an independent formulation of the raw merge and the star schema), so the
tests can compare the Spark results with a second engine. They are not used
by the library at run time.
"""

from __future__ import annotations

from pathlib import Path

STAR_SCHEMA_SQL = (Path(__file__).parent / "sql" / "star_schema.sql").read_text()


def hms(seconds: str) -> str:
    """`[-]hh:mm:ss` of an integral number of seconds; NULL stays NULL."""
    return (
        f"CASE WHEN ({seconds}) IS NULL THEN NULL ELSE printf('%s%02d:%02d:%02d', "
        f"CASE WHEN ({seconds}) < 0 THEN '-' ELSE '' END, abs({seconds}) // 3600, "
        f"(abs({seconds}) // 60) % 60, abs({seconds}) % 60) END"
    )


AVG_HMS = hms("sum(Call_Duration_Ms) // (nullif(count(Call_Duration_Ms), 0) * 1000)")
TOTAL = "count(DISTINCT Interaction_Id)::BIGINT"
ANSWERED = "count(DISTINCT CASE WHEN Is_Answered = 1 THEN Interaction_Id END)::BIGINT"
RATE = f"({ANSWERED})::DOUBLE / nullif({TOTAL}, 0)"


def _per(id_col: str, dim: str, label: str, measures: str, source: str = "fact_calls") -> str:
    return f"""
SELECT c.{id_col}, coalesce(max(d.{label}), 'UNKNOWN') AS {label}, {measures}
FROM {source} c LEFT JOIN {dim} d ON c.{id_col} = d.{id_col}
GROUP BY c.{id_col}
"""


SKILL_PAIRS = "(SELECT b.Skill_Id, c.* FROM fact_call_skills b JOIN fact_calls c USING (Interaction_Id))"

QUEUE_SUMMARY_SQL = _per(
    "Queue_Id", "dim_queue", "Queue_Name",
    f"{TOTAL} AS total_calls, {ANSWERED} AS answered_calls, {RATE} AS answer_rate, {AVG_HMS} AS avg_duration_hms",
)
CALLS_PER_AGENT_SQL = _per("User_Id", "dim_users", "User_Name", f"{TOTAL} AS total_calls")
ANSWERED_PER_AGENT_SQL = _per("User_Id", "dim_users", "User_Name", f"{ANSWERED} AS answered_calls")
AGENT_ANSWER_RATE_SQL = _per("User_Id", "dim_users", "User_Name", f"{RATE} AS answer_rate")
AGENT_HANDLING_TIME_SQL = _per("User_Id", "dim_users", "User_Name", f"{AVG_HMS} AS avg_duration_hms")
AGENT_SCORECARD_SQL = _per(
    "User_Id", "dim_users", "User_Name",
    f"{TOTAL} AS total_calls, {ANSWERED} AS answered_calls, {RATE} AS answer_rate, {AVG_HMS} AS avg_duration_hms",
)
CALLS_PER_QUEUE_SQL = _per("Queue_Id", "dim_queue", "Queue_Name", f"{TOTAL} AS total_calls")
QUEUE_ANSWER_RATE_SQL = _per("Queue_Id", "dim_queue", "Queue_Name", f"{RATE} AS answer_rate")
AVG_DURATION_PER_QUEUE_SQL = _per("Queue_Id", "dim_queue", "Queue_Name", f"{AVG_HMS} AS avg_duration_hms")
CALLS_PER_DIVISION_SQL = _per("Division_Id", "dim_division", "Division_Name", f"{TOTAL} AS total_calls")
AVG_DURATION_PER_DIVISION_SQL = _per("Division_Id", "dim_division", "Division_Name", f"{AVG_HMS} AS avg_duration_hms")
DIVISION_SCORECARD_SQL = _per(
    "Division_Id", "dim_division", "Division_Name", f"{TOTAL} AS total_calls, {AVG_HMS} AS avg_duration_hms"
)
CALLS_PER_WRAPUP_SQL = _per("WrapUpCode_Id", "dim_qualification", "WrapUp_Label", f"{TOTAL} AS total_calls")
AVG_DURATION_PER_WRAPUP_SQL = _per(
    "WrapUpCode_Id", "dim_qualification", "WrapUp_Label", f"{AVG_HMS} AS avg_duration_hms"
)
WRAPUP_SCORECARD_SQL = _per(
    "WrapUpCode_Id", "dim_qualification", "WrapUp_Label", f"{TOTAL} AS total_calls, {AVG_HMS} AS avg_duration_hms"
)
CALLS_PER_SKILL_SQL = _per("Skill_Id", "dim_skills", "Skill_Name", f"{TOTAL} AS total_calls", SKILL_PAIRS)
AVG_DURATION_PER_SKILL_SQL = _per("Skill_Id", "dim_skills", "Skill_Name", f"{AVG_HMS} AS avg_duration_hms", SKILL_PAIRS)
SKILL_SCORECARD_SQL = _per(
    "Skill_Id", "dim_skills", "Skill_Name", f"{TOTAL} AS total_calls, {AVG_HMS} AS avg_duration_hms", SKILL_PAIRS
)

TOTAL_CALLS_SQL = f"SELECT {TOTAL} AS total_calls FROM fact_calls"
ANSWERED_CALLS_SQL = f"SELECT {ANSWERED} AS answered_calls FROM fact_calls"
ABANDONED_CALLS_SQL = (
    "SELECT count(DISTINCT CASE WHEN Is_Answered = 0 THEN Interaction_Id END)::BIGINT AS abandoned_calls FROM fact_calls"
)
ANSWER_RATE_SQL = f"SELECT {RATE} AS answer_rate FROM fact_calls"
AVG_DURATION_HMS_SQL = f"SELECT {AVG_HMS} AS avg_duration_hms FROM fact_calls"
MAX_DURATION_HMS_SQL = f"SELECT {hms('max(Call_Duration_Ms) // 1000')} AS max_duration_hms FROM fact_calls"
AVG_DURATION_SECONDS_SQL = (
    "SELECT sum(Call_Duration_Ms)::DOUBLE / nullif(count(Call_Duration_Ms), 0) / 1000 AS avg_duration_seconds "
    "FROM fact_calls"
)
INCOMPLETE_RECORDS_SQL = "SELECT coalesce(sum(Is_Incomplete_Record), 0)::BIGINT AS incomplete_records FROM fact_calls"
VALID_DURATION_RATE_SQL = (
    "SELECT sum(Is_Valid_Record)::DOUBLE / nullif(count(Interaction_Id), 0) AS valid_duration_rate FROM fact_calls"
)

_CAL = "(SELECT *, CAST(Start_Time AS DATE) AS CalendarDate, hour(Start_Time)::INTEGER AS Hour FROM fact_calls)"
CALLS_BY_DAY_SQL = f"SELECT CalendarDate, {TOTAL} AS total_calls FROM {_CAL} GROUP BY CalendarDate"
CALLS_BY_HOUR_SQL = f"SELECT Hour, {TOTAL} AS total_calls FROM {_CAL} GROUP BY Hour"
AVG_DURATION_BY_HOUR_SQL = f"SELECT Hour, {AVG_HMS} AS avg_duration_hms FROM {_CAL} GROUP BY Hour"
HOURLY_PROFILE_SQL = (
    f"SELECT Hour, {TOTAL} AS total_calls, {ANSWERED} AS answered_calls, {RATE} AS answer_rate, "
    f"{AVG_HMS} AS avg_duration_hms FROM {_CAL} GROUP BY Hour"
)
QUEUE_SCORECARD_BY_DAY_SQL = f"""
SELECT c.CalendarDate, c.Queue_Id, coalesce(max(d.Queue_Name), 'UNKNOWN') AS Queue_Name,
  {TOTAL} AS total_calls, {ANSWERED} AS answered_calls, {RATE} AS answer_rate, {AVG_HMS} AS avg_duration_hms
FROM {_CAL} c LEFT JOIN dim_queue d ON c.Queue_Id = d.Queue_Id
GROUP BY c.CalendarDate, c.Queue_Id
"""

CALLS_LABELED_SQL = """
SELECT c.Interaction_Id, c.User_Id, coalesce(u.User_Name, 'UNKNOWN') AS User_Name,
  c.Queue_Id, coalesce(q.Queue_Name, 'UNKNOWN') AS Queue_Name,
  c.Division_Id, coalesce(d.Division_Name, 'UNKNOWN') AS Division_Name,
  c.WrapUpCode_Id, coalesce(w.WrapUp_Label, 'UNKNOWN') AS WrapUp_Label
FROM fact_calls c
LEFT JOIN dim_users u ON c.User_Id = u.User_Id
LEFT JOIN dim_queue q ON c.Queue_Id = q.Queue_Id
LEFT JOIN dim_division d ON c.Division_Id = d.Division_Id
LEFT JOIN dim_qualification w ON c.WrapUpCode_Id = w.WrapUpCode_Id
"""
CALL_SKILL_PAIRS_SQL = """
SELECT b.Interaction_Id, b.Skill_Id, coalesce(s.Skill_Name, 'UNKNOWN') AS Skill_Name, c.Call_Duration_Ms, c.Is_Answered
FROM fact_call_skills b JOIN fact_calls c USING (Interaction_Id)
LEFT JOIN dim_skills s ON b.Skill_Id = s.Skill_Id
"""
CALLS_FILTERED_BY_NAMES_SQL = f"""
SELECT Interaction_Id, Queue_Name, Division_Name FROM ({CALLS_LABELED_SQL})
WHERE Queue_Name IN ('Main Line') AND Division_Name IN ('Home', 'UNKNOWN')
"""
CALLS_FILTERED_BY_SKILL_SQL = """
SELECT Interaction_Id, Call_Duration_Ms, Is_Answered FROM fact_calls
WHERE Interaction_Id IN (
  SELECT b.Interaction_Id FROM fact_call_skills b JOIN dim_skills s ON b.Skill_Id = s.Skill_Id
  WHERE s.Skill_Name IN ('Billing EN', 'Claims FR'))
"""
CALLS_FILTERED_BY_CALENDAR_SQL = """
SELECT Interaction_Id, CAST(Start_Time AS DATE) AS CalendarDate, weekofyear(Start_Time)::INTEGER AS Week,
  hour(Start_Time)::INTEGER AS Hour
FROM fact_calls
WHERE year(Start_Time) IN (2025) AND weekofyear(Start_Time) IN (11, 12) AND hour(Start_Time) IN (9, 10, 11)
"""
CALLS_FILTERED_BY_OUTCOME_SQL = "SELECT Interaction_Id, Is_Answered, Abandoned FROM fact_calls WHERE Is_Answered = 0"
CALL_CALENDAR_ATTRIBUTES_SQL = """
SELECT Interaction_Id, CAST(Start_Time AS DATE) AS CalendarDate, CAST(Start_Time AS DATE) AS Date,
  year(Start_Time)::INTEGER AS Year, month(Start_Time)::INTEGER AS Month,
  weekofyear(Start_Time)::INTEGER AS Week, hour(Start_Time)::INTEGER AS Hour
FROM fact_calls
"""
CALL_DURATION_FORMATS_SQL = f"""
SELECT Interaction_Id, Call_Duration_Ms, Call_Duration_Ms / 1000.0 AS duration_seconds,
  Call_Duration_Ms / 86400000.0 AS duration_days, {hms('Call_Duration_Ms // 1000')} AS duration_hms
FROM fact_calls
"""
CALLS_IN_INTERVAL_SQL = """
SELECT * FROM fact_calls
WHERE Start_Time >= TIMESTAMPTZ '2025-03-10 00:00:00+00' AND Start_Time < TIMESTAMPTZ '2025-03-17 00:00:00+00'
"""
FACT_CALLS_SQL = "SELECT * FROM fact_calls"
FACT_CALL_SKILLS_SQL = (
    "SELECT Interaction_Id, Skill_Id, CASE WHEN Skill_Id IS NULL THEN 1 ELSE 0 END AS Is_Incomplete_Record "
    "FROM fact_call_skills"
)
DIM_USERS_SQL = "SELECT * FROM dim_users"
DIM_QUEUE_SQL = "SELECT * FROM dim_queue"
DIM_DIVISION_SQL = "SELECT * FROM dim_division"
DIM_SKILLS_SQL = "SELECT * FROM dim_skills"
DIM_QUALIFICATION_SQL = "SELECT * FROM dim_qualification"
PULL_WINDOW_ASSIGNMENT_SQL = """
SELECT Interaction_Id,
  strftime(to_timestamp(e - 180), '%Y-%m-%dT%H:%M:%SZ') AS window_start,
  strftime(to_timestamp(e), '%Y-%m-%dT%H:%M:%SZ') AS window_end
FROM (
  SELECT Interaction_Id, epoch_us(Start_Time) AS us,
    unnest([(epoch_us(Start_Time) // 120000000 + 1) * 120, (epoch_us(Start_Time) // 120000000 + 2) * 120]) AS e
  FROM fact_calls WHERE Start_Time IS NOT NULL
) WHERE us >= (e - 180) * 1000000 AND us < e * 1000000
"""
ORPHAN_DIMENSION_KEYS_SQL = """
SELECT dimension, Dim_Id, count(DISTINCT Interaction_Id)::BIGINT AS calls FROM (
  SELECT 'users' AS dimension, User_Id AS Dim_Id, Interaction_Id FROM fact_calls
    WHERE User_Id IS NOT NULL AND User_Id NOT IN (SELECT User_Id FROM dim_users)
  UNION ALL SELECT 'queues', Queue_Id, Interaction_Id FROM fact_calls
    WHERE Queue_Id IS NOT NULL AND Queue_Id NOT IN (SELECT Queue_Id FROM dim_queue)
  UNION ALL SELECT 'divisions', Division_Id, Interaction_Id FROM fact_calls
    WHERE Division_Id IS NOT NULL AND Division_Id NOT IN (SELECT Division_Id FROM dim_division)
  UNION ALL SELECT 'wrapup_codes', WrapUpCode_Id, Interaction_Id FROM fact_calls
    WHERE WrapUpCode_Id IS NOT NULL AND WrapUpCode_Id NOT IN (SELECT WrapUpCode_Id FROM dim_qualification)
  UNION ALL SELECT 'skills', Skill_Id, Interaction_Id FROM fact_call_skills
    WHERE Skill_Id IS NOT NULL AND Skill_Id NOT IN (SELECT Skill_Id FROM dim_skills)
) GROUP BY dimension, Dim_Id
"""

REPORT_SQL = {
    "queue_summary": QUEUE_SUMMARY_SQL,
    "calls_per_agent": CALLS_PER_AGENT_SQL,
    "answered_per_agent": ANSWERED_PER_AGENT_SQL,
    "agent_answer_rate": AGENT_ANSWER_RATE_SQL,
    "agent_handling_time": AGENT_HANDLING_TIME_SQL,
    "agent_scorecard": AGENT_SCORECARD_SQL,
    "calls_per_queue": CALLS_PER_QUEUE_SQL,
    "queue_answer_rate": QUEUE_ANSWER_RATE_SQL,
    "avg_duration_per_queue": AVG_DURATION_PER_QUEUE_SQL,
    "calls_per_division": CALLS_PER_DIVISION_SQL,
    "avg_duration_per_division": AVG_DURATION_PER_DIVISION_SQL,
    "division_scorecard": DIVISION_SCORECARD_SQL,
    "calls_per_wrapup": CALLS_PER_WRAPUP_SQL,
    "avg_duration_per_wrapup": AVG_DURATION_PER_WRAPUP_SQL,
    "wrapup_scorecard": WRAPUP_SCORECARD_SQL,
    "calls_per_skill": CALLS_PER_SKILL_SQL,
    "avg_duration_per_skill": AVG_DURATION_PER_SKILL_SQL,
    "skill_scorecard": SKILL_SCORECARD_SQL,
    "total_calls": TOTAL_CALLS_SQL,
    "answered_calls": ANSWERED_CALLS_SQL,
    "abandoned_calls": ABANDONED_CALLS_SQL,
    "answer_rate": ANSWER_RATE_SQL,
    "avg_duration_hms": AVG_DURATION_HMS_SQL,
    "max_duration_hms": MAX_DURATION_HMS_SQL,
    "avg_duration_seconds": AVG_DURATION_SECONDS_SQL,
    "incomplete_records": INCOMPLETE_RECORDS_SQL,
    "valid_duration_rate": VALID_DURATION_RATE_SQL,
    "calls_by_day": CALLS_BY_DAY_SQL,
    "calls_by_hour": CALLS_BY_HOUR_SQL,
    "avg_duration_by_hour": AVG_DURATION_BY_HOUR_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "queue_scorecard_by_day": QUEUE_SCORECARD_BY_DAY_SQL,
    "calls_labeled": CALLS_LABELED_SQL,
    "call_skill_pairs": CALL_SKILL_PAIRS_SQL,
    "calls_filtered_by_names": CALLS_FILTERED_BY_NAMES_SQL,
    "calls_filtered_by_skill": CALLS_FILTERED_BY_SKILL_SQL,
    "calls_filtered_by_calendar": CALLS_FILTERED_BY_CALENDAR_SQL,
    "calls_filtered_by_outcome": CALLS_FILTERED_BY_OUTCOME_SQL,
    "call_calendar_attributes": CALL_CALENDAR_ATTRIBUTES_SQL,
    "call_duration_formats": CALL_DURATION_FORMATS_SQL,
    "calls_in_interval": CALLS_IN_INTERVAL_SQL,
    "fact_calls": FACT_CALLS_SQL,
    "fact_call_skills": FACT_CALL_SKILLS_SQL,
    "dim_users": DIM_USERS_SQL,
    "dim_queue": DIM_QUEUE_SQL,
    "dim_division": DIM_DIVISION_SQL,
    "dim_skills": DIM_SKILLS_SQL,
    "dim_qualification": DIM_QUALIFICATION_SQL,
    "pull_window_assignment": PULL_WINDOW_ASSIGNMENT_SQL,
    "orphan_dimension_keys": ORPHAN_DIMENSION_KEYS_SQL,
}


def report_sql(name: str) -> str:
    """The complete DuckDB statement for one report."""
    return STAR_SCHEMA_SQL + "\n" + REPORT_SQL[name]

_MEASURES = f"{TOTAL} AS total_calls, {ANSWERED} AS answered_calls, {RATE} AS answer_rate, {AVG_HMS} AS avg_duration_hms"

DASHBOARD_DATASET_SQL = f"""
, sel AS (
  SELECT c.*, CAST(c.Start_Time AS DATE) AS CalendarDate, hour(c.Start_Time) AS Hour
  FROM fact_calls c LEFT JOIN dim_division d ON c.Division_Id = d.Division_Id
  WHERE coalesce(d.Division_Name, 'UNKNOWN') IN ('Home', 'Business') AND weekofyear(c.Start_Time) IN (11)
)
SELECT 'kpi' AS tile, NULL::VARCHAR AS dim_id, NULL::VARCHAR AS dim_label, {_MEASURES} FROM sel
UNION ALL
SELECT 'day', strftime(CalendarDate, '%Y-%m-%d'), NULL, {_MEASURES} FROM sel GROUP BY CalendarDate
UNION ALL
SELECT 'hour', CAST(Hour AS VARCHAR), NULL, {_MEASURES} FROM sel GROUP BY Hour
UNION ALL
SELECT 'queue', s.Queue_Id, coalesce(max(q.Queue_Name), 'UNKNOWN'), {_MEASURES}
FROM sel s LEFT JOIN dim_queue q ON s.Queue_Id = q.Queue_Id GROUP BY s.Queue_Id
UNION ALL
SELECT 'agent', s.User_Id, coalesce(max(u.User_Name), 'UNKNOWN'), {_MEASURES}
FROM sel s LEFT JOIN dim_users u ON s.User_Id = u.User_Id GROUP BY s.User_Id
UNION ALL
SELECT 'wrapup', s.WrapUpCode_Id, coalesce(max(w.WrapUp_Label), 'UNKNOWN'), {_MEASURES}
FROM sel s LEFT JOIN dim_qualification w ON s.WrapUpCode_Id = w.WrapUpCode_Id GROUP BY s.WrapUpCode_Id
UNION ALL
SELECT 'skill', b.Skill_Id, coalesce(max(k.Skill_Name), 'UNKNOWN'), {_MEASURES}
FROM sel s JOIN fact_call_skills b USING (Interaction_Id) LEFT JOIN dim_skills k ON b.Skill_Id = k.Skill_Id
GROUP BY b.Skill_Id
"""

KPI_TILES_UNDER_SELECTION_SQL = f"""
, sel AS (
  SELECT c.* FROM fact_calls c LEFT JOIN dim_queue q ON c.Queue_Id = q.Queue_Id
  WHERE coalesce(q.Queue_Name, 'UNKNOWN') IN ('Main Line')
    AND hour(c.Start_Time) IN (9, 10, 11, 12, 13, 14, 15, 16, 17)
    AND c.Interaction_Id IN (
      SELECT b.Interaction_Id FROM fact_call_skills b JOIN dim_skills s ON b.Skill_Id = s.Skill_Id
      WHERE s.Skill_Name IN ('Billing EN', 'Billing FR'))
)
SELECT {_MEASURES} FROM sel
"""

DATA_QUALITY_REPORT_SQL = """
, landed AS (
  SELECT DISTINCT page_id, position,
    CASE WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'malformed'
         WHEN (body::JSON -> '$.conversationId') IS NULL OR json_type(body::JSON -> '$.conversationId') = 'NULL'
         THEN 'null_key' ELSE 'ok' END AS status
  FROM call_feed
)
SELECT metric, value FROM (
  SELECT 'call_records' AS metric, (SELECT count(*) FROM landed)::BIGINT AS value
  UNION ALL SELECT 'repeated_rows', ((SELECT count(*) FROM call_feed) - (SELECT count(*) FROM landed))::BIGINT
  UNION ALL SELECT 'malformed_bodies', (SELECT count(*) FROM landed WHERE status = 'malformed')::BIGINT
  UNION ALL SELECT 'null_keys', (SELECT count(*) FROM landed WHERE status = 'null_key')::BIGINT
  UNION ALL SELECT 'calls', (SELECT count(*) FROM fact_calls)::BIGINT
  UNION ALL SELECT 'incomplete_records', (SELECT coalesce(sum(Is_Incomplete_Record), 0) FROM fact_calls)::BIGINT
  UNION ALL SELECT 'invalid_durations', (SELECT count(*) FROM fact_calls WHERE Is_Valid_Record = 0)::BIGINT
  UNION ALL SELECT 'null_durations', (SELECT count(*) FROM fact_calls WHERE Call_Duration_Ms IS NULL)::BIGINT
  UNION ALL SELECT 'long_calls', (SELECT coalesce(sum(Is_Long_Call), 0) FROM fact_calls)::BIGINT
  UNION ALL SELECT 'bridge_rows', (SELECT count(*) FROM fact_call_skills)::BIGINT
  UNION ALL SELECT 'bridge_null_skills', (SELECT count(*) FROM fact_call_skills WHERE Skill_Id IS NULL)::BIGINT
)
"""


def _quarantine_part(feed: str, key: str) -> str:
    return f"""
  SELECT '{feed}' AS feed, page_id, position, pull_id,
    CASE WHEN NOT json_valid(body) OR json_type(body::JSON) <> 'OBJECT' THEN 'malformed'
         WHEN (body::JSON -> '$.{key}') IS NULL THEN 'missing_key'
         WHEN json_type(body::JSON -> '$.{key}') = 'NULL' THEN 'null_key' END AS reason, body
  FROM {feed}"""


FEED_QUARANTINE_SQL = (
    "SELECT DISTINCT feed, page_id, position, pull_id, reason, body FROM ("
    + " UNION ALL ".join(
        _quarantine_part(f, k)
        for f, k in (
            ("call_feed", "conversationId"), ("user_feed", "id"), ("queue_feed", "id"),
            ("division_feed", "id"), ("skill_feed", "id"), ("wrapup_feed", "id"),
        )
    )
    + ") WHERE reason IS NOT NULL"
)

SCAN_CONVERSATION_RECORDS_SQL = """
SELECT page_id, pull_id, page_no, position, fetched_at,
  j ->> '$.conversationId' AS conversation_id,
  j ->> '$.startTime' AS start_time_text,
  j ->> '$.endTime' AS end_time_text,
  CASE WHEN json_type(j -> '$.participants') = 'ARRAY' THEN json_array_length(j -> '$.participants')::INTEGER END
    AS participant_count,
  CASE WHEN json_type(j -> '$.participants') = 'ARRAY' THEN j -> '$.participants[0]' ->> '$.userId' END
    AS first_user_id_text
FROM (SELECT *, body::JSON AS j FROM call_feed WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT')
"""

_FACT_NO_AUDIT = "SELECT * FROM fact_calls"
STREAM_QUEUE_MEASURES_SQL = QUEUE_SUMMARY_SQL
STREAM_CALLS_BY_HOUR_SQL = f"""
SELECT CalendarDate, Hour, {TOTAL} AS total_calls, {ANSWERED} AS answered_calls
FROM {_CAL} GROUP BY CalendarDate, Hour
"""
STREAM_LATE_CALL_UPDATES_SQL = """
, deliveries AS (
  SELECT raw_key ->> '$' AS Interaction_Id, count(DISTINCT (page_id, position))::BIGINT AS deliveries,
    max(pull_id) AS last_pull_id
  FROM call_keyed GROUP BY 1
)
SELECT c.Interaction_Id, d.deliveries, d.last_pull_id, c.End_Time, c.WrapUpCode_Id, c.Is_Answered, c.Call_Duration_Ms
FROM fact_calls c LEFT JOIN deliveries d USING (Interaction_Id)
"""
UPSERT_CURATED_DIMENSIONS_SQL = """
SELECT 'users' AS dimension, User_Id AS Dim_Id, User_Name AS Dim_Label FROM dim_users
UNION ALL SELECT 'queues', Queue_Id, Queue_Name FROM dim_queue
UNION ALL SELECT 'divisions', Division_Id, Division_Name FROM dim_division
UNION ALL SELECT 'skills', Skill_Id, Skill_Name FROM dim_skills
UNION ALL SELECT 'wrapup_codes', WrapUpCode_Id, WrapUp_Label FROM dim_qualification
"""

READ_RAW_CONVERSATIONS_SQL = """
SELECT conv ->> '$' AS conversation_id, st ->> '$' AS start_time_text, et ->> '$' AS end_time_text,
  CASE WHEN json_type(parts) = 'ARRAY' THEN json_array_length(parts)::INTEGER END AS participant_count,
  CASE WHEN json_type(parts) = 'ARRAY' AND json_type(parts -> '$[0].skills') = 'ARRAY'
       THEN json_array_length(parts -> '$[0].skills')::INTEGER ELSE 0 END AS skill_refs,
  CASE WHEN json_type(parts) = 'ARRAY' THEN parts -> '$[0]' ->> '$.state' END AS first_state
FROM call_doc
"""

LONG_CALL_SHARE_PER_QUEUE_SQL = """
SELECT c.Queue_Id, coalesce(max(d.Queue_Name), 'UNKNOWN') AS Queue_Name, count(*)::BIGINT AS total_calls,
  sum(c.Is_Long_Call)::BIGINT AS long_calls, sum(c.Is_Long_Call)::DOUBLE / count(*) AS long_call_share
FROM fact_calls c LEFT JOIN dim_queue d ON c.Queue_Id = d.Queue_Id
GROUP BY c.Queue_Id
"""

QUEUE_HOURLY_LOAD_SQL = f"""
SELECT c.Queue_Id, coalesce(max(d.Queue_Name), 'UNKNOWN') AS Queue_Name, c.Hour, {_MEASURES}
FROM {_CAL} c LEFT JOIN dim_queue d ON c.Queue_Id = d.Queue_Id
GROUP BY c.Queue_Id, c.Hour
"""

FEED_QUARANTINE_COUNTS_SQL = (
    f"SELECT feed, reason, count(*)::BIGINT AS records FROM ({FEED_QUARANTINE_SQL}) GROUP BY feed, reason"
)

REPORT_SQL.update(
    {
        "feed_quarantine_counts": FEED_QUARANTINE_COUNTS_SQL,
        "read_raw_conversations": READ_RAW_CONVERSATIONS_SQL,
        "long_call_share_per_queue": LONG_CALL_SHARE_PER_QUEUE_SQL,
        "queue_hourly_load": QUEUE_HOURLY_LOAD_SQL,
        "dashboard_dataset": DASHBOARD_DATASET_SQL,
        "kpi_tiles_under_selection": KPI_TILES_UNDER_SELECTION_SQL,
        "data_quality_report": DATA_QUALITY_REPORT_SQL,
        "feed_quarantine": FEED_QUARANTINE_SQL,
        "scan_conversation_records": SCAN_CONVERSATION_RECORDS_SQL,
    }
)

# Jobs whose final table must equal a built table (audit columns aside).
JOB_SQL = {
    "etl_end_to_end": _FACT_NO_AUDIT,
    "upsert_curated_calls": _FACT_NO_AUDIT,
    "upsert_call_skill_bridge": FACT_CALL_SKILLS_SQL,
    "upsert_curated_dimensions": UPSERT_CURATED_DIMENSIONS_SQL,
    "replay_curated_from_raw": _FACT_NO_AUDIT,
    "incremental_pull_replay": _FACT_NO_AUDIT,
}


def job_sql(name: str) -> str:
    """The complete DuckDB statement for the final table of one job."""
    return STAR_SCHEMA_SQL + "\n" + JOB_SQL[name]
