-- The raw layers and the star schema over the landed feed tables, in DuckDB
-- SQL, as an independent statement of what the Spark model computes.
-- Feed tables are visible as views named call_feed, user_feed, queue_feed,
-- division_feed, skill_feed and wrapup_feed. Used by the tests only.
WITH
call_rec AS (
  SELECT page_id, pull_id, page_no, position, body::JSON AS j
  FROM call_feed
  WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
call_keyed AS (
  SELECT *, (j -> '$.conversationId')::VARCHAR AS raw_key
  FROM call_rec
  WHERE (j -> '$.conversationId') IS NOT NULL AND json_type(j -> '$.conversationId') <> 'NULL'
),
call_fields AS (
  SELECT raw_key, f, j -> ('$."' || f || '"') AS v, pull_id, page_no, position, page_id
  FROM call_keyed, unnest(json_keys(j)) AS t(f)
  WHERE f IN ('conversationId', 'startTime', 'endTime', 'participants')
),
call_latest AS (
  SELECT raw_key, f, arg_max(v, (pull_id, page_no, position, page_id)) AS v
  FROM call_fields GROUP BY raw_key, f
),
call_arrival AS (
  SELECT raw_key, max((pull_id, page_no, position, page_id)) AS arrival
  FROM call_keyed GROUP BY raw_key
),
call_doc AS (
  SELECT a.raw_key, a.arrival,
    max(CASE WHEN f = 'conversationId' THEN v END) AS conv,
    max(CASE WHEN f = 'startTime' THEN v END) AS st,
    max(CASE WHEN f = 'endTime' THEN v END) AS et,
    max(CASE WHEN f = 'participants' THEN v END) AS parts
  FROM call_arrival a LEFT JOIN call_latest l USING (raw_key)
  GROUP BY a.raw_key, a.arrival
),
call_text AS (
  SELECT raw_key, arrival,
    conv ->> '$' AS interaction_id,
    st ->> '$' AS start_text,
    et ->> '$' AS end_text,
    CASE WHEN json_type(parts) = 'ARRAY' THEN parts -> '$[0]' END AS p0
  FROM call_doc
),
call_row AS (
  SELECT raw_key, arrival, interaction_id,
    p0 ->> '$.userId' AS user_text,
    p0 ->> '$.queueId' AS queue_text,
    p0 ->> '$.divisionId' AS division_text,
    CASE WHEN json_type(p0 -> '$.wrapupCodes') = 'ARRAY' THEN p0 -> '$.wrapupCodes[0]' ->> '$.code' END AS wrapup_text,
    p0 ->> '$.purpose' AS purpose,
    p0 ->> '$.state' AS state,
    CASE WHEN regexp_full_match(start_text, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?))?')
         THEN try_cast(start_text AS TIMESTAMPTZ) END AS start_ts,
    CASE WHEN regexp_full_match(end_text, '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?))?')
         THEN try_cast(end_text AS TIMESTAMPTZ) END AS end_ts
  FROM call_text
),
call_clean AS (
  SELECT raw_key, arrival,
    interaction_id AS Interaction_Id,
    CASE WHEN user_text LIKE '[%' THEN translate(user_text, '[]"', '') ELSE user_text END AS User_Id,
    CASE WHEN queue_text LIKE '[%' THEN translate(queue_text, '[]"', '') ELSE queue_text END AS Queue_Id,
    CASE WHEN division_text LIKE '[%' THEN translate(division_text, '[]"', '') ELSE division_text END AS Division_Id,
    CASE WHEN wrapup_text LIKE '[%' THEN translate(wrapup_text, '[]"', '') ELSE wrapup_text END AS WrapUpCode_Id,
    purpose AS Type_Appel,
    start_ts AS Start_Time, end_ts AS End_Time,
    (epoch_us(end_ts) // 1000000) - (epoch_us(start_ts) // 1000000) AS Call_Duration_Seconds,
    (epoch_us(end_ts) // 1000) - (epoch_us(start_ts) // 1000) AS Call_Duration_Ms,
    CASE WHEN state IS NOT NULL AND state <> 'connected' THEN 1 ELSE 0 END AS Abandoned
  FROM call_row
),
fact_calls AS (
  SELECT Interaction_Id, User_Id, Queue_Id, Division_Id, WrapUpCode_Id, Type_Appel, Start_Time, End_Time,
    Call_Duration_Seconds, Call_Duration_Ms,
    1 - Abandoned AS Is_Answered,
    CASE WHEN Call_Duration_Seconds > 300 THEN 1 ELSE 0 END AS Is_Long_Call,
    Abandoned,
    CASE WHEN Call_Duration_Seconds < 0 THEN 0 ELSE 1 END AS Is_Valid_Record,
    CASE WHEN Interaction_Id IS NULL OR User_Id IS NULL OR Queue_Id IS NULL OR Start_Time IS NULL THEN 1 ELSE 0 END
      AS Is_Incomplete_Record
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY Interaction_Id ORDER BY Start_Time DESC NULLS LAST, arrival DESC) AS rn
    FROM call_clean WHERE Interaction_Id IS NOT NULL
  ) WHERE rn = 1
),
bridge_raw AS (
  SELECT c.interaction_id AS Interaction_Id, s.value AS skill
  FROM call_text c, json_each(c.p0 -> '$.skills') AS s
  WHERE json_type(c.p0 -> '$.skills') = 'ARRAY'
),
fact_call_skills AS (
  SELECT DISTINCT Interaction_Id,
    CASE WHEN (skill ->> '$.id') LIKE '[%' THEN translate(skill ->> '$.id', '[]"', '') ELSE skill ->> '$.id' END AS Skill_Id
  FROM bridge_raw
),
lookup_rec AS (
  SELECT 'users' AS dim, page_id, pull_id, page_no, position, body::JSON AS j FROM user_feed
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
  UNION ALL SELECT 'queues', page_id, pull_id, page_no, position, body::JSON FROM queue_feed
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
  UNION ALL SELECT 'divisions', page_id, pull_id, page_no, position, body::JSON FROM division_feed
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
  UNION ALL SELECT 'skills', page_id, pull_id, page_no, position, body::JSON FROM skill_feed
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
  UNION ALL SELECT 'wrapup_codes', page_id, pull_id, page_no, position, body::JSON FROM wrapup_feed
    WHERE json_valid(body) AND json_type(body::JSON) = 'OBJECT'
),
lookup_keyed AS (
  SELECT *, (j -> '$.id')::VARCHAR AS raw_key FROM lookup_rec
  WHERE (j -> '$.id') IS NOT NULL AND json_type(j -> '$.id') <> 'NULL'
),
lookup_fields AS (
  SELECT dim, raw_key, f, j -> ('$."' || f || '"') AS v, pull_id, page_no, position, page_id
  FROM lookup_keyed, unnest(json_keys(j)) AS t(f)
  WHERE f IN ('id', 'name', 'email', 'division')
),
lookup_latest AS (
  SELECT dim, raw_key, f, arg_max(v, (pull_id, page_no, position, page_id)) AS v
  FROM lookup_fields GROUP BY dim, raw_key, f
),
lookup_doc AS (
  SELECT a.dim, a.raw_key, a.arrival,
    max(CASE WHEN f = 'id' THEN v ->> '$' END) AS id_text,
    max(CASE WHEN f = 'name' THEN v ->> '$' END) AS name_text,
    max(CASE WHEN f = 'email' THEN v ->> '$' END) AS email_text,
    max(CASE WHEN f = 'division' AND json_type(v) = 'OBJECT' THEN v ->> '$.id' END) AS division_text
  FROM (SELECT dim, raw_key, max((pull_id, page_no, position, page_id)) AS arrival FROM lookup_keyed GROUP BY dim, raw_key) a
  LEFT JOIN lookup_latest l USING (dim, raw_key)
  GROUP BY a.dim, a.raw_key, a.arrival
),
lookup_clean AS (
  SELECT dim, arrival,
    CASE WHEN id_text LIKE '[%' THEN translate(id_text, '[]"', '') ELSE id_text END AS dim_id,
    coalesce(trim(name_text, ' '), 'UNKNOWN') AS dim_label,
    coalesce(lower(trim(email_text, ' ')), 'UNKNOWN') AS email,
    CASE WHEN division_text LIKE '[%' THEN translate(division_text, '[]"', '') ELSE division_text END AS division_id
  FROM lookup_doc
),
dims AS (
  SELECT dim, dim_id, dim_label, email, division_id FROM (
    SELECT *, row_number() OVER (PARTITION BY dim, dim_id ORDER BY arrival DESC) AS rn
    FROM lookup_clean WHERE dim_id IS NOT NULL
  ) WHERE rn = 1
),
dim_users AS (SELECT dim_id AS User_Id, dim_label AS User_Name, email AS User_Email, division_id AS Division_Id FROM dims WHERE dim = 'users'),
dim_queue AS (SELECT dim_id AS Queue_Id, dim_label AS Queue_Name, division_id AS Division_Id FROM dims WHERE dim = 'queues'),
dim_division AS (SELECT dim_id AS Division_Id, dim_label AS Division_Name FROM dims WHERE dim = 'divisions'),
dim_skills AS (SELECT dim_id AS Skill_Id, dim_label AS Skill_Name FROM dims WHERE dim = 'skills'),
dim_qualification AS (SELECT dim_id AS WrapUpCode_Id, dim_label AS WrapUp_Label FROM dims WHERE dim = 'wrapup_codes'),
hms_calls AS (SELECT * FROM fact_calls)
