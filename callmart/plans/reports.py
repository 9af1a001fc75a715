"""Analytic reports over the star schema, each a function of
`(spark, feeds_dir)` that returns a lazy DataFrame.

Every report starts from all landed feed rows: the raw layers are merged,
the model is built, and the measure is aggregated, so the work grows with
the feeds. Labels are joined after aggregation (one row per group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmart.plans import layers, measures, selection
from callmart.plans import model
from callmart.sources import feeds as feed_source

# --- the model itself -------------------------------------------------------


def fact_calls(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return layers.call_fact(spark, feeds_dir, audit=True)


def fact_call_skills(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return layers.call_skill_bridge(spark, feeds_dir, audit=True)


def dim_users(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return layers.dimension(spark, feeds_dir, "users", audit=True)


def dim_queue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return layers.dimension(spark, feeds_dir, "queues", audit=True)


def dim_division(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return layers.dimension(spark, feeds_dir, "divisions", audit=True)


def dim_skills(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return layers.dimension(spark, feeds_dir, "skills", audit=True)


def dim_qualification(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return layers.dimension(spark, feeds_dir, "wrapup_codes", audit=True)


# --- raw layer reads ----------------------------------------------------------


def read_raw_conversations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The conversations raw layer typed by the conversation schema."""
    raw = layers.conversations_raw(spark, feeds_dir, full=True)
    doc = F.col("doc")
    parts = doc["participants"]
    return model.typed_conversations(raw).select(
        doc["conversationId"].alias("conversation_id"),
        doc["startTime"].alias("start_time_text"),
        doc["endTime"].alias("end_time_text"),
        F.when(parts.isNotNull(), F.size(parts)).cast("int").alias("participant_count"),
        F.coalesce(F.size(F.get(parts, 0)["skills"]), F.lit(0)).cast("int").alias("skill_refs"),
        F.get(parts, 0)["state"].alias("first_state"),
    )


SCAN_SCHEMA = (
    "conversationId string, startTime string, endTime string, "
    "participants array<struct<userId:string>>"
)


def scan_conversation_records(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every landed conversation record that is a JSON object, repeats kept,
    typed with a declared schema and carrying its arrival order."""
    rows = feed_source.read_feed(spark, feeds_dir, "call_feed")
    objects = rows.where(feed_source.document_fields(F.col("body")).isNotNull())
    doc = F.from_json("body", SCAN_SCHEMA)
    parts = doc["participants"]
    return objects.select(
        "page_id", "pull_id", "page_no", "position", "fetched_at",
        doc["conversationId"].alias("conversation_id"),
        doc["startTime"].alias("start_time_text"),
        doc["endTime"].alias("end_time_text"),
        F.when(parts.isNotNull(), F.size(parts)).cast("int").alias("participant_count"),
        F.get(parts, 0)["userId"].alias("first_user_id_text"),
    )


def feed_quarantine(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return feed_source.quarantine(spark, feeds_dir)


def feed_quarantine_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Quarantined records per feed and reason."""
    return feed_source.quarantine_counts(feed_source.quarantine(spark, feeds_dir))


# --- measures -----------------------------------------------------------------


def _calls(spark, feeds_dir):
    return layers.call_fact(spark, feeds_dir)


def _dim(spark, feeds_dir, name):
    return layers.dimension(spark, feeds_dir, name)


def _per(spark, feeds_dir, id_col, dim_name, label_col, cols):
    m = measures.by(_calls(spark, feeds_dir), [id_col])
    m = measures.labelled(m, _dim(spark, feeds_dir, dim_name), id_col, label_col)
    return m.select(id_col, label_col, *cols)


def _per_skill(spark, feeds_dir, cols):
    m = measures.by(layers.call_skill_pairs(spark, feeds_dir), ["Skill_Id"])
    m = measures.labelled(m, _dim(spark, feeds_dir, "skills"), "Skill_Id", "Skill_Name")
    return m.select("Skill_Id", "Skill_Name", *cols)


def calls_per_agent(spark, feeds_dir):
    return _per(spark, feeds_dir, "User_Id", "users", "User_Name", ["total_calls"])


def answered_per_agent(spark, feeds_dir):
    return _per(spark, feeds_dir, "User_Id", "users", "User_Name", ["answered_calls"])


def agent_answer_rate(spark, feeds_dir):
    return _per(spark, feeds_dir, "User_Id", "users", "User_Name", ["answer_rate"])


def agent_handling_time(spark, feeds_dir):
    return _per(spark, feeds_dir, "User_Id", "users", "User_Name", ["avg_duration_hms"])


def agent_scorecard(spark, feeds_dir):
    return _per(spark, feeds_dir, "User_Id", "users", "User_Name",
                ["total_calls", "answered_calls", "answer_rate", "avg_duration_hms"])


def calls_per_queue(spark, feeds_dir):
    return _per(spark, feeds_dir, "Queue_Id", "queues", "Queue_Name", ["total_calls"])


def queue_answer_rate(spark, feeds_dir):
    return _per(spark, feeds_dir, "Queue_Id", "queues", "Queue_Name", ["answer_rate"])


def avg_duration_per_queue(spark, feeds_dir):
    return _per(spark, feeds_dir, "Queue_Id", "queues", "Queue_Name", ["avg_duration_hms"])


def queue_summary(spark, feeds_dir):
    """Call volume, answered volume, answer rate and mean duration of each
    queue, from the landed feeds to one result."""
    return _per(spark, feeds_dir, "Queue_Id", "queues", "Queue_Name",
                ["total_calls", "answered_calls", "answer_rate", "avg_duration_hms"])


def calls_per_division(spark, feeds_dir):
    return _per(spark, feeds_dir, "Division_Id", "divisions", "Division_Name", ["total_calls"])


def avg_duration_per_division(spark, feeds_dir):
    return _per(spark, feeds_dir, "Division_Id", "divisions", "Division_Name", ["avg_duration_hms"])


def division_scorecard(spark, feeds_dir):
    return _per(spark, feeds_dir, "Division_Id", "divisions", "Division_Name",
                ["total_calls", "avg_duration_hms"])


def calls_per_wrapup(spark, feeds_dir):
    return _per(spark, feeds_dir, "WrapUpCode_Id", "wrapup_codes", "WrapUp_Label", ["total_calls"])


def avg_duration_per_wrapup(spark, feeds_dir):
    return _per(spark, feeds_dir, "WrapUpCode_Id", "wrapup_codes", "WrapUp_Label", ["avg_duration_hms"])


def wrapup_scorecard(spark, feeds_dir):
    return _per(spark, feeds_dir, "WrapUpCode_Id", "wrapup_codes", "WrapUp_Label",
                ["total_calls", "avg_duration_hms"])


def calls_per_skill(spark, feeds_dir):
    return _per_skill(spark, feeds_dir, ["total_calls"])


def avg_duration_per_skill(spark, feeds_dir):
    return _per_skill(spark, feeds_dir, ["avg_duration_hms"])


def skill_scorecard(spark, feeds_dir):
    return _per_skill(spark, feeds_dir, ["total_calls", "avg_duration_hms"])


def _overall(spark, feeds_dir, cols):
    return measures.overall(_calls(spark, feeds_dir)).select(*cols)


def total_calls(spark, feeds_dir):
    return _overall(spark, feeds_dir, ["total_calls"])


def answered_calls(spark, feeds_dir):
    return _overall(spark, feeds_dir, ["answered_calls"])


def abandoned_calls(spark, feeds_dir):
    return _overall(spark, feeds_dir, ["abandoned_calls"])


def answer_rate(spark, feeds_dir):
    return _overall(spark, feeds_dir, ["answer_rate"])


def avg_duration_hms(spark, feeds_dir):
    return _overall(spark, feeds_dir, ["avg_duration_hms"])


def max_duration_hms(spark, feeds_dir):
    return _overall(spark, feeds_dir, ["max_duration_hms"])


def avg_duration_seconds(spark, feeds_dir):
    return _overall(spark, feeds_dir, ["avg_duration_seconds"])


def incomplete_records(spark, feeds_dir):
    return _overall(spark, feeds_dir, ["incomplete_records"])


def valid_duration_rate(spark, feeds_dir):
    return _overall(spark, feeds_dir, ["valid_duration_rate"])


def _by_calendar(spark, feeds_dir, keys, cols):
    calls = selection.with_calendar(_calls(spark, feeds_dir))
    return measures.by(calls, keys).select(*keys, *cols)


def calls_by_day(spark, feeds_dir):
    return _by_calendar(spark, feeds_dir, ["CalendarDate"], ["total_calls"])


def calls_by_hour(spark, feeds_dir):
    return _by_calendar(spark, feeds_dir, ["Hour"], ["total_calls"])


def avg_duration_by_hour(spark, feeds_dir):
    return _by_calendar(spark, feeds_dir, ["Hour"], ["avg_duration_hms"])


def hourly_profile(spark, feeds_dir):
    return _by_calendar(spark, feeds_dir, ["Hour"],
                        ["total_calls", "answered_calls", "answer_rate", "avg_duration_hms"])


def queue_scorecard_by_day(spark, feeds_dir):
    calls = selection.with_calendar(_calls(spark, feeds_dir))
    m = measures.by(calls, ["CalendarDate", "Queue_Id"])
    m = measures.labelled(m, _dim(spark, feeds_dir, "queues"), "Queue_Id", "Queue_Name")
    return m.select("CalendarDate", "Queue_Id", "Queue_Name", "total_calls", "answered_calls",
                    "answer_rate", "avg_duration_hms")


# --- per-call views -----------------------------------------------------------


def _all_dims(spark, feeds_dir):
    return {name: _dim(spark, feeds_dir, name) for name, _, _ in selection.CALL_LABELS}


def calls_labeled(spark, feeds_dir):
    labelled = selection.label_calls(_calls(spark, feeds_dir), _all_dims(spark, feeds_dir))
    return labelled.select(
        "Interaction_Id", "User_Id", "User_Name", "Queue_Id", "Queue_Name",
        "Division_Id", "Division_Name", "WrapUpCode_Id", "WrapUp_Label",
    )


def call_skill_pairs(spark, feeds_dir):
    pairs = layers.call_skill_pairs(spark, feeds_dir).select("Interaction_Id", "Skill_Id", "Call_Duration_Ms", "Is_Answered")
    named = measures.labelled(pairs, _dim(spark, feeds_dir, "skills"), "Skill_Id", "Skill_Name")
    return named.select("Interaction_Id", "Skill_Id", "Skill_Name", "Call_Duration_Ms", "Is_Answered")


NAME_SELECTION = {"Queue_Name": ["Main Line"], "Division_Name": ["Home", "UNKNOWN"]}


def calls_filtered_by_names(spark, feeds_dir, chosen=None):
    chosen = NAME_SELECTION if chosen is None else chosen
    all_dims = _all_dims(spark, feeds_dir)
    # The output shows queue and division names; other labels only when selected.
    dims = selection.dims_for(chosen, all_dims) | {n: all_dims[n] for n in ("queues", "divisions")}
    labelled = selection.label_calls(_calls(spark, feeds_dir), dims)
    return selection.filter_values(labelled, chosen).select("Interaction_Id", "Queue_Name", "Division_Name")


SKILL_SELECTION = ["Billing EN", "Claims FR"]


def calls_filtered_by_skill(spark, feeds_dir, names=None):
    names = SKILL_SELECTION if names is None else names
    calls = _calls(spark, feeds_dir)
    bridge = layers.call_skill_bridge(spark, feeds_dir)
    kept = selection.filter_skill(calls, bridge, _dim(spark, feeds_dir, "skills"), names)
    return kept.select("Interaction_Id", "Call_Duration_Ms", "Is_Answered")


CALENDAR_SELECTION = {"Year": [2025], "Week": [11, 12], "Hour": [9, 10, 11]}


def calls_filtered_by_calendar(spark, feeds_dir, chosen=None):
    chosen = CALENDAR_SELECTION if chosen is None else chosen
    calls = selection.with_calendar(_calls(spark, feeds_dir))
    return selection.filter_values(calls, chosen).select("Interaction_Id", "CalendarDate", "Week", "Hour")


def calls_filtered_by_outcome(spark, feeds_dir, outcomes=("Abandoned",)):
    kept = selection.filter_outcome(_calls(spark, feeds_dir), outcomes)
    return kept.select("Interaction_Id", "Is_Answered", "Abandoned")


def call_calendar_attributes(spark, feeds_dir):
    calls = selection.with_calendar(_calls(spark, feeds_dir))
    return calls.select("Interaction_Id", "CalendarDate", "Date", "Year", "Month", "Week", "Hour")


def call_duration_formats(spark, feeds_dir):
    from callmart.functions.columns import hms_from_ms

    ms = F.col("Call_Duration_Ms")
    return _calls(spark, feeds_dir).select(
        "Interaction_Id",
        "Call_Duration_Ms",
        (ms.cast("double") / 1000).alias("duration_seconds"),
        (ms.cast("double") / 86_400_000).alias("duration_days"),
        hms_from_ms(ms).alias("duration_hms"),
    )


INTERVAL = ("2025-03-10 00:00:00", "2025-03-17 00:00:00")


def calls_in_interval(spark, feeds_dir, lo=INTERVAL[0], hi=INTERVAL[1]):
    return selection.in_interval(_calls(spark, feeds_dir), lo, hi).select(*model.CALL_FACT_COLUMNS)


# --- approximate measures -----------------------------------------------------

# Relative standard deviation of the HyperLogLog++ sketches. At 1% the
# 5% error bound is five standard deviations away.
APPROX_RSD = 0.01


def approx_total_calls(spark, feeds_dir):
    calls = _calls(spark, feeds_dir)
    return calls.agg(
        F.approx_count_distinct("Interaction_Id", APPROX_RSD).cast("double").alias("estimated_calls"),
        F.coalesce(F.sum("Is_Incomplete_Record"), F.lit(0)).cast("long").alias("exact_incomplete"),
    )


def approx_calls_per_queue(spark, feeds_dir):
    calls = _calls(spark, feeds_dir)
    answered = F.when(F.col("Is_Answered") == 1, F.col("Interaction_Id"))
    m = calls.groupBy("Queue_Id").agg(
        F.approx_count_distinct("Interaction_Id", APPROX_RSD).cast("double").alias("estimated_calls"),
        F.approx_count_distinct(answered, APPROX_RSD).cast("double").alias("estimated_answered"),
    )
    m = measures.labelled(m, _dim(spark, feeds_dir, "queues"), "Queue_Id", "Queue_Name")
    return m.select("Queue_Id", "Queue_Name", "estimated_calls", "estimated_answered")


# --- pull windows -------------------------------------------------------------


def pull_window_assignment(spark, feeds_dir):
    """Each call with a start time, once per overlapping pull window
    [E - 180 s, E) that contains its start, E a multiple of 120 s."""
    calls = _calls(spark, feeds_dir).where(F.col("Start_Time").isNotNull())
    # Sliding windows of 3 minutes every 2 minutes, shifted by one minute so
    # that window ends fall on multiples of 120 s of Unix time.
    w = F.window("Start_Time", "3 minutes", "2 minutes", "1 minute")
    iso = "yyyy-MM-dd'T'HH:mm:ss'Z'"
    return calls.select(
        "Interaction_Id",
        F.date_format(w["start"], iso).alias("window_start"),
        F.date_format(w["end"], iso).alias("window_end"),
    )


# --- data quality -------------------------------------------------------------

# (dimension, ID column, rows that reference it)
_REFERENCES = (
    ("users", "User_Id", "calls"),
    ("queues", "Queue_Id", "calls"),
    ("divisions", "Division_Id", "calls"),
    ("wrapup_codes", "WrapUpCode_Id", "calls"),
    ("skills", "Skill_Id", "bridge"),
)


def orphan_dimension_keys(spark, feeds_dir):
    """IDs that calls or the bridge reference but no dimension holds, with
    the number of calls using each (a call has an ID once). Each reference is first reduced
    to (ID, call count) and only then anti-joined with its dimension."""
    sources = {
        "calls": _calls(spark, feeds_dir),
        "bridge": layers.call_skill_bridge(spark, feeds_dir),
    }
    parts = []
    for dim_name, id_col, src in _REFERENCES:
        refs = (
            sources[src].where(F.col(id_col).isNotNull())
            .groupBy(id_col).agg(F.count(F.lit(1)).alias("calls"))
        )
        dim_ids = _dim(spark, feeds_dir, dim_name).select(id_col)
        orphans = refs.join(dim_ids, id_col, "left_anti")
        parts.append(orphans.select(F.lit(dim_name).alias("dimension"), F.col(id_col).alias("Dim_Id"), "calls"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stacked(one_row: DataFrame, metrics: list[str]) -> DataFrame:
    """A one-row frame of counts as (metric, value) rows."""
    pairs = ", ".join(f"'{m}', CAST({m} AS BIGINT)" for m in metrics)
    return one_row.selectExpr(f"stack({len(metrics)}, {pairs}) AS (metric, value)")


def quality_counts(call_rows: DataFrame, quarantined: DataFrame, calls: DataFrame, bridge: DataFrame) -> DataFrame:
    """Data-quality counts as (metric, value) rows, from the landed
    conversation rows (only `page_id` and `position` are read), the
    quarantined records, the call fact and the bridge."""
    landed = call_rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("page_id", "position").alias("call_records"),
    ).withColumn("repeated_rows", F.col("rows") - F.col("call_records"))
    rejected = quarantined.where(F.col("feed") == "call_feed").agg(
        F.count_if(F.col("reason") == feed_source.STATUS_MALFORMED).alias("malformed_bodies"),
        F.count_if(F.col("reason").isin(feed_source.STATUS_MISSING_KEY, feed_source.STATUS_NULL_KEY)).alias("null_keys"),
    )
    facts = calls.agg(
        F.count(F.lit(1)).alias("calls"),
        F.coalesce(F.sum("Is_Incomplete_Record"), F.lit(0)).alias("incomplete_records"),
        F.count_if(F.col("Is_Valid_Record") == 0).alias("invalid_durations"),
        F.count_if(F.col("Call_Duration_Ms").isNull()).alias("null_durations"),
        F.coalesce(F.sum("Is_Long_Call"), F.lit(0)).alias("long_calls"),
    )
    pairs = bridge.agg(
        F.count(F.lit(1)).alias("bridge_rows"),
        F.count_if(F.col("Skill_Id").isNull()).alias("bridge_null_skills"),
    )
    return (
        _stacked(landed, ["call_records", "repeated_rows"])
        .unionByName(_stacked(rejected, ["malformed_bodies", "null_keys"]))
        .unionByName(_stacked(facts, ["calls", "incomplete_records", "invalid_durations", "null_durations",
                                      "long_calls"]))
        .unionByName(_stacked(pairs, ["bridge_rows", "bridge_null_skills"]))
    )


def data_quality_report(spark, feeds_dir):
    """Data-quality counts from landed conversation records to the call fact,
    one row per metric."""
    return quality_counts(
        feed_source.read_feed(spark, feeds_dir, "call_feed").select("page_id", "position"),
        feed_source.quarantine(spark, feeds_dir, ("call_feed",)),
        _calls(spark, feeds_dir),
        layers.call_skill_bridge(spark, feeds_dir),
    )


# --- selections ---------------------------------------------------------------

KPI_SELECTION = {"Queue_Name": ["Main Line"], "Hour": list(range(9, 18))}
KPI_SKILLS = ["Billing EN", "Billing FR"]


def kpi_tiles_under_selection(spark, feeds_dir, chosen=None, skills=None):
    """Headline tiles (calls, answered, answer rate, mean duration) over the
    calls kept by a combined selection; exactly one row."""
    chosen = KPI_SELECTION if chosen is None else chosen
    skills = KPI_SKILLS if skills is None else skills
    calls = selection.with_calendar(_calls(spark, feeds_dir))
    named = selection.label_calls(calls, {"queues": _dim(spark, feeds_dir, "queues")})
    kept = selection.filter_values(named, chosen)
    kept = selection.filter_skill(kept, layers.call_skill_bridge(spark, feeds_dir),
                                  _dim(spark, feeds_dir, "skills"), skills)
    return measures.overall(kept).select("total_calls", "answered_calls", "answer_rate", "avg_duration_hms")


DASHBOARD_SELECTION = {"Division_Name": ["Home", "Business"], "Week": [11]}


def dashboard_dataset(spark, feeds_dir, chosen=None):
    """Data of every dashboard tile under one selection; see
    `callmart.plans.dashboard`."""
    from callmart.plans.dashboard import dashboard_tiles

    chosen = DASHBOARD_SELECTION if chosen is None else chosen
    return dashboard_tiles(
        calls=_calls(spark, feeds_dir),
        bridge=layers.call_skill_bridge(spark, feeds_dir),
        dims=_all_dims(spark, feeds_dir) | {"skills": _dim(spark, feeds_dir, "skills")},
        chosen=chosen,
    )


# --- further panels -----------------------------------------------------------


def long_call_share_per_queue(spark, feeds_dir):
    """Per queue: calls, calls over five minutes, and their share, to spot
    queues whose calls run long."""
    calls = _calls(spark, feeds_dir)
    m = calls.groupBy("Queue_Id").agg(
        F.count("Interaction_Id").alias("total_calls"),
        F.coalesce(F.sum("Is_Long_Call"), F.lit(0)).cast("long").alias("long_calls"),
    ).withColumn("long_call_share", F.try_divide(F.col("long_calls"), F.col("total_calls")).cast("double"))
    m = measures.labelled(m, _dim(spark, feeds_dir, "queues"), "Queue_Id", "Queue_Name")
    return m.select("Queue_Id", "Queue_Name", "total_calls", "long_calls", "long_call_share")


def queue_hourly_load(spark, feeds_dir):
    """Per queue and UTC hour of day (all days together): volume, answered
    volume, answer rate and mean duration, the load profile used to staff
    each queue through the day."""
    calls = selection.with_calendar(_calls(spark, feeds_dir))
    m = measures.by(calls, ["Queue_Id", "Hour"])
    m = measures.labelled(m, _dim(spark, feeds_dir, "queues"), "Queue_Id", "Queue_Name")
    return m.select("Queue_Id", "Queue_Name", "Hour", "total_calls", "answered_calls", "answer_rate",
                    "avg_duration_hms")


STATE_GROUPS = ("connected", "disconnected", "alerting")


def agent_state_mix(spark, feeds_dir):
    """Per agent and exact spelling of the first participant's state: its calls and
    their share of the agent's calls, to spot drift in how states are entered."""
    calls = model.calls_with_state(layers.conversations_raw(spark, feeds_dir))
    m = calls.groupBy("User_Id", "state").agg(F.count(F.lit(1)).alias("calls"))
    m = m.withColumn("share", F.col("calls") / F.sum("calls").over(Window.partitionBy("User_Id")))
    state = F.col("state")
    group = F.when(state.isNull(), "missing").when(state.isin(*STATE_GROUPS), state).otherwise("other")
    m = measures.labelled(m.withColumn("state_group", group), _dim(spark, feeds_dir, "users"), "User_Id", "User_Name")
    return m.select("User_Id", "User_Name", "state", "state_group", "calls", "share")


def queue_daily_trend(spark, feeds_dir):
    """Per queue and day: volume, answer rate and mean duration, and their change
    against the same weekday a week earlier. A queue with calls only in the earlier
    week shows with none, up to the last day of any call."""
    calls = selection.with_calendar(_calls(spark, feeds_dir)).where(F.col("CalendarDate").isNotNull())
    values = ["total_calls", "answer_rate", "avg_duration_seconds"]
    daily = measures.by(calls, ["CalendarDate", "Queue_Id"]).select("CalendarDate", "Queue_Id", *values)
    now = daily.select("CalendarDate", "Queue_Id", *values, *[F.lit(None).alias(f"_{v}") for v in values])
    earlier = daily.select(F.date_add("CalendarDate", 7), "Queue_Id", *[F.lit(None) for _ in values], *values)
    days = now.union(earlier).groupBy("CalendarDate", "Queue_Id").agg(*[F.max(c).alias(c) for c in now.columns[2:]])
    first, last = (daily.agg(f("CalendarDate")).scalar() for f in (F.min, F.max))
    days = days.where(F.col("CalendarDate") <= last).withColumns({
        "total_calls": F.coalesce("total_calls", F.lit(0)),
        "_total_calls": F.coalesce("_total_calls", F.when(F.date_sub("CalendarDate", 7) >= first, 0)),
    })
    changes = dict(zip(values, ("calls_change", "answer_rate_change", "avg_duration_change")))
    days = days.withColumns({change: F.col(v) - F.col(f"_{v}") for v, change in changes.items()})
    days = measures.labelled(days, _dim(spark, feeds_dir, "queues"), "Queue_Id", "Queue_Name")
    return days.select("CalendarDate", "Queue_Id", "Queue_Name", *values, *changes.values())


def late_delivery_profile(spark, feeds_dir):
    """Per pull: deliveries of calls, how many of them revise an earlier delivery,
    and for calls whose last revision it brought, the delay since their first one."""
    rows = feed_source.loadable_records(feed_source.spread(feed_source.read_feed(spark, feeds_dir, "call_feed")), "conversationId")
    delivered = rows.select("page_id", "position", "pull_id", "raw_key").distinct()
    per_call = delivered.groupBy("raw_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("pull_id").alias("first"), F.max("pull_id").alias("last")
    )
    none = F.lit(None).cast("long")
    delay = (F.col("last") - F.col("first")) * feed_source.PULL_SECONDS
    # A first delivery takes one from the revisions of its pull.
    events = (
        delivered.select("pull_id", F.lit(1).alias("deliveries"), F.lit(1).alias("revisions"), none.alias("delay"))
        .union(per_call.select("first", F.lit(0), F.lit(-1), none))
        .union(per_call.where("n > 1").select("last", F.lit(0), F.lit(0), delay))
    )
    return events.groupBy("pull_id").agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("revisions").alias("revisions"),
        F.count("delay").alias("settled_calls"),
        F.avg("delay").alias("avg_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )


def queue_peak_concurrency(spark, feeds_dir):
    """Per queue and UTC day: the most calls in progress at once, and the first
    instant with that many. A call past midnight counts on every day it touches;
    one that starts as another ends does not overlap it."""
    lasting = _calls(spark, feeds_dir).where("End_Time > Start_Time")
    dates = F.sequence(F.to_date("Start_Time"), F.to_date(F.col("End_Time") - F.expr("INTERVAL 1 MICROSECOND")))
    daily = lasting.select("Queue_Id", "Start_Time", "End_Time", F.explode(dates).alias("CalendarDate"))
    midnight = F.col("CalendarDate").cast("timestamp")
    change = F.explode(F.array(
        F.struct(F.greatest("Start_Time", midnight).alias("at"), F.lit(1).alias("calls")),
        F.struct(F.col("End_Time").alias("at"), F.lit(-1).alias("calls")),
    )).alias("change")
    # One row per instant before any ordering; a window holds one queue's day.
    changes = daily.select("CalendarDate", "Queue_Id", change).select("CalendarDate", "Queue_Id", "change.*")
    changes = changes.groupBy("CalendarDate", "Queue_Id", "at").agg(F.sum("calls").alias("calls"))
    so_far = Window.partitionBy("CalendarDate", "Queue_Id").orderBy("at")
    running = changes.withColumn("calls", F.sum("calls").over(so_far))
    peak = running.groupBy("CalendarDate", "Queue_Id").agg(
        F.max(F.struct("calls", (-F.unix_micros("at")).alias("before"))).alias("peak")
    )
    peak = measures.labelled(peak, _dim(spark, feeds_dir, "queues"), "Queue_Id", "Queue_Name")
    return peak.select("CalendarDate", "Queue_Id", "Queue_Name", F.col("peak.calls").alias("peak_calls"),
                       F.timestamp_micros(-F.col("peak.before")).alias("peak_at"))
