"""The extract to share: same figures, no personal data. The secrets are made up for the tests."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from callmart.plans import layers, reports, sharing


def test_extract_keeps_figures_and_hides_agents(spark, odd, tmp_path):
    got = sharing.shareable_call_extract(spark, odd, "made-up secret", str(tmp_path / "a")).collect()
    calls = {r.Interaction_Id: r for r in layers.call_fact(spark, odd).collect()}
    labels = {r.Interaction_Id: r for r in reports.calls_labeled(spark, odd).collect()}
    skill_names = {r.Skill_Id: r.Skill_Name for r in layers.dimension(spark, odd, "skills").collect()}
    skills = defaultdict(list)
    for r in layers.call_skill_bridge(spark, odd).collect():
        skills[r.Interaction_Id].append(skill_names.get(r.Skill_Id, "UNKNOWN"))

    def row(call, agent):
        label, start = labels[call.Interaction_Id], call.Start_Time
        return (
            agent, label.Queue_Name, label.Division_Name, label.WrapUp_Label, tuple(sorted(skills[call.Interaction_Id])),
            start and start.replace(minute=0, second=0, microsecond=0), call.Call_Duration_Ms, call.Is_Answered,
        )

    by_agent = lambda rows: Counter(frozenset(Counter(r[1:] for r in own).items()) for own in rows.values())
    want, found = defaultdict(list), defaultdict(list)
    for call in calls.values():
        want[call.User_Id].append(row(call, None))
    for r in got:
        found[r.Agent_Ref].append((None, *tuple(r)[1:4], tuple(r.Skill_Names), *tuple(r)[5:]))
    assert by_agent(found) == by_agent(want)  # each agent's calls stay together, under another name
    assert Counter(found[None]) == Counter(want[None])

    personal = {i for c in calls.values() for i in (c.Interaction_Id, c.User_Id, c.Queue_Id) if i}
    for user in layers.dimension(spark, odd, "users").collect():
        personal |= {user.User_Name, user.User_Email}
    personal -= {"UNKNOWN", "unknown", ""}
    values = {str(v) for r in got for v in (*r, *r.Skill_Names)}
    assert not personal & values


def test_stand_ins_depend_on_the_secret_alone(spark):
    users = spark.createDataFrame([("u1",), ("u2",), ("u1",), (None,), ("",)], "User_Id string").coalesce(1)
    refs = lambda secret: [r[0] for r in users.select(sharing.stand_in("User_Id", secret)).collect()]
    first = refs(b"made-up one")
    assert first == refs(b"made-up one") and first[0] == first[2] and first[3] is None and len(set(first)) == 4
    assert not (set(first) - {None}) & set(refs(b"made-up two"))
    plan = users.select(sharing.stand_in("User_Id", b"made-up one"))._jdf.queryExecution().toString()
    assert "made-up one" not in plan


def test_without_a_secret_no_two_extracts_match(spark, sf001):
    refs = [{r.Agent_Ref for r in sharing.shareable_call_extract(spark, sf001).collect()} - {None} for _ in range(2)]
    assert refs[0] and len(refs[0]) == len(refs[1]) and not refs[0] & refs[1]
    with pytest.raises(ValueError):
        sharing.shareable_call_extract(spark, sf001, "")
