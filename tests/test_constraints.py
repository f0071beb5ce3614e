"""First-wins deduplication, stored-row precedence and team references."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchframe.operators import constraints
from matchframe.session import written

SCHEMA = "feed_file string, feed_line bigint, game_id bigint, nk string"
POS = ["feed_file", "feed_line"]


def _rows(spark, arrivals):
    return spark.createDataFrame(
        [("f1.csv", i + 1, gid, nk) for i, (gid, nk) in enumerate(arrivals)], SCHEMA
    )


def sequential(arrivals):
    """Accept in order unless an accepted record already holds either key."""
    ids, nks, lines = set(), set(), []
    for i, (gid, nk) in enumerate(arrivals):
        if gid not in ids and nk not in nks:
            ids.add(gid)
            nks.add(nk)
            lines.append(i + 1)
    return lines


def _accept(spark, arrivals):
    out = constraints.first_on_all_keys(_rows(spark, arrivals), [["game_id"], ["nk"]], POS)
    return sorted(r["feed_line"] for r in out.collect())


def test_rejected_record_reserves_nothing(spark):
    assert _accept(spark, [(1, "A"), (2, "A"), (2, "B"), (1, "C"), (3, "C")]) == [1, 3, 5]


def test_long_conflict_chain(spark):
    chain = [(i // 2, f"k{(i + 1) // 2}") for i in range(14)]
    assert _accept(spark, chain) == sequential(chain)


def test_position_copies_count_once(spark):
    rows = [("f1.csv", 1, 1, "A"), ("f1.csv", 1, 1, "A"), ("f1.csv", 2, 1, "B"), ("f2.csv", 1, 2, "B")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = constraints.first_on_all_keys(df, [["game_id"], ["nk"]], POS).collect()
    assert sorted((r["feed_file"], r["feed_line"]) for r in out) == [("f1.csv", 1), ("f2.csv", 1)]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 6), st.sampled_from("ABCDEFG")), min_size=1, max_size=30))
def test_matches_sequential_model(spark, arrivals):
    assert _accept(spark, arrivals) == sequential(arrivals)


def test_first_by_key_keeps_earliest(spark):
    rows = [("f2.csv", 1, 1, "late"), ("f1.csv", 9, 1, "early"), ("f1.csv", 3, 2, "x")]
    out = constraints.first_by_key(spark.createDataFrame(rows, SCHEMA), ["game_id"], POS).collect()
    assert sorted((r["game_id"], r["nk"]) for r in out) == [(1, "early"), (2, "x")]


def test_insert_if_absent_stored_rows_win(spark):
    stored = spark.createDataFrame([("s", 0, 1, "A")], SCHEMA)
    batch = _rows(spark, [(1, "Z"), (2, "A"), (3, "B")])
    out = constraints.insert_if_absent(batch, stored, [["game_id"], ["nk"]]).collect()
    assert [r["game_id"] for r in out] == [3]


def test_unknown_team_raises(spark):
    games = spark.createDataFrame(
        [(1, 10, 20), (2, 10, 99)], "game_id bigint, home_team_id bigint, visitor_team_id bigint"
    )
    teams = spark.createDataFrame([(10,), (20,)], "team_id bigint")
    refs = constraints.unknown_team_references(games, teams, ["game_id"]).collect()
    assert [(r["game_id"], r["role"], r["team_id"]) for r in refs] == [(2, "visitor", 99)]
    with pytest.raises(constraints.UnknownTeamError):
        constraints.raise_on_unknown_teams(games, teams)


def test_hot_keys_hold_a_third_of_rows(spark):
    # Made-up arrivals: one game id and one natural key each carry a third of all rows.
    n = 3000
    arrivals = []
    for i in range(n):
        if i % 3 == 0:
            arrivals.append((7, f"nk{i}"))
        elif i % 3 == 1:
            arrivals.append((100_000 + i, "HOT"))
        else:
            arrivals.append((200_000 + i, f"nk{i}"))
    assert _accept(spark, arrivals) == sequential(arrivals)
    firsts = constraints.first_by_key(_rows(spark, arrivals), ["game_id"], POS)
    hot = firsts.filter("game_id = 7").collect()
    assert [(r["feed_line"], r["nk"]) for r in hot] == [(1, "nk0")]


@pytest.mark.parametrize("in_order, length", [(500_000, 1000), (5, 24)])
def test_long_chain_of_conflicts(spark, monkeypatch, in_order, length):
    monkeypatch.setattr(constraints, "IN_ORDER", in_order)
    # Each row shares its id with one neighbour and its other key with the other one.
    rows = [(i, i // 2, (i + 1) // 2 if i % 7 else None) for i in range(length)]
    ids, others, expected = set(), set(), []
    for place, one, other in rows:
        if one not in ids and other not in others:
            expected.append(place)
            ids.add(one)
            others |= {other} - {None}
    df = spark.createDataFrame(random.Random(1).sample(rows, length) + rows[:3], "place long, one long, other long")
    found = constraints.first_on_all_keys(df, [["one"], ["other"]], ["place"])
    assert sorted(row["place"] for row in found.collect()) == expected


def test_many_repeated_keys_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(constraints, "MOST_BROADCAST", 2)
    plans = {}

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return written(df, label)

    monkeypatch.setattr(constraints, "written", noted)
    arrivals = [(i // 2, f"nk{i // 3}") for i in range(60)]
    assert _accept(spark, arrivals) == sequential(arrivals)
    assert plans["marked"].count("ShuffledHashJoin") == 2 and "Broadcast" not in plans["marked"]


def test_rows_without_a_repeated_key_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(constraints, "MOST_BROADCAST", 2)
    looked_at = []

    def noted(df, label):
        out = written(df, label)
        if label == "marked":
            looked_at.append(out.count())
        return out

    monkeypatch.setattr(constraints, "written", noted)
    arrivals = [(i // 2 if i < 40 else i, f"nk{i // 3 if i < 60 else i}") for i in range(2000)]
    assert _accept(spark, arrivals) == sequential(arrivals)
    assert 60 <= looked_at[0] < 600


def test_many_contested_rows_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(constraints, "IN_ORDER", 5)
    plans = []

    def noted(df, label):
        if label in ("settled", "contested"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, label)

    monkeypatch.setattr(constraints, "written", noted)
    arrivals = [(i // 2, f"nk{i // 3}") for i in range(60)]
    assert _accept(spark, arrivals) == sequential(arrivals)
    assert any("ShuffledHashJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
