"""Level stretches against all cuts, and redrawn margins against their known spread."""

import itertools
import random
from fractions import Fraction

import pytest

from matchframe.plans import trends
from matchframe.specs import GAMES_SCHEMA


def cheapest_cut(means, price):
    """Every cut tried."""
    places = range(1, len(means))
    cuts = itertools.chain.from_iterable(itertools.combinations(places, n) for n in range(len(means)))

    def cost(cut):
        edges = [0, *cut, len(means)]
        stretches = [means[a:b] for a, b in itertools.pairwise(edges)]
        spread = sum(sum((m - sum(s) / len(s)) ** 2 for m in s) for s in stretches)
        return spread + price * len(stretches), len(stretches), cut

    return [0, *min(cuts, key=cost)]


def test_levels_equal_those_of_the_cheapest_cut():
    rng = random.Random(1)
    for _ in range(150):
        n = rng.randint(1, 8)
        counts = [rng.randint(1, 4) for _ in range(n)]
        sums = [rng.choice([190, 200, 210, 215]) * c + rng.choice([0, 0, 1]) for c in counts]
        price = rng.choice([0, 5, 25, 100])
        found = trends.level_stretches(sums, counts, price)
        assert [first for first, _, _ in found] == cheapest_cut([Fraction(s, c) for s, c in zip(sums, counts, strict=True)], price)
        assert sum(length for _, length, _ in found) == n
    assert trends.level_stretches([], [], 25) == []
    assert trends.level_stretches([200] * 30, [1] * 30, 25) == [(0, 30, 200.0)]


def games(spark, margins):
    """Made-up games of several home teams against team 99; None is a game without a score."""
    rows = [(team, m) for team, values in margins.items() for m in values]
    rows = [(i, "2020-01-01", 2020, team, 99, None if m is None else 100 + m, 100, 1) for i, (team, m) in enumerate(rows)]
    return spark.createDataFrame(rows, GAMES_SCHEMA)


def test_scoring_levels_of_seasons(spark):
    assert trends.scoring_level_shifts(games(spark, {})).isEmpty()
    found = trends.scoring_level_shifts(games(spark, {1: [0, 10, None]})).collect()
    assert [tuple(row) for row in found] == [(2020, 2020, 1, 205.0)]


def test_certainty_of_home_margins(spark):
    rng = random.Random(3)
    margins = {team: [round(rng.gauss(team, 12)) for _ in range(400)] for team in range(1, 8)}
    margins |= {8: [5] * 50, 9: [None] * 60, 10: [40] * 51, 11: [50] * 60}  # too few games; no scores; a team not known
    teams = spark.createDataFrame([(team,) for team in range(1, 11)], "team_id long")
    result = trends.home_advantage_certainty(games(spark, margins), teams)
    found = {row["home_team_id"]: row for row in result.collect()}
    assert set(found) == {*range(1, 8), 9, 10}
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, found.values()))
    assert sum(row["top_share"] for row in found.values()) == pytest.approx(5)
    assert found[10][1:] == (40, 40, 40, 1) and found[9][1:] == (None, None, None, 0)
    for team in range(1, 8):
        mean = sum(margins[team]) / 400
        error = (sum((m - mean) ** 2 for m in margins[team]) / 400 / 400) ** 0.5
        assert found[team]["avg_home_margin"] == pytest.approx(mean, abs=0.0051)
        assert found[team]["margin_low"] == pytest.approx(mean - 1.96 * error, abs=0.3 * error)
        assert found[team]["margin_high"] == pytest.approx(mean + 1.96 * error, abs=0.3 * error)
