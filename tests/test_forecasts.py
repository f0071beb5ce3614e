"""Home win forecasts on made-up games."""

import random

from matchframe.plans import forecasts

from .test_reports import GAMES


def season_of(season, first_id, games, rng):
    """Made-up games of ten teams; the higher a team's id, the likelier it wins."""
    rows = []
    for i in range(games):
        home, visitor = rng.sample(range(10), 2)
        won = rng.random() < 0.55 + 0.04 * (home - visitor)
        rows.append((first_id + i, "2020-01-01", season, home, visitor, None, None, int(won)))
    return rows


def forecast(spark, rows):
    found = forecasts.home_win_forecast(spark.createDataFrame(rows, GAMES)).collect()
    return {r["game_id"]: r["home_win_probability"] for r in found}


def test_forecast_beats_the_earlier_share_and_ignores_the_latest_results(spark):
    rng = random.Random(5)
    earlier, latest = season_of(2019, 0, 2000, rng), season_of(2020, 5000, 600, rng)
    latest.append((9000, "2020-01-01", 2020, 77, 78, 1, 2, 0))  # teams never seen before
    latest.append((9001, "2020-01-01", 2020, 3, 3, 1, 2, 0))  # a self-game
    chances = forecast(spark, earlier + latest)
    share = sum(r[7] for r in earlier) / len(earlier)
    assert chances.keys() == {r[0] for r in latest} - {9001}
    assert abs(chances[9000] - share) < 1e-9
    wins = {r[0]: r[7] for r in latest}
    error = lambda guess: sum((wins[i] - guess(i)) ** 2 for i in chances)
    assert error(chances.get) < 0.95 * error(lambda i: share)
    turned = [(*r[:5], 9, 9, 1 - r[7]) for r in latest]
    assert forecast(spark, earlier + turned) == chances


def test_forecast_without_earlier_or_mixed_results(spark):
    game = (1, "2020-01-01", 2020, 1, 2, None, None, 1)
    assert forecast(spark, []) == {} == forecast(spark, [game])
    # Only home wins so far: near certain, but never quite.
    assert forecast(spark, [game, (2, "2021-01-01", 2021, 1, 2, None, None, 0)]) == {2: 0.99}
