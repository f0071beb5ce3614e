"""The approximate reports against brute-force exact answers on stored games."""

import math

from pyspark.sql import functions as F

from matchframe import catalog, jobs


def test_distinct_opponents_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    games = catalog.stored_games(spark, folder)
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in games.groupBy("season", "home_team_id")
        .agg(F.count(F.lit(1)), F.countDistinct("visitor_team_id"))
        .collect()
    }
    est = jobs.approx_distinct_opponents(spark, folder).collect()
    assert len(est) == len(exact)
    close = 0
    for r in est:
        games_n, distinct = exact[(r["season"], r["home_team_id"])]
        assert r["home_games"] == games_n
        close += abs(r["distinct_visitors"] - distinct) <= 0.05 * distinct
    assert close >= 0.95 * len(est)


def test_margin_quartiles_within_one_percent_of_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    games = catalog.stored_games(spark, folder)
    margins = {}
    scored = games.filter(F.col("pts_home").isNotNull() & F.col("pts_away").isNotNull())
    for r in scored.select("home_team_id", (F.col("pts_home") - F.col("pts_away")).alias("m")).collect():
        margins.setdefault(r[0], []).append(r[1])
    rows = jobs.approx_home_margin_quantiles(spark, folder).collect()
    assert {r["home_team_id"] for r in rows} == set(margins)
    for r in rows:
        ms = sorted(margins[r["home_team_id"]])
        n = len(ms)
        assert r["n"] == n
        for p, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(ms) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
