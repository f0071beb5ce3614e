"""Runnable jobs: each takes a Spark session and a feed folder and returns a DataFrame.

A feed folder holds the landed ``team_feed``, ``game_feed`` and ``game_drops``
tables. Jobs over the stored ``teams`` and ``games`` tables read the store
that ``catalog.stored_tables`` loads from that folder; the others work on the
feeds directly. Report parameters have defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe import catalog
from matchframe.functions import casts
from matchframe.operators import constraints, records, relational
from matchframe.plans import audits, forecasts, histories, loads, reports, trends
from matchframe.session import fresh_dir
from matchframe.sources import feeds, store
from matchframe.specs import (
    DROP_POSITION,
    FEED_POSITION,
    GAME_COLUMNS,
    GAME_FEED_HEADERS,
    GAME_KEY,
    GAME_NATURAL_KEY,
    TEAM_COLUMNS,
    TEAM_FEED_HEADERS,
)

# Abbreviation used when a job needs one team and none is given: the
# exhibition team that hosts the most games in the feeds.
DEFAULT_ABBREVIATION = "XPO"

# Feed fields typed with the strict integer rule.
STRICT_INT_FIELDS = ["GAME_ID", "SEASON", "HOME_TEAM_ID", "VISITOR_TEAM_ID", "HOME_TEAM_WINS"]
SCORE_FIELDS = ["PTS_home", "PTS_away"]


def _distinct_text(df: DataFrame, fields: list[str], keep_null: bool = False) -> DataFrame:
    raw = df.select(F.explode(F.array(*[F.col(c) for c in fields])).alias("raw"))
    if not keep_null:
        raw = raw.filter(F.col("raw").isNotNull())
    return raw.distinct()


# Typing --------------------------------------------------------------------


def strict_integer_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct id, season and flag text of the games feed, typed strictly."""
    raw = _distinct_text(catalog.game_feed(spark, folder), STRICT_INT_FIELDS)
    value = casts.strict_int("raw")
    return raw.select("raw", value.alias("value"), value.isNull().alias("malformed"))


def optional_integer_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct arena capacity text of the teams feed (NULL included), typed."""
    raw = catalog.team_feed(spark, folder).select(F.col("ARENACAPACITY").alias("raw")).distinct()
    return raw.select(
        "raw",
        casts.optional_int("raw").alias("value"),
        casts.optional_int_malformed("raw").alias("malformed"),
    )


def truncated_integer_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct score text of the games feed, as a number truncated toward zero."""
    raw = _distinct_text(catalog.game_feed(spark, folder), SCORE_FIELDS)
    return raw.select(
        "raw",
        casts.truncated_int("raw").alias("value"),
        casts.truncated_int_malformed("raw").alias("malformed"),
    )


def date_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct game date text of the games feed and its date part."""
    raw = _distinct_text(catalog.game_feed(spark, folder), ["GAME_DATE_EST"])
    return raw.select("raw", casts.date_prefix("raw").alias("game_date"))


def project_teams(spark: SparkSession, folder: str) -> DataFrame:
    return records.project_teams(catalog.team_feed(spark, folder), FEED_POSITION)


def project_games(spark: SparkSession, folder: str) -> DataFrame:
    return records.project_games(catalog.game_feed(spark, folder), FEED_POSITION)


def required_fields_check(spark: SparkSession, folder: str) -> DataFrame:
    """Team records (one per position) whose abbreviation, nickname and city are present."""
    fields = ["ABBREVIATION", "NICKNAME", "CITY"]
    return (
        constraints.enforce_not_null(catalog.team_feed(spark, folder), fields)
        .select(*FEED_POSITION, *fields)
        .dropDuplicates(FEED_POSITION)
    )


def win_flag_check(spark: SparkSession, folder: str) -> DataFrame:
    """Game records whose win flag is an integer other than 0 or 1."""
    value = casts.strict_int("HOME_TEAM_WINS")
    return (
        catalog.game_feed(spark, folder)
        .select(*FEED_POSITION, "HOME_TEAM_WINS", value.alias("value"))
        .filter(F.col("value").isNotNull() & ~F.col("value").isin(0, 1))
        .dropDuplicates(FEED_POSITION)
    )


def team_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return records.team_rejects(catalog.team_feed(spark, folder), FEED_POSITION)


def game_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return records.game_rejects(catalog.game_feed(spark, folder), FEED_POSITION)


def game_drop_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Header-addressed text records of the later game files."""
    return catalog.drop_records(spark, folder).select(*DROP_POSITION, *feeds.DROP_HEADERS)


# Keys and references ---------------------------------------------------------


def first_by_game_id(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest typed record per game id (position copies collapse in the ``min``)."""
    typed = loads.typed_games(catalog.game_feed(spark, folder), FEED_POSITION)
    return constraints.first_by_key(typed, GAME_KEY, FEED_POSITION)


def first_by_natural_key(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest typed record per (date, home team, visitor)."""
    typed = loads.typed_games(catalog.game_feed(spark, folder), FEED_POSITION)
    return constraints.first_by_key(typed, GAME_NATURAL_KEY, FEED_POSITION)


def first_on_both_keys(spark: SparkSession, folder: str) -> DataFrame:
    typed = loads.typed_games(catalog.game_feed(spark, folder), FEED_POSITION)
    return constraints.first_on_all_keys(typed, [GAME_KEY, GAME_NATURAL_KEY], FEED_POSITION)


def new_games_only(spark: SparkSession, folder: str) -> DataFrame:
    games = catalog.stored_games(spark, folder)
    return audits.new_games_only(catalog.typed_drop_records(spark, folder), games, DROP_POSITION)


def unknown_team_references(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records and roles naming a team not stored; position copies removed after the filter."""
    teams = catalog.stored_teams(spark, folder)
    typed = loads.typed_games(catalog.game_feed(spark, folder), FEED_POSITION)
    refs = constraints.unknown_team_references(typed, teams, [*FEED_POSITION, "game_id"])
    return refs.dropDuplicates([*FEED_POSITION, "role"])


def discarded_corrections(spark: SparkSession, folder: str) -> DataFrame:
    games = catalog.stored_games(spark, folder)
    typed = loads.typed_games(catalog.game_feed(spark, folder), FEED_POSITION)
    return audits.discarded_corrections(typed, games)


def natural_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    games = catalog.stored_games(spark, folder)
    typed = loads.typed_games(catalog.game_feed(spark, folder), FEED_POSITION)
    return audits.natural_key_conflicts(typed, games)


# Loads and the store -----------------------------------------------------------


def load_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Load the teams feed into a new, empty store and read the teams table back."""
    location = fresh_dir(spark, "teams-load")
    store.table_create(spark, location)
    loads.load_teams(spark, catalog.team_feed(spark, folder), location)
    return store.table_scan(spark, location, "teams")


def load_games(spark: SparkSession, folder: str) -> DataFrame:
    """Load teams, then games, into a new store and read the games table back."""
    location = catalog.load_store(spark, folder, fresh_dir(spark, "games-load"))
    return store.table_scan(spark, location, "games")


def full_refresh_run(spark: SparkSession, folder: str, reset: bool = False) -> DataFrame:
    """Run the whole pipeline into a new store and report each table's row count."""
    location = fresh_dir(spark, "run")
    loads.run_pipeline(
        spark,
        catalog.team_feed(spark, folder),
        catalog.game_feed(spark, folder),
        location,
        reset=reset,
        unknown_teams=loads.QUARANTINE,
    )
    return store.row_counts(spark, location)


def store_reset(spark: SparkSession, folder: str, mode: str = "reset") -> DataFrame:
    """Fill a store from the feeds, then ``create`` or ``reset`` it; row counts after."""
    location = catalog.load_store(spark, folder, fresh_dir(spark, "reset"))
    if mode == "create":
        store.table_create(spark, location)
    elif mode == "reset":
        store.table_reset(spark, location)
    else:
        raise ValueError(f"mode must be 'create' or 'reset', not {mode!r}")
    return store.row_counts(spark, location)


def clustered_game_write(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the stored games laid out by season, date and home team; read back."""
    path = fresh_dir(spark, "clustered") + "/games"
    store.clustered_write(catalog.stored_games(spark, folder), path)
    return store.read_games(spark, path)


def load_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Records read, parsed and inserted per file, as counted by the games load and the load of the later files.

    The later files are loaded together on top of the stored games;
    that gives what file-by-file batches give, since first
    wins in (feed_file, line_no) order either way. Inserted counts only
    games that were stored, not those set aside for naming an unknown team.
    """
    return store.read_file_counts(spark, catalog.load_updated_store(spark, folder))


def missing_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The needed header fields that later team and game files lack."""
    teams = feeds.missing_headers(catalog.team_drops(spark, folder), TEAM_FEED_HEADERS)
    games = feeds.missing_headers(catalog.game_drops(spark, folder), GAME_FEED_HEADERS)
    return teams.select(F.lit("team_drops").alias("source"), "*").union(games.select(F.lit("game_drops"), "*"))


def load_team_files(spark: SparkSession, folder: str) -> DataFrame:
    """The teams table after the later team files are loaded on top of the teams feed."""
    location = fresh_dir(spark, "store")
    store.table_create(spark, location)
    loads.load_teams(spark, catalog.team_feed(spark, folder), location)
    loads.load_team_files(spark, catalog.team_drops(spark, folder), location)
    return store.table_scan(spark, location, "teams")


def release_quarantined_games(spark: SparkSession, folder: str) -> DataFrame:
    """The games that can be stored once the later team files have brought their teams."""
    location = catalog.load_updated_store(spark, folder)
    loads.load_team_files(spark, catalog.team_drops(spark, folder), location)
    early = loads.release_games(spark, catalog.game_feed(spark, folder), location)
    late = loads.release_games(spark, catalog.drop_records(spark, folder), location, DROP_POSITION)
    return early.select(*GAME_COLUMNS).union(late.select(*GAME_COLUMNS))


ARRIVAL = ["turn", "feed_file", "line"]


def _all_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The typed game records of the feed (turn 0) and of the later files (turn 1)."""
    first = loads.typed_games(catalog.game_feed(spark, folder))
    later = catalog.typed_drop_records(spark, folder)
    first, later = (
        typed.select(F.lit(turn).alias("turn"), "feed_file", F.col(line).alias("line"), *GAME_COLUMNS)
        for turn, (typed, line) in enumerate([(first, "feed_line"), (later, "line_no")])
    )
    return first.union(later)


def apply_game_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """The stored games, later files included, with the values that were delivered last."""
    games = store.table_scan(spark, catalog.load_updated_store(spark, folder), "games")
    deliveries = _all_deliveries(spark, folder).select(*GAME_COLUMNS, F.struct(*ARRIVAL).alias("arrival"))
    path = fresh_dir(spark, "corrected-games")
    # A correction adds and removes no game, so the deliveries needn't be gone through to count them.
    store.clustered_write(loads.corrected_games(games, deliveries), path, rows=games.count())
    return store.read_games(spark, path)


def retract_game_file(spark: SparkSession, folder: str, feed_file: str | None = None) -> DataFrame:
    """The stored games, later files included, as if ``feed_file`` (by default the first) had never arrived."""
    if feed_file is None:
        feed_file = catalog.game_feed(spark, folder).agg(F.min("feed_file")).first()[0]
    teams = catalog.stored_teams(spark, folder)
    path = fresh_dir(spark, "retracted-games")
    store.clustered_write(loads.games_without_file(_all_deliveries(spark, folder), teams, ARRIVAL, feed_file or ""), path)
    return store.read_games(spark, path)


# Histories -----------------------------------------------------------------------


def team_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each team's details, from the teams feed and the later team files."""
    lines = catalog.team_drops(spark, folder)
    refused = feeds.missing_headers(lines, TEAM_FEED_HEADERS).select("feed_file")
    later = feeds.parse_lines(lines.join(refused, "feed_file", "left_anti"), TEAM_FEED_HEADERS, DROP_POSITION)
    sources = [(catalog.team_feed(spark, folder), FEED_POSITION), (later, DROP_POSITION)]
    first, later = (
        records.well_formed(records.type_teams(source, [*position, "received_at"]), [*position, "received_at"], TEAM_COLUMNS)
        .withColumnRenamed(position[1], "line")
        .select(F.lit(turn).alias("turn"), "feed_file", "line", "received_at", *TEAM_COLUMNS)
        for turn, (source, position) in enumerate(sources)
    )
    path = fresh_dir(spark, "team-history")
    histories.write_by_team(histories.team_versions(first.union(later), ARRIVAL), path)
    return spark.read.parquet(path)


def team_game_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's game log, written so that one team's games lie together."""
    path = fresh_dir(spark, "team-game-logs")
    histories.write_by_team(histories.team_game_logs(catalog.stored_games(spark, folder)), path)
    return spark.read.parquet(path)


def redated_games(spark: SparkSession, folder: str) -> DataFrame:
    return histories.redated_games(catalog.stored_games(spark, folder))


# Reports over the stored tables ------------------------------------------------


def _default_team_id(teams: DataFrame) -> int:
    row = teams.filter(F.col("abbreviation") == DEFAULT_ABBREVIATION).agg(F.min("team_id")).first()
    if row[0] is None:
        row = teams.agg(F.min("team_id")).first()
    return row[0]


def games_won_by_team(spark: SparkSession, folder: str, team_id: int | None = None) -> DataFrame:
    teams, games = catalog.stored_tables(spark, folder)
    if team_id is None:
        team_id = _default_team_id(teams)
    return relational.games_won_by_team(games, team_id)


def game_count(spark: SparkSession, folder: str) -> DataFrame:
    return relational.count_rows(catalog.stored_games(spark, folder))


def win_tallies(spark: SparkSession, folder: str) -> DataFrame:
    return relational.win_tallies(catalog.stored_games(spark, folder))


def home_game_counts(spark: SparkSession, folder: str) -> DataFrame:
    return relational.home_game_counts(catalog.stored_games(spark, folder))


def home_score_means(spark: SparkSession, folder: str) -> DataFrame:
    return relational.home_score_means(catalog.stored_games(spark, folder))


def home_margin_means(spark: SparkSession, folder: str) -> DataFrame:
    return relational.home_margin_means(catalog.stored_games(spark, folder))


def home_stats_by_team_label(spark: SparkSession, folder: str) -> DataFrame:
    teams, games = catalog.stored_tables(spark, folder)
    return relational.home_stats_by_team_label(games, teams)


def busy_home_teams(spark: SparkSession, folder: str, more_than: int = 50) -> DataFrame:
    return relational.busy_home_teams(catalog.stored_games(spark, folder), more_than)


def top_home_margins(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return relational.top_home_margins(catalog.stored_games(spark, folder), k)


def team_preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    return relational.team_preview(catalog.stored_teams(spark, folder), n)


def team_lookup(spark: SparkSession, folder: str, abbreviation: str = DEFAULT_ABBREVIATION) -> DataFrame:
    return relational.team_lookup(catalog.stored_teams(spark, folder), abbreviation)


def games_with_home_team(spark: SparkSession, folder: str) -> DataFrame:
    teams, games = catalog.stored_tables(spark, folder)
    return relational.games_with_home_team(games, teams)


def team_game_appearances(spark: SparkSession, folder: str) -> DataFrame:
    teams, games = catalog.stored_tables(spark, folder)
    return relational.team_game_appearances(games, teams)


def matchup_games(spark: SparkSession, folder: str, a: str = "BOS", b: str = "LAL") -> DataFrame:
    teams, games = catalog.stored_tables(spark, folder)
    return relational.matchup_games(games, teams, a, b)


def exclude_self_games(spark: SparkSession, folder: str) -> DataFrame:
    return relational.exclude_self_games(catalog.stored_games(spark, folder))


def games_from_season(spark: SparkSession, folder: str, min_season: int = 2004) -> DataFrame:
    return relational.games_from_season(catalog.stored_games(spark, folder), min_season)


def scored_games(spark: SparkSession, folder: str) -> DataFrame:
    return relational.scored_games(catalog.stored_games(spark, folder))


def game_margins_totals(spark: SparkSession, folder: str) -> DataFrame:
    return relational.game_margins_totals(catalog.stored_games(spark, folder))


def flag_score_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    return relational.flag_score_disagreements(catalog.stored_games(spark, folder))


def game_count_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return reports.game_count_by_season(catalog.stored_games(spark, folder))


def home_win_share_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return reports.home_win_share_by_season(catalog.stored_games(spark, folder))


def head_to_head(spark: SparkSession, folder: str, a: str = "MAR", b: str = "OST") -> DataFrame:
    """The record between two abbreviations, by default two that the feeds have."""
    teams, games = catalog.stored_tables(spark, folder)
    return reports.head_to_head(games, teams, a, b)


def head_to_head_ratio(spark: SparkSession, folder: str, a: str = "BOS", b: str = "LAL") -> DataFrame:
    teams, games = catalog.stored_tables(spark, folder)
    return reports.head_to_head_ratio(games, teams, a, b)


def home_advantage(spark: SparkSession, folder: str, more_than: int = 50, k: int = 5) -> DataFrame:
    teams, games = catalog.stored_tables(spark, folder)
    return reports.home_advantage(games, teams, more_than, k)


def home_advantage_by_season(spark: SparkSession, folder: str) -> DataFrame:
    teams, games = catalog.stored_tables(spark, folder)
    return reports.home_advantage_by_season(games, teams)


def season_scoring(spark: SparkSession, folder: str, min_season: int = 2004) -> DataFrame:
    return reports.season_scoring(catalog.stored_games(spark, folder), min_season)


def scoring_trend_series(spark: SparkSession, folder: str, min_season: int = 2004) -> DataFrame:
    return reports.scoring_trend_series(season_scoring(spark, folder, min_season))


def season_scoring_volatility(spark: SparkSession, folder: str, min_season: int = 2004) -> DataFrame:
    return reports.season_scoring_volatility(catalog.stored_games(spark, folder), min_season)


def scoring_level_shifts(spark: SparkSession, folder: str, min_season: int = 2004, price: float = 25) -> DataFrame:
    return trends.scoring_level_shifts(catalog.stored_games(spark, folder), min_season, price)


def home_advantage_certainty(spark: SparkSession, folder: str) -> DataFrame:
    teams, games = catalog.stored_tables(spark, folder)
    return trends.home_advantage_certainty(games, teams)


def all_pairs_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    teams, games = catalog.stored_tables(spark, folder)
    return reports.all_pairs_head_to_head(games, teams)


def season_standings(spark: SparkSession, folder: str) -> DataFrame:
    teams, games = catalog.stored_tables(spark, folder)
    return reports.season_standings(games, teams)


def longest_win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.longest_win_streaks(catalog.stored_games(spark, folder))


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return reports.team_ratings(catalog.stored_games(spark, folder))


def home_win_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.home_win_forecast(catalog.stored_games(spark, folder))


def approx_home_margin_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_home_margin_quantiles(catalog.stored_games(spark, folder))


def approx_distinct_opponents(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_opponents(catalog.stored_games(spark, folder))
