"""The queries stated in plain SQL (DuckDB dialect) over the landed feed tables.

These statements say what each job returns without Spark: the tests run
them in DuckDB over the same Parquet tables (registered as views named
``team_feed``, ``game_feed`` and ``game_drops``) and compare. They are a
specification, not an execution path; the jobs never run them.

The stored tables are stated once, in ``STORED_TABLES``: typed records,
first team per id, and the two-key first-wins acceptance as a recursive
query that, round by round, accepts each pending record that is earliest on
both keys and rejects the pending records sharing a key with it. Games
naming a team that the teams load skipped are set aside, as the jobs do.
Means are rounded with exact integer arithmetic (``ROUND2``) because DuckDB
rounds some binary halves the other way.
"""

from __future__ import annotations

from matchframe.specs import GAME_FEED_HEADERS, TEAM_FEED_HEADERS

STRICT_INT_RE = " *[+-]?[0-9]+ *"
DECIMAL_RE = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
CSV_FIELD_RE = ',("(?:[^"]|"")*"|[^,]*)'


def strict_int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{STRICT_INT_RE}') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def truncated_int(x: str) -> str:
    d = f"TRY_CAST(trim({x}) AS DOUBLE)"
    return (
        f"(CASE WHEN regexp_full_match({x}, '{DECIMAL_RE}') AND {d} >= -9.223372036854775808e18 "
        f"AND {d} < 9.223372036854775808e18 THEN CAST(trunc({d}) AS BIGINT) END)"
    )


def round2_mean(total: str, n: str) -> str:
    """Mean total/n rounded to 2 decimals, halves away from zero, from exact integers."""
    s = f"CAST({total} AS HUGEINT)"
    return (
        f"(CASE WHEN {n} > 0 THEN sign({s}) * ((200 * abs({s}) + {n}) // (2 * {n})) / 100.0 END)::DOUBLE"
    )


def _typed_games(source: str, position: str) -> str:
    """Typed game records with ``reason`` (NULL when well-formed) from raw records."""
    return f"""SELECT feed_file, {position} AS line, GAME_ID AS raw_id,
    {strict_int('GAME_ID')} AS t_game_id,
    split_part(GAME_DATE_EST, ' ', 1) AS t_game_date,
    {strict_int('SEASON')} AS t_season,
    {strict_int('HOME_TEAM_ID')} AS t_home,
    {strict_int('VISITOR_TEAM_ID')} AS t_visitor,
    {truncated_int('PTS_home')} AS t_pts_home,
    {truncated_int('PTS_away')} AS t_pts_away,
    {strict_int('HOME_TEAM_WINS')} AS t_flag,
    GAME_ID IS NULL OR GAME_DATE_EST IS NULL OR SEASON IS NULL OR HOME_TEAM_ID IS NULL
      OR VISITOR_TEAM_ID IS NULL OR PTS_home IS NULL OR PTS_away IS NULL
      OR HOME_TEAM_WINS IS NULL AS t_missing,
    PTS_home <> '' AS t_has_home, PTS_away <> '' AS t_has_away
  FROM {source}"""


def _reasoned(typed: str) -> str:
    return f"""SELECT feed_file, line, raw_id,
    t_game_id AS game_id, t_game_date AS game_date, t_season AS season,
    t_home AS home_team_id, t_visitor AS visitor_team_id,
    t_pts_home AS pts_home, t_pts_away AS pts_away, t_flag AS home_team_wins,
    CASE WHEN t_missing THEN 'missing_field'
         WHEN t_game_id IS NULL OR t_season IS NULL OR t_home IS NULL OR t_visitor IS NULL
           OR t_flag IS NULL OR (t_has_home AND t_pts_home IS NULL)
           OR (t_has_away AND t_pts_away IS NULL) THEN 'malformed_number'
         WHEN t_flag NOT IN (0, 1) THEN 'bad_win_flag' END AS reason
  FROM ({typed})"""


GAME_COLS = (
    "game_id, game_date, season, home_team_id, visitor_team_id, pts_home, pts_away, home_team_wins"
)

# Drop lines parsed into header-addressed records (feed_file, line_no, fields).
DROP_RECORDS = f"""drop_text AS (
  SELECT feed_file, line_no, regexp_replace(line, '\\r$', '') AS text FROM game_drops
), drop_fields AS (
  SELECT feed_file, line_no,
    list_transform(regexp_extract_all(',' || text, '{CSV_FIELD_RE.replace("'", "''")}', 1),
      lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
           THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM drop_text WHERE line_no = 1 OR text <> ''
), drop_records AS (
  SELECT d.feed_file, d.line_no,
    d.fields[list_position(h.fields, 'GAME_ID')] AS GAME_ID,
    d.fields[list_position(h.fields, 'GAME_DATE_EST')] AS GAME_DATE_EST,
    d.fields[list_position(h.fields, 'HOME_TEAM_ID')] AS HOME_TEAM_ID,
    d.fields[list_position(h.fields, 'VISITOR_TEAM_ID')] AS VISITOR_TEAM_ID,
    d.fields[list_position(h.fields, 'SEASON')] AS SEASON,
    d.fields[list_position(h.fields, 'PTS_home')] AS PTS_home,
    d.fields[list_position(h.fields, 'PTS_away')] AS PTS_away,
    d.fields[list_position(h.fields, 'HOME_TEAM_WINS')] AS HOME_TEAM_WINS,
    d.fields[list_position(h.fields, 'GAME_STATUS_TEXT')] AS GAME_STATUS_TEXT
  FROM drop_fields d JOIN drop_fields h ON h.feed_file = d.feed_file AND h.line_no = 1
  WHERE d.line_no > 1
)"""


def _greedy(cand: str) -> str:
    """CTE text: rounds ``greedy_{cand}`` over ``{cand}`` (with ``pos``), ``accepted_{cand}``."""
    return f"""greedy_{cand}(rnd, pos, state) AS (
  SELECT 0, pos, 0 FROM {cand}
  UNION ALL
  SELECT rnd + 1, pos, CASE WHEN state <> 0 THEN state WHEN acc THEN 1 WHEN blocked THEN 2 ELSE 0 END
  FROM (
    SELECT *, state = 0 AND NOT acc AND (
        bool_or(acc) OVER (PARTITION BY game_id)
        OR bool_or(acc) OVER (PARTITION BY game_date, home_team_id, visitor_team_id)) AS blocked
    FROM (
      SELECT g.rnd, g.pos, g.state, c.game_id, c.game_date, c.home_team_id, c.visitor_team_id,
        g.state = 0
          AND g.pos = min(CASE WHEN g.state = 0 THEN g.pos END) OVER (PARTITION BY c.game_id)
          AND g.pos = min(CASE WHEN g.state = 0 THEN g.pos END)
                OVER (PARTITION BY c.game_date, c.home_team_id, c.visitor_team_id) AS acc,
        count(*) FILTER (WHERE g.state = 0) OVER () AS pending
      FROM greedy_{cand} g JOIN {cand} c USING (pos)
    ) WHERE pending > 0
  )
), accepted_{cand} AS (
  SELECT c.* FROM greedy_{cand} g JOIN {cand} c USING (pos)
  WHERE g.rnd = (SELECT max(rnd) FROM greedy_{cand}) AND g.state = 1
)"""


# Typed feeds, the stored teams, accepted games and the stored games.
STORED_TABLES = f"""WITH RECURSIVE
team_typed AS (
  SELECT feed_file, feed_line, TEAM_ID AS raw_id,
    {strict_int('TEAM_ID')} AS t_team_id, ABBREVIATION AS t_abbreviation, NICKNAME AS t_nickname,
    CITY AS t_city, ARENA AS t_arena, {strict_int('ARENACAPACITY')} AS t_capacity,
    ARENACAPACITY AS raw_capacity
  FROM team_feed
), team_records AS (
  SELECT feed_file, feed_line, raw_id, t_team_id AS team_id, t_abbreviation AS abbreviation,
    t_nickname AS nickname, t_city AS city, t_arena AS arena, t_capacity AS arena_capacity,
    CASE WHEN raw_capacity <> '' AND t_capacity IS NULL THEN 'bad_capacity'
         WHEN t_team_id IS NULL THEN 'bad_team_id'
         WHEN t_abbreviation IS NULL OR t_nickname IS NULL OR t_city IS NULL THEN 'missing_field'
    END AS reason
  FROM team_typed
), teams AS (
  SELECT team_id, abbreviation, nickname, city, arena, arena_capacity FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY feed_file, feed_line) AS rn
    FROM team_records WHERE reason IS NULL) WHERE rn = 1
), game_records AS (
  {_reasoned(_typed_games('game_feed', 'feed_line'))}
), typed_games AS (
  SELECT DISTINCT feed_file, line AS feed_line, {GAME_COLS} FROM game_records WHERE reason IS NULL
), feed_cand AS (
  SELECT *, row_number() OVER (ORDER BY feed_file, feed_line) AS pos FROM typed_games
  WHERE home_team_id IN (SELECT team_id FROM teams) AND visitor_team_id IN (SELECT team_id FROM teams)
), {_greedy('feed_cand')}, games AS (
  SELECT {GAME_COLS} FROM accepted_feed_cand
)
"""


def over_stored(body: str) -> str:
    """A statement over the stored ``teams`` and ``games`` (and the typed records)."""
    return STORED_TABLES + body


GAMES_WON_BY_TEAM = over_stored(
    f"""SELECT {GAME_COLS} FROM games
WHERE (home_team_id = (SELECT min(team_id) FROM teams WHERE abbreviation = 'XPO') AND home_team_wins = 1)
   OR (visitor_team_id = (SELECT min(team_id) FROM teams WHERE abbreviation = 'XPO') AND home_team_wins = 0)"""
)
GAME_COUNT = over_stored("SELECT count(*)::BIGINT AS total_games FROM games")
WIN_TALLIES = over_stored(
    """SELECT sum(CASE WHEN home_team_wins = 1 THEN 1 ELSE 0 END)::BIGINT AS home_wins,
  sum(CASE WHEN home_team_wins = 0 THEN 1 ELSE 0 END)::BIGINT AS away_wins,
  count(*)::BIGINT AS total_games FROM games"""
)
HOME_GAME_COUNTS = over_stored(
    """SELECT home_team_id, count(*)::BIGINT AS home_games, count(pts_home)::BIGINT AS scored_home,
  count(pts_away)::BIGINT AS scored_away FROM games GROUP BY home_team_id"""
)
HOME_SCORE_MEANS = over_stored(
    f"""SELECT home_team_id, {round2_mean('sum(pts_home)', 'count(pts_home)')} AS avg_home_pts,
  {round2_mean('sum(pts_away)', 'count(pts_away)')} AS avg_opponent_pts
FROM games GROUP BY home_team_id"""
)
_MARGIN_N = "count(pts_home - pts_away)"
HOME_MARGIN_MEANS = over_stored(
    f"""SELECT home_team_id, {round2_mean('sum(pts_home - pts_away)', _MARGIN_N)} AS avg_home_margin,
  {round2_mean('sum(pts_home + pts_away)', _MARGIN_N)} AS avg_total
FROM games GROUP BY home_team_id"""
)
HOME_STATS_BY_TEAM_LABEL = over_stored(
    """SELECT g.home_team_id, t.nickname AS team, count(*)::BIGINT AS home_games
FROM games g JOIN teams t ON t.team_id = g.home_team_id GROUP BY g.home_team_id, t.nickname"""
)
BUSY_HOME_TEAMS = over_stored(
    """SELECT home_team_id, count(*)::BIGINT AS home_games FROM games GROUP BY home_team_id
HAVING count(*) > 50"""
)
TOP_HOME_MARGINS = over_stored(
    f"""SELECT home_team_id, {round2_mean('sum(pts_home - pts_away)', _MARGIN_N)} AS avg_home_margin
FROM games GROUP BY home_team_id ORDER BY avg_home_margin DESC NULLS LAST, home_team_id LIMIT 5"""
)
TEAM_PREVIEW = over_stored("SELECT * FROM teams ORDER BY team_id LIMIT 5")
PROJECT_TEAMS = over_stored(
    """SELECT DISTINCT feed_file, feed_line, team_id, abbreviation, nickname, city, arena, arena_capacity
FROM team_records WHERE reason IS NULL"""
)
PROJECT_GAMES = over_stored(f"SELECT feed_file, feed_line, {GAME_COLS} FROM typed_games")
STRICT_INTEGER_CAST = f"""SELECT raw, {strict_int('raw')} AS value, {strict_int('raw')} IS NULL AS malformed
FROM (SELECT DISTINCT unnest([GAME_ID, SEASON, HOME_TEAM_ID, VISITOR_TEAM_ID, HOME_TEAM_WINS]) AS raw
      FROM game_feed) WHERE raw IS NOT NULL"""
OPTIONAL_INTEGER_CAST = f"""SELECT raw, {strict_int('raw')} AS value,
  coalesce(raw <> '' AND {strict_int('raw')} IS NULL, false) AS malformed
FROM (SELECT DISTINCT ARENACAPACITY AS raw FROM team_feed)"""
TRUNCATED_INTEGER_CAST = f"""SELECT raw, {truncated_int('raw')} AS value,
  raw <> '' AND {truncated_int('raw')} IS NULL AS malformed
FROM (SELECT DISTINCT unnest([PTS_home, PTS_away]) AS raw FROM game_feed) WHERE raw IS NOT NULL"""
DATE_PREFIX = """SELECT DISTINCT GAME_DATE_EST AS raw, split_part(GAME_DATE_EST, ' ', 1) AS game_date
FROM game_feed WHERE GAME_DATE_EST IS NOT NULL"""
REQUIRED_FIELDS_CHECK = """SELECT DISTINCT feed_file, feed_line, ABBREVIATION, NICKNAME, CITY FROM team_feed
WHERE ABBREVIATION IS NOT NULL AND NICKNAME IS NOT NULL AND CITY IS NOT NULL"""
WIN_FLAG_CHECK = f"""SELECT DISTINCT feed_file, feed_line, HOME_TEAM_WINS, {strict_int('HOME_TEAM_WINS')} AS value
FROM game_feed WHERE {strict_int('HOME_TEAM_WINS')} NOT IN (0, 1)"""
FIRST_BY_GAME_ID = over_stored(
    f"""SELECT feed_file, feed_line, {GAME_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY feed_file, feed_line) AS rn FROM typed_games)
WHERE rn = 1"""
)
FIRST_BY_NATURAL_KEY = over_stored(
    f"""SELECT feed_file, feed_line, {GAME_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY game_date, home_team_id, visitor_team_id
                               ORDER BY feed_file, feed_line) AS rn FROM typed_games)
WHERE rn = 1"""
)
# Every typed record takes part here, also those that name an unknown team.
FIRST_ON_BOTH_KEYS = over_stored(
    f""", any_cand AS (
  SELECT *, row_number() OVER (ORDER BY feed_file, feed_line) AS pos FROM typed_games
), {_greedy('any_cand')}
SELECT feed_file, feed_line, {GAME_COLS} FROM accepted_any_cand"""
)
UNKNOWN_TEAM_REFERENCES = over_stored(
    """SELECT feed_file, feed_line, game_id, 'home' AS role, home_team_id AS team_id FROM typed_games
WHERE home_team_id NOT IN (SELECT team_id FROM teams)
UNION ALL
SELECT feed_file, feed_line, game_id, 'visitor', visitor_team_id FROM typed_games
WHERE visitor_team_id NOT IN (SELECT team_id FROM teams)"""
)
GAMES_WITH_HOME_TEAM = over_stored(
    """SELECT g.game_id, g.home_team_id, t.nickname, t.abbreviation
FROM games g JOIN teams t ON t.team_id = g.home_team_id"""
)
TEAM_GAME_APPEARANCES = over_stored(
    """SELECT DISTINCT t.team_id, t.abbreviation, g.game_id FROM games g
JOIN teams t ON t.team_id = g.home_team_id OR t.team_id = g.visitor_team_id"""
)
MATCHUP_GAMES = over_stored(
    """SELECT DISTINCT x.team_id AS team_a_id, y.team_id AS team_b_id, g.game_id FROM games g
JOIN teams x ON x.abbreviation = 'BOS' AND (x.team_id = g.home_team_id OR x.team_id = g.visitor_team_id)
JOIN teams y ON y.abbreviation = 'LAL' AND (y.team_id = g.home_team_id OR y.team_id = g.visitor_team_id)
WHERE g.home_team_id <> g.visitor_team_id"""
)
TEAM_LOOKUP = over_stored("SELECT * FROM teams WHERE abbreviation = 'XPO'")
EXCLUDE_SELF_GAMES = over_stored(f"SELECT {GAME_COLS} FROM games WHERE home_team_id <> visitor_team_id")
GAMES_FROM_SEASON = over_stored(f"SELECT {GAME_COLS} FROM games WHERE season >= 2004")
SCORED_GAMES = over_stored(
    f"SELECT {GAME_COLS} FROM games WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL"
)
LOAD_TEAMS = over_stored("SELECT * FROM teams")
LOAD_GAMES = over_stored(f"SELECT {GAME_COLS} FROM games")
FULL_REFRESH_RUN = over_stored(
    """SELECT 'teams' AS table_name, count(*)::BIGINT AS row_count FROM teams
UNION ALL SELECT 'games', count(*)::BIGINT FROM games"""
)
STORE_RESET = """SELECT 'teams' AS table_name, 0::BIGINT AS row_count
UNION ALL SELECT 'games', 0::BIGINT"""
TEAM_REJECTS = over_stored(
    "SELECT DISTINCT feed_file, feed_line, raw_id AS TEAM_ID, reason FROM team_records WHERE reason IS NOT NULL"
)
GAME_REJECTS = over_stored(
    """SELECT DISTINCT feed_file, line AS feed_line, raw_id AS GAME_ID, reason FROM game_records
WHERE reason IS NOT NULL"""
)
GAME_DROP_PARSE = f"""WITH {DROP_RECORDS}
SELECT feed_file, line_no, GAME_ID, GAME_DATE_EST, HOME_TEAM_ID, VISITOR_TEAM_ID, SEASON, PTS_home,
  PTS_away, HOME_TEAM_WINS, GAME_STATUS_TEXT FROM drop_records"""
NEW_GAMES_ONLY = over_stored(
    f""", {DROP_RECORDS}, drop_typed AS (
  {_reasoned(_typed_games('drop_records', 'line_no'))}
)
SELECT feed_file, line AS line_no, {GAME_COLS} FROM drop_typed d
WHERE reason IS NULL AND game_id NOT IN (SELECT game_id FROM games)
  AND NOT EXISTS (SELECT 1 FROM games g WHERE g.game_date = d.game_date
                  AND g.home_team_id = d.home_team_id AND g.visitor_team_id = d.visitor_team_id)"""
)
CLUSTERED_GAME_WRITE = LOAD_GAMES
_STORED_VALUES = ["game_date", "season", "home_team_id", "visitor_team_id", "pts_home", "pts_away", "home_team_wins"]
DISCARDED_CORRECTIONS = over_stored(
    f"""SELECT t.feed_file, t.feed_line, t.game_id, t.game_date, t.season, t.home_team_id,
  t.visitor_team_id, t.pts_home, t.pts_away, t.home_team_wins,
  g.pts_home AS stored_pts_home, g.pts_away AS stored_pts_away
FROM typed_games t JOIN games g ON g.game_id = t.game_id
WHERE NOT ({' AND '.join(f't.{c} IS NOT DISTINCT FROM g.{c}' for c in _STORED_VALUES)})"""
)
NATURAL_KEY_CONFLICTS = over_stored(
    """SELECT t.feed_file, t.feed_line, t.game_id, g.game_id AS holder_game_id
FROM typed_games t JOIN games g ON g.game_date = t.game_date AND g.home_team_id = t.home_team_id
  AND g.visitor_team_id = t.visitor_team_id
WHERE t.game_id NOT IN (SELECT game_id FROM games)"""
)
FLAG_SCORE_DISAGREEMENTS = over_stored(
    f"""SELECT {GAME_COLS} FROM games WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL
  AND ((home_team_wins = 1 AND pts_home <= pts_away) OR (home_team_wins = 0 AND pts_home > pts_away))"""
)
HOME_WIN_SHARE_BY_SEASON = over_stored(
    """SELECT season, count(*)::BIGINT AS games, sum((home_team_wins = 1)::INT)::BIGINT AS home_wins,
  sum((home_team_wins = 1)::INT) / count(*)::DOUBLE AS home_win_share
FROM games WHERE home_team_id <> visitor_team_id GROUP BY season"""
)
GAME_COUNT_BY_SEASON = over_stored(
    """SELECT season, count(*)::BIGINT AS games,
  count(*) FILTER (WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL)::BIGINT AS scored_games,
  count(*) FILTER (WHERE home_team_id = visitor_team_id)::BIGINT AS self_games
FROM games GROUP BY season"""
)


def _meetings(a: str, b: str) -> str:
    return f"""SELECT x.team_id AS xa, y.team_id AS yb, g.game_id,
  (g.home_team_id = x.team_id AND g.home_team_wins = 1) OR (g.visitor_team_id = x.team_id AND g.home_team_wins = 0) AS a_won,
  (g.home_team_id = y.team_id AND g.home_team_wins = 1) OR (g.visitor_team_id = y.team_id AND g.home_team_wins = 0) AS b_won
FROM games g
JOIN teams x ON x.abbreviation = '{a}' AND (x.team_id = g.home_team_id OR x.team_id = g.visitor_team_id)
JOIN teams y ON y.abbreviation = '{b}' AND (y.team_id = g.home_team_id OR y.team_id = g.visitor_team_id)
WHERE g.home_team_id <> g.visitor_team_id"""


HEAD_TO_HEAD = over_stored(
    f"""SELECT sum(CASE WHEN a_won THEN 1 ELSE 0 END)::BIGINT AS team_a_wins,
  sum(CASE WHEN b_won THEN 1 ELSE 0 END)::BIGINT AS team_b_wins, count(*)::BIGINT AS total_games
FROM ({_meetings('MAR', 'OST')})"""
)
HEAD_TO_HEAD_RATIO = over_stored(
    f"""SELECT *, team_a_wins / nullif(total_games, 0)::DOUBLE AS team_a_ratio,
  team_b_wins / nullif(total_games, 0)::DOUBLE AS team_b_ratio FROM (
  SELECT sum(CASE WHEN a_won THEN 1 ELSE 0 END)::BIGINT AS team_a_wins,
    sum(CASE WHEN b_won THEN 1 ELSE 0 END)::BIGINT AS team_b_wins, count(*)::BIGINT AS total_games
  FROM ({_meetings('BOS', 'LAL')}))"""
)
def home_advantage(table: str) -> str:
    """The home advantage leaderboard (more than 50 home games, top 5) over ``table``."""
    return f"""SELECT team, home_games_played, avg_home_pts, avg_opponent_pts, avg_home_margin FROM (
  SELECT g.home_team_id, t.nickname AS team, count(*)::BIGINT AS home_games_played,
    {round2_mean('sum(pts_home)', 'count(pts_home)')} AS avg_home_pts,
    {round2_mean('sum(pts_away)', 'count(pts_away)')} AS avg_opponent_pts,
    {round2_mean('sum(pts_home - pts_away)', _MARGIN_N)} AS avg_home_margin
  FROM {table} g JOIN teams t ON t.team_id = g.home_team_id
  GROUP BY g.home_team_id, t.nickname HAVING count(*) > 50)
ORDER BY avg_home_margin DESC NULLS LAST, home_team_id LIMIT 5"""


HOME_ADVANTAGE = over_stored(home_advantage("games"))
HOME_ADVANTAGE_BY_SEASON = over_stored(
    f"""SELECT g.season, g.home_team_id, t.nickname AS team, count(*)::BIGINT AS home_games_played,
  {round2_mean('sum(pts_home - pts_away)', _MARGIN_N)} AS avg_home_margin
FROM games g JOIN teams t ON t.team_id = g.home_team_id GROUP BY g.season, g.home_team_id, t.nickname"""
)
def season_means(table: str) -> str:
    """Season scoring means over ``table`` (default first season 2004)."""
    return f"""SELECT season,
  {round2_mean('sum(pts_home + pts_away)', 'count(*)')} AS avg_combined_score,
  {round2_mean('sum(pts_home)', 'count(*)')} AS avg_home_score,
  {round2_mean('sum(pts_away)', 'count(*)')} AS avg_away_score
FROM {table} WHERE season >= 2004 AND pts_home IS NOT NULL AND pts_away IS NOT NULL GROUP BY season"""


_SEASON_MEANS = season_means("games")
SEASON_SCORING = over_stored(_SEASON_MEANS + " ORDER BY season")
SCORING_TREND_SERIES = over_stored(
    f"""SELECT season, 'avg_combined_score' AS series, avg_combined_score AS value FROM ({_SEASON_MEANS})
UNION ALL SELECT season, 'avg_home_score', avg_home_score FROM ({_SEASON_MEANS})"""
)
SEASON_SCORING_VOLATILITY = over_stored(
    """SELECT season, count(*)::BIGINT AS scored_games, stddev_samp(pts_home + pts_away) AS stddev_combined
FROM games WHERE season >= 2004 AND pts_home IS NOT NULL AND pts_away IS NOT NULL GROUP BY season"""
)
GAME_MARGINS_TOTALS = over_stored(
    "SELECT game_id, pts_home - pts_away AS margin, pts_home + pts_away AS total FROM games"
)
ALL_PAIRS_HEAD_TO_HEAD = over_stored(
    """SELECT a AS team_a_id, b AS team_b_id, sum(a_won::INT)::BIGINT AS team_a_wins,
  (count(*) - sum(a_won::INT))::BIGINT AS team_b_wins, count(*)::BIGINT AS total_games
FROM (SELECT least(home_team_id, visitor_team_id) AS a, greatest(home_team_id, visitor_team_id) AS b,
        CASE WHEN home_team_id < visitor_team_id THEN home_team_wins = 1 ELSE home_team_wins = 0 END AS a_won
      FROM games WHERE home_team_id <> visitor_team_id)
WHERE a IN (SELECT team_id FROM teams) AND b IN (SELECT team_id FROM teams)
GROUP BY a, b"""
)
SEASON_STANDINGS = over_stored(
    """SELECT season, team_id, count(*)::BIGINT AS games, sum(won::INT)::BIGINT AS wins,
  (count(*) - sum(won::INT))::BIGINT AS losses, sum((won AND is_home)::INT)::BIGINT AS home_wins
FROM (SELECT season, home_team_id AS team_id, true AS is_home, home_team_wins = 1 AS won
      FROM games WHERE home_team_id <> visitor_team_id
      UNION ALL
      SELECT season, visitor_team_id, false, home_team_wins = 0
      FROM games WHERE home_team_id <> visitor_team_id)
WHERE team_id IN (SELECT team_id FROM teams)
GROUP BY season, team_id"""
)


# The stored games after the later drop files are loaded on top, in arrival
# order (every games feed file before every drop file): one acceptance over
# both, since first wins in arrival order however files are batched.
AFTER_DROPS = (
    STORED_TABLES
    + f""", {DROP_RECORDS}, drop_typed AS (
  {_reasoned(_typed_games('drop_records', 'line_no'))}
), all_cand AS (
  SELECT *, row_number() OVER (ORDER BY src, feed_file, line) AS pos FROM (
    SELECT 0 AS src, feed_file, feed_line AS line, {GAME_COLS} FROM typed_games
    UNION ALL
    SELECT 1, feed_file, line, {GAME_COLS} FROM drop_typed WHERE reason IS NULL)
  WHERE home_team_id IN (SELECT team_id FROM teams) AND visitor_team_id IN (SELECT team_id FROM teams)
), {_greedy('all_cand')}, stored_arrivals AS (
  SELECT * FROM accepted_all_cand
), final_games AS (
  SELECT {GAME_COLS} FROM stored_arrivals
)
"""
)


def after_drops(body: str) -> str:
    """A statement over ``final_games``: the stored games after the drop files."""
    return AFTER_DROPS + body


LOAD_METRICS = after_drops(
    """, file_records AS (
  SELECT feed_file, line, reason FROM game_records
  UNION ALL SELECT feed_file, line, reason FROM drop_typed
)
SELECT r.feed_file, count(DISTINCT r.line)::BIGINT AS records_read,
  count(DISTINCT r.line) FILTER (WHERE r.reason IS NULL OR r.reason = 'bad_win_flag')::BIGINT
    AS records_parsed,
  coalesce(max(i.n), 0)::BIGINT AS records_inserted
FROM file_records r
LEFT JOIN (SELECT feed_file, count(*) AS n FROM stored_arrivals GROUP BY feed_file) i
  ON i.feed_file = r.feed_file
GROUP BY r.feed_file"""
)


APPLY_GAME_CORRECTIONS = after_drops(
    f""", deliveries AS (
  SELECT 0 AS turn, feed_file, feed_line AS line, {GAME_COLS} FROM typed_games
  UNION ALL
  SELECT 1, feed_file, line, {GAME_COLS} FROM drop_typed WHERE reason IS NULL
)
SELECT {GAME_COLS} FROM deliveries
SEMI JOIN final_games USING (game_id, game_date, home_team_id, visitor_team_id)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY turn DESC, feed_file DESC, line DESC) = 1"""
)

DATED_GAMES = """, all_dated AS (
  SELECT *, CASE
    WHEN regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T.*)?', 's') THEN try_cast(game_date[1:10] AS DATE)
    WHEN regexp_full_match(game_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      THEN try_cast(game_date[7:10] || '-' || game_date[1:2] || '-' || game_date[4:5] AS DATE) END AS day
  FROM games
), dated AS (
  SELECT * FROM all_dated WHERE home_team_id <> visitor_team_id
)"""

LONGEST_WIN_STREAKS = over_stored(
    DATED_GAMES
    + """, results AS (
  SELECT home_team_id AS team_id, day, game_id, home_team_wins = 1 AS won FROM dated WHERE day IS NOT NULL
  UNION ALL
  SELECT visitor_team_id, day, game_id, home_team_wins = 0 FROM dated WHERE day IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (WHERE NOT won) OVER (PARTITION BY team_id ORDER BY day, game_id) AS losses FROM results
)
SELECT team_id, count(*) AS wins, min(day) AS first_date, arg_min(game_id, (day, game_id)) AS first_game_id,
  max(day) AS last_date, arg_max(game_id, (day, game_id)) AS last_game_id
FROM numbered WHERE won GROUP BY team_id, losses
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY count(*) DESC, losses) = 1"""
)


def _lacking(table: str, headers: list[str]) -> str:
    return f"""SELECT '{table}' AS source, feed_file, missing_field
FROM (SELECT feed_file, max(regexp_replace(line, '\\r$', '')) FILTER (WHERE line_no = 1) AS header FROM {table} GROUP BY feed_file),
  (SELECT unnest({headers}) AS missing_field)
WHERE NOT coalesce(list_contains(list_transform(
    regexp_extract_all(',' || header, '{CSV_FIELD_RE}', 1), lambda f: trim(f, '"')), missing_field), false)"""


MISSING_FILE_HEADERS = f"{_lacking('team_drops', TEAM_FEED_HEADERS)} UNION ALL {_lacking('game_drops', GAME_FEED_HEADERS)}"

RETRACT_GAME_FILE = after_drops(
    f""", rest AS (
  SELECT * EXCLUDE (pos), row_number() OVER (ORDER BY src, feed_file, line) AS pos FROM all_cand
  WHERE feed_file <> (SELECT min(feed_file) FROM game_feed)
), {_greedy('rest')}
SELECT {GAME_COLS} FROM accepted_rest"""
)

TEAM_GAME_LOGS = over_stored(
    DATED_GAMES
    + """, sides AS (
  SELECT season, home_team_id AS team_id, game_id, day, visitor_team_id AS opponent_id, true AS at_home,
    pts_home AS points, pts_away AS opponent_points, home_team_wins = 1 AS won FROM dated
  UNION ALL
  SELECT season, visitor_team_id, game_id, day, home_team_id, false, pts_away, pts_home, home_team_wins = 0 FROM dated
)
SELECT season, team_id, game_id, row_number() OVER games AS game_no, opponent_id, at_home, points, opponent_points, won,
  count(*) FILTER (WHERE won) OVER games AS wins, day - lag(day) OVER games AS rest_days
FROM sides WINDOW games AS (PARTITION BY season, team_id ORDER BY day NULLS LAST, game_id)"""
)

REDATED_GAMES = over_stored(
    DATED_GAMES
    + """
SELECT least(a.game_id, b.game_id) AS game_id, greatest(a.game_id, b.game_id) AS other_game_id, abs(b.day - a.day) AS days_apart,
  (a.pts_home, a.pts_away, a.home_team_wins) IS NOT DISTINCT FROM (b.pts_home, b.pts_away, b.home_team_wins) AS same_result
FROM all_dated a JOIN all_dated b USING (home_team_id, visitor_team_id)
WHERE a.game_id < b.game_id AND abs(b.day - a.day) <= 1"""
)

TEAM_HISTORY = f"""WITH lines AS (
  SELECT *, list_transform(regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), '{CSV_FIELD_RE}', 1),
    lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
      THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM team_drops WHERE regexp_replace(line, '\\r$', '') <> ''
), records AS (
  SELECT 0 AS turn, feed_file, feed_line AS line, received_at, {", ".join(TEAM_FEED_HEADERS)} FROM team_feed
  UNION ALL
  SELECT 1, l.feed_file, l.line_no, l.received_at, {", ".join(f"l.fields[list_position(h.fields, '{name}')]" for name in TEAM_FEED_HEADERS)}
  FROM lines l JOIN lines h ON h.feed_file = l.feed_file AND h.line_no = 1
  WHERE l.line_no > 1 AND list_has_all(h.fields, {TEAM_FEED_HEADERS})
), typed AS (
  SELECT DISTINCT turn, feed_file, line, received_at, {strict_int('TEAM_ID')} AS team_id,
    struct_pack(abbreviation := ABBREVIATION, nickname := NICKNAME, city := CITY, arena := ARENA,
      arena_capacity := {strict_int('ARENACAPACITY')}) AS details
  FROM records
  WHERE {strict_int('TEAM_ID')} IS NOT NULL AND ABBREVIATION IS NOT NULL AND NICKNAME IS NOT NULL AND CITY IS NOT NULL
    AND (coalesce(ARENACAPACITY, '') = '' OR {strict_int('ARENACAPACITY')} IS NOT NULL)
), changes AS (
  SELECT * FROM typed
  WINDOW arrivals AS (PARTITION BY team_id ORDER BY turn, feed_file, line)
  QUALIFY row_number() OVER arrivals = 1 OR details IS DISTINCT FROM lag(details) OVER arrivals
)
SELECT team_id, row_number() OVER versions AS version, details.*, received_at AS valid_from, lead(received_at) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY team_id ORDER BY turn, feed_file, line)"""
