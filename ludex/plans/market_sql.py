"""Plain-SQL statements of the market reports, for DuckDB over the same
tables (registered as views under their table names).  The tests run them
next to the Spark plans and compare results; they state what each report
returns in the most direct way, without any of the plan choices."""

# Release date in any of the three accepted layouts, else null.
DUCK_DAY = ("coalesce(try_strptime({c}, '%Y-%m-%d'), try_strptime({c}, '%b %d, %Y'), "
            "try_strptime({c}, '%d %b, %Y'))::DATE")

_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_ITEM = "'[^']*'|\"[^\"]*\""
_LITERAL = "\\[\\s*(?:(?:" + _ITEM + ")\\s*(?:,\\s*(?:" + _ITEM + ")\\s*)*)?\\]"

# Cleaned, lower-cased genre list of a genres text (see ludex.functions.genres.genre_list).
DUCK_GENRE_LIST = (
    "(CASE WHEN {g} IS NULL THEN []::VARCHAR[] "
    "WHEN starts_with({g}, '[') AND ends_with({g}, ']') THEN "
    "  (CASE WHEN regexp_full_match({g}, '" + _LITERAL.replace("'", "''") + "') THEN "
    "    list_filter(list_transform(regexp_extract_all({g}, '" + _ITEM.replace("'", "''") + "'), "
    "      lambda x: lower(" + _STRIP.format(x="substr(x, 2, length(x) - 2)") + ")), lambda x: x <> '') "
    "   ELSE []::VARCHAR[] END) "
    "ELSE list_filter([lower(" + _STRIP.format(x="{g}") + ")], lambda x: x <> '') END)")

DUCK_RAW_TOKENS = "string_split(coalesce({g}, ''), ',')"


def _top(inner: str, order: str, n: int, cols: str) -> str:
    return (f"SELECT row_number() OVER (ORDER BY {order}) AS rank, {cols} FROM ({inner}) "
            f"ORDER BY {order} LIMIT {n}")


SUMMARY_STATISTICS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, round(avg({c}::DECIMAL(38, 6))::DOUBLE, 2) AS mean, "
    f"round(stddev_samp(({c} - (SELECT min({c}) FROM purchases))::DOUBLE), 2) AS std, "
    f"round(min({c})::DOUBLE, 2) AS min, round(max({c})::DOUBLE, 2) AS max FROM purchases"
    for c in ("playerid", "gameid", "eur", "achievements_unlocked", "total_achievements"))

TOP_GAMES_BY_PLAYERS_SQL = _top(
    "SELECT title, count(DISTINCT playerid) AS players FROM purchases WHERE title IS NOT NULL GROUP BY title",
    "players DESC, title", 20, "title, players")

TOP_GAMES_BY_ACHIEVEMENT_RATE_SQL = _top(
    "SELECT title, avg(CASE WHEN total_achievements <> 0 THEN 100.0 * achievements_unlocked / total_achievements END)"
    " AS achievement_pct FROM purchases WHERE title IS NOT NULL GROUP BY title"
    " HAVING count(DISTINCT playerid) >= 1000",
    "achievement_pct DESC NULLS LAST, title", 10, "title, achievement_pct")

TOP_PROFITABLE_GAMES_SQL = _top(
    "SELECT title, count(DISTINCT playerid) AS unique_players, avg(eur) AS avg_price,"
    " count(DISTINCT playerid) * avg(eur) AS profitability FROM purchases WHERE title IS NOT NULL GROUP BY title",
    "profitability DESC NULLS LAST, title", 20, "title, unique_players, avg_price, profitability")

TOP_EXPENSIVE_GAMES_SQL = _top(
    "SELECT title, max(eur) AS max_price FROM purchases WHERE title IS NOT NULL GROUP BY title",
    "max_price DESC NULLS LAST, title", 20, "title, max_price")

TOP_DEVELOPERS_SQL = _top(
    "SELECT developers, count(DISTINCT playerid) AS players, count(DISTINCT title) AS titles"
    " FROM purchases WHERE developers IS NOT NULL GROUP BY developers",
    "players DESC, developers", 10, "developers, players, titles")

PLAYERS_PER_COUNTRY_SQL = _top(
    "SELECT country, count(DISTINCT playerid) AS players FROM purchases WHERE country IS NOT NULL GROUP BY country",
    "players DESC, country", 10, "country, players")

PLAYERS_PER_GENRE_SQL = _top(
    "SELECT genre, count(DISTINCT playerid) AS players FROM ("
    f"  SELECT playerid, unnest({DUCK_RAW_TOKENS.format(g='genres')}) AS genre FROM purchases)"
    " WHERE genre <> '' GROUP BY genre",
    "players DESC, genre", 25, "genre, players")

PRICE_VS_POPULARITY_BY_GENRE_SQL = _top(
    "SELECT genre, avg(eur) AS avg_price, count(DISTINCT playerid) AS total_players FROM ("
    f"  SELECT playerid, eur, unnest(list_distinct({DUCK_GENRE_LIST.format(g='genres')})) AS genre FROM purchases)"
    " GROUP BY genre",
    "total_players DESC, genre", 20, "genre, avg_price, total_players")

GENRE_COMBO_STATS_SQL = _top(
    "SELECT genre_combo, avg(eur) AS avg_price, count(DISTINCT playerid) AS total_players, count(*) AS num_rows FROM ("
    f"  SELECT playerid, eur, array_to_string(list_sort({DUCK_GENRE_LIST.format(g='genres')}), ', ') AS genre_combo"
    "   FROM purchases) GROUP BY genre_combo HAVING count(*) >= 10",
    "total_players DESC, genre_combo", 20, "genre_combo, avg_price, total_players, num_rows")

TOP_GENRE_DIVERSITY_SQL = (
    "WITH t AS (SELECT playerid, unnest(" + DUCK_RAW_TOKENS.format(g="genres") + ") AS token FROM purchases),"
    " c AS (SELECT playerid, token, count(*) AS n FROM t GROUP BY playerid, token),"
    " r AS (SELECT playerid, token, row_number() OVER (PARTITION BY playerid ORDER BY n DESC, token) AS rn,"
    "        count(*) OVER (PARTITION BY playerid) AS num_genres FROM c)"
    " SELECT playerid, num_genres, token AS favorite_genre FROM r WHERE rn = 1"
    " ORDER BY num_genres DESC, playerid LIMIT 20")

_DAY = DUCK_DAY.format(c="release_date")

TOP_PLAYERS_BY_GAMES_SQL = (
    f"WITH d AS (SELECT playerid, title, {_DAY} AS day FROM purchases),"
    " a AS (SELECT playerid, count(title) AS total_games, max(day) AS latest FROM d GROUP BY playerid)"
    " SELECT a.playerid, d.title AS most_recent_title, year(a.latest) AS most_recent_year, a.total_games"
    " FROM a JOIN d ON a.playerid = d.playerid AND d.day IS NOT DISTINCT FROM a.latest"
    " ORDER BY a.total_games DESC, a.playerid, d.title NULLS LAST LIMIT 20")

TOP_SPENDERS_SQL = (
    "WITH a AS (SELECT playerid, coalesce(sum(eur), 0) AS total_spent, max(eur) AS dearest"
    "           FROM purchases GROUP BY playerid)"
    f" SELECT a.playerid, p.title AS most_expensive_title, year({_DAY}) AS most_expensive_year,"
    " a.dearest AS most_expensive_game_cost, a.total_spent"
    " FROM a JOIN purchases p ON a.playerid = p.playerid AND p.eur IS NOT DISTINCT FROM a.dearest"
    " ORDER BY a.total_spent DESC, a.playerid, p.title NULLS LAST LIMIT 20")

TOP_AVG_SPENDERS_SQL = (
    "WITH paid AS (SELECT * FROM purchases WHERE eur > 0),"
    " a AS (SELECT playerid, avg(eur) AS avg_spent, max(eur) AS dearest FROM paid GROUP BY playerid)"
    f" SELECT a.playerid, p.title AS most_expensive_title, year({_DAY}) AS most_expensive_year,"
    " a.dearest AS most_expensive_game_cost, a.avg_spent"
    " FROM a JOIN paid p ON a.playerid = p.playerid AND p.eur = a.dearest"
    " ORDER BY a.avg_spent DESC, a.playerid, p.title NULLS LAST LIMIT 20")

TOP_ACHIEVEMENT_PLAYERS_SQL = (
    "WITH a AS (SELECT playerid, avg(achievements_unlocked) AS avg_achievements,"
    "   coalesce(sum(achievements_unlocked), 0)::BIGINT AS total_achievements_unlocked,"
    "   max(achievements_unlocked) AS max_achievements_in_game FROM purchases GROUP BY playerid),"
    " b AS (SELECT p.playerid, min(p.title) AS game_with_most_achievements FROM purchases p JOIN a"
    "   ON p.playerid = a.playerid AND p.achievements_unlocked = a.max_achievements_in_game GROUP BY p.playerid)"
    " SELECT a.playerid, b.game_with_most_achievements, a.max_achievements_in_game, a.avg_achievements,"
    " a.total_achievements_unlocked FROM a LEFT JOIN b ON a.playerid = b.playerid"
    " ORDER BY a.avg_achievements DESC NULLS LAST, a.playerid LIMIT 20")

GAMES_PER_YEAR_SQL = (
    "WITH k AS (SELECT gameid, min(release_date) AS rd FROM purchases"
    "   WHERE gameid IS NOT NULL AND release_date IS NOT NULL GROUP BY gameid),"
    f" y AS (SELECT year({DUCK_DAY.format(c='rd')}) AS year FROM k),"
    " c AS (SELECT year, count(*) AS games FROM y WHERE year IS NOT NULL GROUP BY year),"
    " s AS (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM c HAVING count(*) > 0)"
    " SELECT s.year::INT AS year, coalesce(c.games, 0) AS games FROM s LEFT JOIN c ON s.year = c.year ORDER BY 1")

AVG_PRICE_BY_YEAR_SQL = (
    f"SELECT year({_DAY}) AS release_year, avg(eur) AS avg_price FROM purchases"
    f" WHERE {_DAY} IS NOT NULL GROUP BY 1 ORDER BY 1")

PRICE_YEAR_CORRELATION_SQL = (
    f"WITH u AS (SELECT year({_DAY})::DOUBLE AS y, eur FROM purchases WHERE {_DAY} IS NOT NULL AND eur IS NOT NULL),"
    " s AS (SELECT count(*) AS n, var_pop(y) AS vy, var_pop(eur) AS ve, corr(y, eur) AS c FROM u),"
    " k AS (SELECT n >= 2 AND vy > 0 AND ve > 0 AS ok, c FROM s)"
    " SELECT 'release_year' AS var_a, 'release_year' AS var_b, CASE WHEN ok THEN 1.0 END AS corr FROM k"
    " UNION ALL SELECT 'release_year', 'eur', CASE WHEN ok THEN c END FROM k"
    " UNION ALL SELECT 'eur', 'release_year', CASE WHEN ok THEN c END FROM k"
    " UNION ALL SELECT 'eur', 'eur', CASE WHEN ok THEN 1.0 END FROM k")

GENRE_PRICE_TREND_SQL = (
    "SELECT genre, release_year, avg(eur) AS avg_price, count(*) AS num_rows FROM ("
    f"  SELECT year({_DAY}) AS release_year, eur,"
    f"   unnest(list_distinct({DUCK_GENRE_LIST.format(g='genres')})) AS genre FROM purchases)"
    " WHERE release_year IS NOT NULL GROUP BY genre, release_year ORDER BY genre, release_year")
