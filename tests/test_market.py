"""Market reports against their plain-SQL statements, and on literal rows."""

import pytest

from ludex.functions.genres import raw_tokens
from ludex.plans import market, market_sql
from ludex.sources.tables import PURCHASES
from tests.conftest import sf_dir
from tests.oracle import check

CASES = [
    ("summary_statistics", market.summary_statistics_job, market_sql.SUMMARY_STATISTICS_SQL, False),
    ("top_games_by_players", market.top_games_by_players_job, market_sql.TOP_GAMES_BY_PLAYERS_SQL, True),
    ("top_games_by_achievement_rate", market.top_games_by_achievement_rate_job,
     market_sql.TOP_GAMES_BY_ACHIEVEMENT_RATE_SQL, True),
    ("top_profitable_games", market.top_profitable_games_job, market_sql.TOP_PROFITABLE_GAMES_SQL, True),
    ("top_expensive_games", market.top_expensive_games_job, market_sql.TOP_EXPENSIVE_GAMES_SQL, True),
    ("top_developers", market.top_developers_job, market_sql.TOP_DEVELOPERS_SQL, True),
    ("players_per_country", market.players_per_country_job, market_sql.PLAYERS_PER_COUNTRY_SQL, True),
    ("players_per_genre", market.players_per_genre_job, market_sql.PLAYERS_PER_GENRE_SQL, True),
    ("price_vs_popularity_by_genre", market.price_vs_popularity_by_genre_job,
     market_sql.PRICE_VS_POPULARITY_BY_GENRE_SQL, True),
    ("genre_combo_stats", market.genre_combo_stats_job, market_sql.GENRE_COMBO_STATS_SQL, True),
    ("top_genre_diversity", market.top_genre_diversity_job, market_sql.TOP_GENRE_DIVERSITY_SQL, True),
    ("top_players_by_games", market.top_players_by_games_job, market_sql.TOP_PLAYERS_BY_GAMES_SQL, True),
    ("top_spenders", market.top_spenders_job, market_sql.TOP_SPENDERS_SQL, True),
    ("top_avg_spenders", market.top_avg_spenders_job, market_sql.TOP_AVG_SPENDERS_SQL, True),
    ("top_achievement_players", market.top_achievement_players_job, market_sql.TOP_ACHIEVEMENT_PLAYERS_SQL, True),
    ("games_per_year", market.games_per_year_job, market_sql.GAMES_PER_YEAR_SQL, True),
    ("avg_price_by_year", market.avg_price_by_year_job, market_sql.AVG_PRICE_BY_YEAR_SQL, True),
    ("price_year_correlation", market.price_year_correlation_job, market_sql.PRICE_YEAR_CORRELATION_SQL, False),
    ("genre_price_trend", market.genre_price_trend_job, market_sql.GENRE_PRICE_TREND_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, name, job, sql, ordered, folder):
    data = sf_dir(folder)
    check(job(spark, data), sql, data, ordered=ordered)


def _rows(spark, rows):
    return spark.createDataFrame(rows, PURCHASES)


def _row(player, title, eur=None, genres=None, date=None, unlocked=None, total=None, dev=None, country=None,
         gameid=1):
    return (player, country, gameid, title, dev, genres, eur, date, unlocked, total)


def test_ties_and_nulls_in_top_lists(spark):
    p = _rows(spark, [
        _row(1, "B"), _row(2, "B"), _row(1, "A"), _row(2, "A"),  # tie: A before B
        _row(3, None), _row(3, None), _row(4, "C"), _row(4, "C"),  # null title ignored, repeats once
    ])
    got = [tuple(r) for r in market.top_games_by_players(p, 3).collect()]
    assert got == [(1, "A", 2), (2, "B", 2), (3, "C", 1)]


def test_top_spenders_fans_out_and_all_null_prices(spark):
    p = _rows(spark, [
        _row(1, "X", 10.0, date="2001-01-01"), _row(1, "Y", 10.0, date="May 4, 2003"),
        _row(2, "Z", None), _row(2, None, None),
    ])
    got = [tuple(r) for r in market.top_spenders(p).collect()]
    assert got == [(1, "X", 2001, 10.0, 20.0), (1, "Y", 2003, 10.0, 20.0),
                   (2, "Z", None, None, 0.0), (2, None, None, None, 0.0)]


def test_games_per_year_fills_gap_years_and_drops_bad_dates(spark):
    p = _rows(spark, [
        _row(1, "A", date="2001-03-01", gameid=1), _row(1, "B", date="14 May, 2003", gameid=2),
        _row(1, "C", date="garbage", gameid=3), _row(1, "C", date="2010-01-01", gameid=3),
    ])
    got = [tuple(r) for r in market.games_per_year(p).collect()]
    # gameid 3 keeps '2010-01-01' (smallest text), which parses
    assert got[:3] == [(2001, 1), (2002, 0), (2003, 1)] and got[-1] == (2010, 1) and len(got) == 10


def test_genre_reports_read_literals(spark):
    p = _rows(spark, [
        _row(1, "A", 5.0, genres="['RPG', 'Action']"), _row(2, "A", 7.0, genres='["Beat \'em up", \'rpg\']'),
        _row(3, "A", 1.0, genres="Action, RPG"), _row(4, "A", None, genres="[]"), _row(5, "A", 2.0, genres=None),
    ])
    got = {r["genre"]: (r["avg_price"], r["total_players"]) for r in market.price_vs_popularity_by_genre(p).collect()}
    assert got == {"rpg": (6.0, 2), "action": (5.0, 1), "beat 'em up": (7.0, 1), "action, rpg": (1.0, 1)}
    combos = {r["genre_combo"]: r["num_rows"] for r in market.genre_combo_stats(p, min_rows=1).collect()}
    assert combos == {"action, rpg": 2, "beat 'em up, rpg": 1, "": 2}
    raw = {r["genre"] for r in market.players_per_genre(p).collect()}
    assert "['RPG'" in raw and " 'Action']" in raw and "" not in raw


def test_approx_reports_within_bounds(spark, sf001):
    p = spark.read.parquet(f"{sf001}/purchases.parquet")
    exact = {r["title"]: r["players"] for r in market._title_players(p).collect()}
    for r in market.approx_top_games_by_players(p).collect():
        assert abs(r["players_est"] - exact[r["title"]]) <= 0.05 * exact[r["title"]]
    vals = sorted(r[0] for r in p.where("eur is not null").select("eur").collect())
    m = len(vals)
    for r in market.approx_price_quartiles(p).collect():
        ranks = [i for i, v in enumerate(vals) if v == r["value"]]
        assert ranks and min(abs(i - r["q"] * m) for i in ranks) <= 0.001 * m + 1


def test_numeric_columns_and_year_ticks(spark):
    p = _rows(spark, [_row(1, "A", 1.0, date="2001-01-01"), _row(1, "B", 2.0, date="2008-01-01")])
    assert market.numeric_columns(p) == list(market_sql_cols())
    ticks = [r.tick for r in market.year_ticks(market.avg_price_by_year(p)).collect()]
    assert ticks == [2001, 2004, 2007]


def market_sql_cols():
    return ("playerid", "gameid", "eur", "achievements_unlocked", "total_achievements")


def test_genre_reports_move_rows_before_counting_players(spark):
    p = _rows(spark, [_row(1, "A", 5.0, genres="['RPG']"), _row(1, "A", 5.0, genres=None), _row(1, "B", 5.0, genres=None),
                      _row(2, "A", 5.0, genres="A,B,A")])
    assert [tuple(r) for r in market.top_genre_diversity(p).collect()] == [(1, 2, ""), (2, 2, "A")]
    plan = market._player_genres(p, raw_tokens)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
