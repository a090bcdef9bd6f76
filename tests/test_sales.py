"""Sales reports against their plain-SQL statements."""

import datetime as dt
import re

import pytest

from ludex.plans import sales
from ludex.sources.tables import PURCHASE_TIMES
from tests.conftest import sf_dir
from tests.oracle import check

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_monthly_sales_matches_sql(spark, folder):
    check(sales.monthly_sales_job(spark, sf_dir(folder)), sales.MONTHLY_SALES_SQL, sf_dir(folder), ordered=True)


@FOLDERS
def test_also_owned_games_matches_sql(spark, folder):
    check(sales.also_owned_games_job(spark, sf_dir(folder)), sales.ALSO_OWNED_GAMES_SQL, sf_dir(folder))


@FOLDERS
def test_player_recommendations_match_sql(spark, folder):
    check(sales.player_recommendations_job(spark, sf_dir(folder)), sales.PLAYER_RECOMMENDATIONS_SQL, sf_dir(folder))


def test_monthly_sales_by_utc_month_in_any_session_zone(spark):
    def at(month, day, hour):
        return dt.datetime(2024, month, day, hour, tzinfo=dt.timezone.utc)

    rows = [(1, 7, 10, 2.0, at(1, 31, 23)), (1, 7, 10, 2.0, at(1, 31, 23)), (2, 7, None, None, at(4, 1, 0))]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [tuple(r) for r in sales.monthly_sales(spark.createDataFrame(rows, PURCHASE_TIMES)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(dt.date(2024, 1, 1), 1, 2.0, 1, 1), (dt.date(2024, 2, 1), 0, 0.0, 0, 0),
                   (dt.date(2024, 3, 1), 0, 0.0, 0, 0), (dt.date(2024, 4, 1), 1, 0.0, 1, 0)]
    assert sales.monthly_sales(spark.createDataFrame([], PURCHASE_TIMES)).collect() == []


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_of_games_are_not_shuffled_one_by_one(spark, sf0001):
    assert not re.search(r"hashpartitioning\(a#\d+L, b#", plan(sales.also_owned_games_job(spark, sf0001)))


def test_candidates_are_sent_to_players_in_one_row_a_game(spark, sf0001):
    assert not re.search(r"hashpartitioning\(playerid#\d+L, gameid#", plan(sales.player_recommendations_job(spark, sf0001)))


def test_players_are_dealt_out_by_the_number_of_purchases(spark):
    purchases = spark.range(120_000).selectExpr("id AS playerid", "id % 7 AS gameid")
    related = spark.createDataFrame([(1, 2, 0.5)], "gameid long, related_gameid long, similarity double")
    catalog = spark.createDataFrame([(2, "Two", 1)], "gameid long, title string, line_no long")
    got = sales.player_recommendations(purchases, related, catalog)
    assert re.search(r"hashpartitioning\(playerid#\d+L, 3\), REPARTITION", plan(got))
    assert got.count() == purchases.where("gameid = 1").count()


def test_recommendations_with_repeated_and_null_games_and_without_purchases(spark):
    related = spark.createDataFrame([(10, 20, 0.5), (10, 30, 0.25), (20, 30, 0.25), (20, 10, 0.5)],
                                    "gameid long, related_gameid long, similarity double")
    catalog = spark.createDataFrame([(30, None, 1), (30, "Later", 2), (20, "Two", 3)], "gameid long, title string, line_no long")
    rows = [(1, 10), (1, 10), (1, 20), (1, None), (2, None), (3, 10), (4, 99)]
    purchases = spark.createDataFrame(rows, "playerid long, gameid long")
    got = sales.player_recommendations(purchases, related, catalog)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 30, None, 0.5, 10), (3, 1, 20, "Two", 0.5, 10), (3, 2, 30, None, 0.25, 10)]
    assert sales.player_recommendations(purchases.limit(0), related, catalog).collect() == []


def test_pairs_are_dealt_out_by_the_number_of_purchases(spark):
    purchases = spark.range(120_000).selectExpr("id div 2 AS playerid", "id % 5 AS gameid")
    catalog = spark.createDataFrame([(2, "Two", 1)], "gameid long, title string, line_no long")
    assert re.search(r"hashpartitioning\(a#\d+L, 3\), REPARTITION", plan(sales.also_owned_games(purchases, catalog)))


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_best_related_games_of_players_with_many_games(spark, limit):
    """Few players share more than one game here, so ties and single players decide nearly every place."""
    owned = {(p, g) for p in range(12) for g in range(40) if (p * 7 + g * g) % 5 < 2 or g == p}
    titles = {g: f"Game {g}" for g in range(40) if g % 6}
    rows = [*owned, *list(owned)[:50], (3, None), (99, None)]
    owners = {g: {p for p, x in owned if x == g} for g in range(40)}
    expected = set()
    for g in owners:
        near = [(-len(owners[g] & owners[r]) / len(owners[g] | owners[r]), -len(owners[g] & owners[r]), r)
                for r in titles if r != g and owners[g] & owners[r]]
        expected |= {(g, k, r, titles[r], -n, -s) for k, (s, n, r) in enumerate(sorted(near)[:limit], 1)}
    got = sales.also_owned_games(spark.createDataFrame(rows, "playerid long, gameid long"),
                                 spark.createDataFrame([(g, t, g) for g, t in titles.items()], "gameid long, title string, line_no long"), limit)
    assert set(map(tuple, got.collect())) == expected


def test_no_purchases_have_no_related_games(spark):
    catalog = spark.createDataFrame([(2, "Two", 1)], "gameid long, title string, line_no long")
    assert sales.also_owned_games(spark.createDataFrame([], "playerid long, gameid long"), catalog).collect() == []
