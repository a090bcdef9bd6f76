"""Charts, retention, feed health and comparable games against their plain-SQL statements."""

import pytest

from ludex.plans import charts, comparables, feed_health
from tests.conftest import sf_dir
from tests.oracle import check

REPORTS = [(charts.weekly_charts_job, charts.WEEKLY_CHARTS_SQL), (charts.player_retention_job, charts.PLAYER_RETENTION_SQL),
           (feed_health.feed_health_job, feed_health.FEED_HEALTH_SQL), (comparables.comparable_games_job, comparables.COMPARABLE_GAMES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", REPORTS, ids=[job.__name__ for job, _ in REPORTS])
def test_report_matches_sql(spark, job, sql, folder):
    assert check(job(spark, sf_dir(folder)), sql, sf_dir(folder))


def test_weeks_and_months_are_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for job, sql in REPORTS[:3]:
            check(job(spark, sf_dir("sf0.001")), sql, sf_dir("sf0.001"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_comparable_games_compare_sets_of_genres(spark):
    """A game more with the same genres adds no row to compare; pairs of requests and games would."""
    catalog = spark.createDataFrame([(i, i, f"game {i}", "['A', 'B']" if i % 2 else "['a']", 1.0 + i) for i in range(60)],
                                    "gameid long, line_no long, title string, genres string, eur double")
    requests = spark.createDataFrame([(1, "B,A"), (2, "a"), (3, "C")], "request_id long, genres string")
    purchases = spark.createDataFrame([(7, 59), (7, 58), (8, 58)], "playerid long, gameid long")
    found = comparables.comparable_games(requests, catalog, purchases)
    assert "genre#" not in found._jdf.queryExecution().toString()
    rows = sorted((r.request_id, r["rank"], r.gameid, r.similarity) for r in found.collect())
    odd, even = [59, *range(1, 19, 2)], [58, *range(0, 18, 2)]
    assert rows == [(k, i + 1, g, 1.0) for k, own in ((1, odd), (2, even)) for i, g in enumerate(own)]
