"""Physical plans of the reports: pruned scans, no Cartesian products, no
Python in the report plans."""

import pytest

from ludex.plans import market

REPORTS = {
    "top_games_by_players": (market.top_games_by_players_job, {"playerid", "title"}),
    "top_developers": (market.top_developers_job, {"playerid", "title", "developers"}),
    "players_per_country": (market.players_per_country_job, {"playerid", "country"}),
    "top_spenders": (market.top_spenders_job, {"playerid", "title", "eur", "release_date"}),
    "games_per_year": (market.games_per_year_job, {"gameid", "release_date"}),
    "price_vs_popularity_by_genre": (market.price_vs_popularity_by_genre_job, {"playerid", "genres", "eur"}),
    "top_genre_diversity": (market.top_genre_diversity_job, {"playerid", "genres"}),
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_plan(spark, sf001, name):
    job, columns = REPORTS[name]
    plan = _plan(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if "ReadSchema: struct<" in line:
            schema = line.split("ReadSchema: struct<", 1)[1].rsplit(">", 1)[0]
            read = {part.split(":")[0] for part in schema.split(",")}
            assert read <= columns, (name, read)


def test_filter_reaches_scan(spark, sf001):
    plan = _plan(market.players_per_country_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(country)]" in plan


@pytest.mark.parametrize("report", [market.top_games_by_players, market.top_spenders, market.top_genre_diversity,
                                    market.genre_combo_stats, market.games_per_year])
def test_results_do_not_depend_on_partitioning(spark, sf001, report):
    from ludex.sources.tables import read_table
    p = read_table(spark, sf001, "purchases")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts, shuffle in ((1, "1"), (7, "3"), (13, "17")):
            spark.conf.set("spark.sql.shuffle.partitions", shuffle)
            results.append([tuple(r) for r in report(p.repartition(parts)).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # sums of doubles may differ in the last bits with the summation order
    from tests.oracle import rows_match
    for other in results[1:]:
        ok, msg = rows_match(results[0], other, ordered=True, tol=1e-9)
        assert ok, msg
