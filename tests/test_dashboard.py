"""The developer dashboard's panels against the reports they show."""

from ludex.plans import dashboard, market
from ludex.sources.tables import PURCHASES, read_table
from tests.conftest import sf_dir

REPORTS = {"genre_price_popularity": market.price_vs_popularity_by_genre, "developers": market.top_developers,
           "countries": market.players_per_country, "expensive_games": market.top_expensive_games,
           "most_played": market.top_games_by_players, "profitable_games": market.top_profitable_games}


def rows(df):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.orderBy("rank").collect()]


def written(spark, monkeypatch, folder) -> dict:
    """The rows of every panel as it is written, and whether it goes through the kept purchases for them."""
    found = {}

    def keep(df, table_dir, publish_as):
        plan = df._jdf.queryExecution().executedPlan().toString()
        found[publish_as.removeprefix("dashboard_")] = rows(df), "InMemoryTableScan" in plan
        return df

    monkeypatch.setattr(dashboard, "replace_table", keep)
    counts = {r["panel"]: r["rows"] for r in dashboard.developer_dashboard(spark, folder, "unused").collect()}
    assert counts == {panel: len(found[panel][0]) for panel in dashboard.PANELS}
    return found


def test_panels_are_the_reports(spark, monkeypatch):
    p = read_table(spark, sf_dir("odd"), "purchases")
    assert {k: v[0] for k, v in written(spark, monkeypatch, sf_dir("odd")).items()} == {k: rows(f(p)) for k, f in REPORTS.items()}


def test_title_panels_do_not_go_through_the_purchases_again(spark, monkeypatch, sf0001):
    found = written(spark, monkeypatch, sf0001)
    assert {panel for panel in found if found[panel][1]} == {"genre_price_popularity", "developers", "countries"}


def test_panels_with_null_and_repeated_rows_and_without_any(spark, monkeypatch, tmp_path):
    some = [(1, None, None, None, None, None, None, None, None, None), (1, "Italy", 5, "Five", "A", "['RPG']", None, None, None, None),
            (2, "Italy", 5, "Five", "A", "['RPG']", 2.0, None, None, None), (2, "Italy", 5, "Five", "A", "['RPG']", 2.0, None, None, None)]
    for name, data in (("some", some), ("none", [])):
        p = spark.createDataFrame(data, PURCHASES)
        p.write.parquet(str(tmp_path / name / "purchases.parquet"))
        found = written(spark, monkeypatch, str(tmp_path / name))
        assert {k: v[0] for k, v in found.items()} == {k: rows(f(p)) for k, f in REPORTS.items()}
        assert found["most_played"][0] == ([(1, "Five", 2)] if data else [])
