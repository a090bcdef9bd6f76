"""Checked readers, CSV exports and purchases ingestion."""

import os

import pytest
from pyspark.sql import functions as F

from ludex.plans import catalog as C
from ludex.plans import ingest
from ludex.sources import sinks
from ludex.sources.tables import SchemaMismatch, read_purchases_csv, read_table

HEADER = ("playerid,country,gameid,title,developers,genres,eur,release_date,"
          "achievements_unlocked,total_achievements")


def test_csv_export_reads_with_fixed_schema(spark, tmp_path):
    path = tmp_path / "p.csv"
    path.write_text(HEADER + "\n"
                    "1,France,10,A,Dev,\"['Action', 'RPG']\",9.99,2019-05-14,3,10\n"
                    "2,,,B,,,,,,\n")
    df = read_purchases_csv(spark, str(path))
    rows = df.orderBy("playerid").collect()
    assert df.schema["eur"].dataType.simpleString() == "double"
    assert rows[0].genres == "['Action', 'RPG']" and rows[0].eur == 9.99
    assert rows[1].country is None and rows[1].gameid is None and rows[1].eur is None


def test_csv_missing_column_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("playerid,title\n1,A\n")
    with pytest.raises(SchemaMismatch):
        read_purchases_csv(spark, str(path))


def test_wrong_type_fails_before_reading(spark, tmp_path):
    spark.createDataFrame([("x", "y")], "playerid string, title string").write.parquet(
        str(tmp_path / "purchases.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "purchases")


def test_users_without_optional_columns_get_defaults(spark, tmp_path):
    spark.createDataFrame([(1, "a")], "user_id long, username string").write.parquet(
        str(tmp_path / "users.parquet"))
    row = read_table(spark, str(tmp_path), "users").first()
    assert (row.genres, row.ratings, row.library) == ("", "{}", "[]")


def test_ingest_purchases_quarantines_and_derives(spark, sf0001, tmp_path):
    out = ingest.ingest_purchases(spark, sf0001, str(tmp_path / "curated"))
    raw = read_table(spark, sf0001, "purchases")
    assert out.count() == raw.where("playerid is not null").count()
    q = spark.read.parquet(str(tmp_path / "curated" / "purchases_quarantine"))
    assert q.count() == raw.where("playerid is null").count()
    bad = out.where((F.col("total_achievements") == 0) & F.col("achievement_pct").isNotNull()).count()
    assert bad == 0
    assert out.where(F.col("release_day").isNotNull() & (F.year("release_day") != F.col("release_year"))).count() == 0


def test_games_dimension_keeps_first_listing(spark):
    cat = spark.createDataFrame(
        [(1, " Game ", None, "['RPG']", None, 1.0, " ", "h.jpg", 5),
         (1, "Other", None, "['X']", None, 2.0, "i.jpg", None, 9),
         (2, None, None, None, "May 4, 2019", None, None, None, 3)],
        "gameid long, title string, developers string, genres string, release_date string, eur double, "
        "img string, header_image string, line_no long")
    got = {r.gameid: r for r in C.games_dimension(cat).collect()}
    assert got[1].title == " Game " and got[1].name_key == "game" and got[1].image_url == "h.jpg"
    assert got[1].genre_tokens == ["RPG"] and got[1].line_no == 5
    assert got[2].name_key is None and got[2].genre_tokens == [] and str(got[2].release_day) == "2019-05-04"
    assert got[2].image_url == ""


def test_library_names_no_data_folder():
    root = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "ludex")
    for folder, _, files in os.walk(root):
        for name in files:
            if name.endswith(".py"):
                with open(os.path.join(folder, name)) as fh:
                    assert "testdata" not in fh.read(), name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_developer_catalog_coverage_matches_sql(spark, folder):
    from tests.conftest import sf_dir
    from tests.oracle import check
    data = sf_dir(folder)
    check(C.developer_catalog_coverage_job(spark, data), C.DEVELOPER_CATALOG_COVERAGE_SQL, data, ordered=True)


def test_published_table_shows_the_newest_run_once(spark, tmp_path):
    for rows in ([(1,), (2,)], [(3,), (4,), (5,)]):
        sinks.replace_table(spark.createDataFrame(rows, "a int"), str(tmp_path / "t`x"), publish_as="numbers")
        assert sorted(spark.table(sinks.published_name(spark, "numbers")).collect()) == rows
