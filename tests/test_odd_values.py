"""Values that no single row may break a job with, and results that must not
depend on how a table is stored."""

from pyspark.sql import functions as F

from ludex.functions.genres import genre_list
from ludex.plans import features, metrics, users
from ludex.session import output_dir
from ludex.sources.tables import read_table


def test_ratings_that_are_no_json_object_or_no_number(spark):
    texts = {
        1: '{"10": {"rating": "99999999999999999999"}, "11": {"rating": 1e300}, "12": {"rating": 4, "genres": ["A", 3, null]}}',
        2: "{'10': {'rating': 5}}", 3: '{"10": {"rating": 5}} junk', 4: '{"10": {"rating": 5}}, {"11": {"rating": 5}}',
        5: None, 6: "[]", 7: '{"10": {"rating": " 5 "}}'}
    table = spark.createDataFrame([(i, f"u{i}", t) for i, t in texts.items()], "user_id long, username string, ratings string")
    rows = users.normalise_user_ratings(table).collect()
    assert sorted((r.user_id, r.gameid, r.rating, r.genres) for r in rows) == [(1, 12, 4, ["A"]), (7, 10, 5, [])]


def test_malformed_genre_literals_give_none(spark):
    texts = ["['A', \"B's\"]", "['a'] ['b']", "['a', 5]", "[]", "[a]", "['a',]", "Action", "['it\\'s']"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.g for r in table.select("i", genre_list("t").alias("g")).orderBy("i").collect()]
    assert got[:5] == [["a", "b's"], [], [], [], []] and got[6] == ["action"]


def test_split_and_sample_do_not_depend_on_files(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/purchases.parquet").repartition(5).write.parquet(str(tmp_path / "purchases.parquet"))
    for choose in (lambda p: features.assign_split(p, 7), lambda p: features.sample_rows(p, 500, 7)):
        one, five = (choose(read_table(spark, str(d), "purchases", with_row_key=True)) for d in (sf0001, tmp_path))
        assert one.exceptAll(five).count() == 0 == five.exceptAll(one).count()


def test_median_threshold_of_nothing_is_one_row(spark):
    none = spark.createDataFrame([], "label double, prediction double")
    assert [tuple(r) for r in metrics.median_threshold_accuracy(none).collect()] == [(0, None, None)]


def test_output_of_a_remote_folder_is_found_from_anywhere(spark, tmp_path, monkeypatch):
    here = output_dir(spark, "s3a://bucket/store")
    monkeypatch.chdir(tmp_path)
    assert output_dir(spark, "s3a://bucket/store") == here
