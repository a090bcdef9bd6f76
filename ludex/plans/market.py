"""Market reports over the purchases table.

Every report is one aggregation plus a top-k.  Group keys are filtered to
non-null first, distinct counts rely on Spark's two-level distinct
aggregation (dedupe on (key, player) first, then count), which spreads a hot
title over many tasks, and top-k lists end in a unique key so that results
are deterministic.

Reports that need the row behind a per-player maximum (dearest game, latest
release, best achievement) take the top players first and join only their
rows back: every player contributes at least one candidate row, so the first
n candidates always come from the first n players.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludex.functions.dates import release_day, release_year
from ludex.functions.genres import genre_combo, genre_list, raw_tokens
from ludex.functions.prices import compact_count
from ludex.operators.ranking import rows_of_keys, top_n
from ludex.sources.tables import read_table



def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df``, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


# ---------------------------------------------------------------- describe

def summary_statistics(p: DataFrame) -> DataFrame:
    """count, mean, sample std, min and max of every numeric column.

    Moments of 17-digit player ids lose most of their digits when taken on
    raw doubles, so a first small aggregation finds each column's minimum and
    the moments are taken on exact differences from it (a shift leaves the
    standard deviation unchanged and is added back to the mean).
    """
    cols = numeric_columns(p)
    pivots = p.agg(*[F.min(c).alias(f"{c}__min") for c in cols])
    shifted = p.select(*cols).crossJoin(F.broadcast(pivots))
    aggs = []
    for c in cols:
        d = (F.col(c) - F.col(f"{c}__min")).cast("double")
        aggs += [F.count(c).alias(f"{c}__count"),
                 (F.first(f"{c}__min").cast("double") + F.avg(d)).alias(f"{c}__mean"),
                 F.stddev_samp(d).alias(f"{c}__std"),
                 F.first(f"{c}__min").cast("double").alias(f"{c}__lo"),
                 F.max(c).cast("double").alias(f"{c}__max")]
    wide = shifted.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"{c}__count").alias("count"),
                              F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
                              F.col(f"{c}__lo").alias("min"), F.col(f"{c}__max").alias("max"))
                     for c in cols])
    long = wide.select(F.inline(rows))
    return long.select("column", "count", *[F.round(c, 2).alias(c) for c in ("mean", "std", "min", "max")])


# ---------------------------------------------------------------- titles

def _title_players(p: DataFrame) -> DataFrame:
    return p.where(F.col("title").isNotNull()).groupBy("title") \
        .agg(F.countDistinct("playerid").alias("players"))


def top_games_by_players(p: DataFrame, n: int = 20) -> DataFrame:
    """The n titles with most distinct players."""
    t = top_n(_title_players(p), n, [F.desc("players"), F.asc("title")])
    return t.select("rank", "title", "players")


def player_count_labels(p: DataFrame, n: int = 20) -> DataFrame:
    """Display labels (1.5K, 2.0M) of the player counts of the most played titles."""
    t = top_n(_title_players(p), n, [F.desc("players"), F.asc("title")], rank_col=None)
    return t.select("title", "players", compact_count(F.col("players")).alias("label"))


def approx_top_games_by_players(p: DataFrame, n: int = 20, rsd: float = 0.01) -> DataFrame:
    """Most played titles by HyperLogLog++ distinct-player estimates.

    Each partition keeps one fixed-size sketch per title, so the shuffle is
    independent of the number of players; ``rsd`` 0.01 keeps estimates well
    inside 5 percent of the exact count.
    """
    est = p.where(F.col("title").isNotNull()).groupBy("title") \
        .agg(F.approx_count_distinct("playerid", rsd).alias("players_est"))
    return top_n(est, n, [F.desc("players_est"), F.asc("title")]).select("rank", "title", "players_est")


def top_games_by_achievement_rate(p: DataFrame, min_players: int = 1000, n: int = 10) -> DataFrame:
    """Among titles with at least ``min_players`` players, the n with the highest
    mean completion percentage.  Qualification and mean share one aggregation."""
    pct = F.when(F.col("total_achievements") != 0,
                 F.lit(100.0) * F.col("achievements_unlocked") / F.col("total_achievements"))
    g = p.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.countDistinct("playerid").alias("players"), F.avg(pct).alias("achievement_pct"))
    g = g.where(F.col("players") >= min_players)
    return top_n(g, n, [F.desc_nulls_last("achievement_pct"), F.asc("title")]) \
        .select("rank", "title", "achievement_pct")


def _title_price_stats(p: DataFrame) -> DataFrame:
    return p.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.countDistinct("playerid").alias("unique_players"), F.avg("eur").alias("avg_price"),
        F.max("eur").alias("max_price"))


def top_profitable_games(p: DataFrame, n: int = 20, stats: DataFrame | None = None) -> DataFrame:
    """The n titles with highest distinct players times mean price."""
    s = (stats if stats is not None else _title_price_stats(p)) \
        .withColumn("profitability", F.col("unique_players") * F.col("avg_price"))
    return top_n(s, n, [F.desc_nulls_last("profitability"), F.asc("title")]) \
        .select("rank", "title", "unique_players", "avg_price", "profitability")


def top_expensive_games(p: DataFrame, n: int = 20, stats: DataFrame | None = None) -> DataFrame:
    """The n titles with the highest recorded price."""
    s = stats if stats is not None else p.where(F.col("title").isNotNull()).groupBy("title") \
        .agg(F.max("eur").alias("max_price"))
    return top_n(s, n, [F.desc_nulls_last("max_price"), F.asc("title")]).select("rank", "title", "max_price")


# ---------------------------------------------------------------- groups

def top_developers(p: DataFrame, n: int = 10) -> DataFrame:
    """The n developer groups reaching most players, with their distinct titles."""
    g = p.where(F.col("developers").isNotNull()).groupBy("developers").agg(
        F.countDistinct("playerid").alias("players"), F.countDistinct("title").alias("titles"))
    return top_n(g, n, [F.desc("players"), F.asc("developers")]).select("rank", "developers", "players", "titles")


def players_per_country(p: DataFrame, n: int = 10) -> DataFrame:
    """The n countries with most distinct players."""
    g = p.where(F.col("country").isNotNull()).groupBy("country") \
        .agg(F.countDistinct("playerid").alias("players"))
    return top_n(g, n, [F.desc("players"), F.asc("country")]).select("rank", "country", "players")


# ---------------------------------------------------------------- genres

def _player_genres(p: DataFrame, tokens) -> DataFrame:
    """One row per player with the distinct ``tokens`` of all their genres texts.

    The rows of a player are brought together before anything is counted: most
    players have a text only once, so counting first would hold nearly all rows
    in memory and save nothing."""
    texts = p.select("playerid", F.coalesce("genres", F.lit("")).alias("genres")).repartition("playerid") \
        .groupBy("playerid").agg(F.collect_set("genres").alias("texts"))
    return texts.select("playerid", F.array_distinct(F.flatten(F.transform("texts", lambda t: tokens(t)))).alias("found"))


def players_per_genre(p: DataFrame, n: int = 25) -> DataFrame:
    """The n raw genre tokens with most distinct players."""
    tok = _player_genres(p, raw_tokens).select("playerid", F.explode("found").alias("genre")).where(F.col("genre") != "")
    g = tok.groupBy("genre").agg(F.count("playerid").alias("players"))
    return top_n(g, n, [F.desc("players"), F.asc("genre")]).select("rank", "genre", "players")


def price_vs_popularity_by_genre(p: DataFrame, n: int = 20) -> DataFrame:
    """Mean price and distinct players of the n cleaned genres with most players.

    Prices are summed per genres text before the explode; the mean is rebuilt
    from those sums.
    """
    players = _player_genres(p, genre_list).select("playerid", F.explode("found").alias("genre")) \
        .groupBy("genre").agg(F.count("playerid").alias("total_players"))
    texts = p.groupBy("genres").agg(F.sum("eur").alias("s"), F.count("eur").alias("c"))
    prices = texts.select("s", "c", F.explode(F.array_distinct(genre_list("genres"))).alias("genre")) \
        .groupBy("genre").agg(F.try_divide(F.sum("s"), F.sum("c")).alias("avg_price"))
    return top_n(players.join(prices, "genre"), n, [F.desc("total_players"), F.asc("genre")]) \
        .select("rank", "genre", "avg_price", "total_players")


def genre_combo_stats(p: DataFrame, min_rows: int = 10, n: int = 20) -> DataFrame:
    """Genre combinations with at least ``min_rows`` rows: the n with most players."""
    g = p.withColumn("genre_combo", genre_combo(genre_list("genres"))).groupBy("genre_combo").agg(
        F.count(F.lit(1)).alias("num_rows"), F.countDistinct("playerid").alias("total_players"),
        F.avg("eur").alias("avg_price"))
    g = g.where(F.col("num_rows") >= min_rows)
    return top_n(g, n, [F.desc("total_players"), F.asc("genre_combo")]) \
        .select("rank", "genre_combo", "avg_price", "total_players", "num_rows")


def top_genre_diversity(p: DataFrame, n: int = 20) -> DataFrame:
    """The n players with most distinct raw genre tokens, with their most
    frequent token (ties to the smallest), which only their rows are searched for."""
    sizes = _player_genres(p, raw_tokens).select("playerid", F.size("found").cast("long").alias("num_genres"))
    best = top_n(sizes, n, [F.desc("num_genres"), F.asc("playerid")], rank_col=None)
    tok = rows_of_keys(p.select("playerid", "genres"), best, "playerid") \
        .select("playerid", "num_genres", F.explode(raw_tokens("genres")).alias("token"))
    per = tok.groupBy("playerid", "num_genres", "token").agg(F.count(F.lit(1)).alias("c"))
    return per.groupBy("playerid", "num_genres").agg(
        F.min_by("token", F.struct((-F.col("c")).alias("nc"), F.col("token"))).alias("favorite_genre")) \
        .orderBy(F.desc("num_genres"), F.asc("playerid")).select("playerid", "num_genres", "favorite_genre")


# ---------------------------------------------------------------- players

def _candidates(p: DataFrame, best_players: DataFrame, match, order, n: int) -> DataFrame:
    rows = rows_of_keys(p, best_players, "playerid").where(match)
    return rows.orderBy(*order).limit(n)


def top_players_by_games(p: DataFrame, n: int = 20) -> DataFrame:
    """The n players with most purchase rows and the title and year of their
    most recently released game (one row per tied latest row)."""
    d = p.withColumn("day", release_day("release_date"))
    agg = d.groupBy("playerid").agg(F.count("title").alias("total_games"), F.max("day").alias("latest"))
    best = top_n(agg, n, [F.desc("total_games"), F.asc("playerid")], rank_col=None)
    out = _candidates(d.select("playerid", "title", "day"), best, F.col("day").eqNullSafe(F.col("latest")),
                      [F.desc("total_games"), F.asc("playerid"), F.asc_nulls_last("title")], n)
    return out.select("playerid", F.col("title").alias("most_recent_title"),
                      F.year("latest").alias("most_recent_year"), "total_games")


def top_spenders(p: DataFrame, n: int = 20) -> DataFrame:
    """The n players with highest total spend, with their dearest game(s)."""
    agg = p.groupBy("playerid").agg(F.coalesce(F.sum("eur"), F.lit(0.0)).alias("total_spent"),
                                    F.max("eur").alias("dearest"))
    best = top_n(agg, n, [F.desc("total_spent"), F.asc("playerid")], rank_col=None)
    out = _candidates(p.select("playerid", "title", "eur", "release_date"), best,
                      F.col("eur").eqNullSafe(F.col("dearest")),
                      [F.desc("total_spent"), F.asc("playerid"), F.asc_nulls_last("title")], n)
    return out.select("playerid", F.col("title").alias("most_expensive_title"),
                      release_year("release_date").alias("most_expensive_year"),
                      F.col("dearest").alias("most_expensive_game_cost"), "total_spent")


def top_avg_spenders(p: DataFrame, n: int = 20) -> DataFrame:
    """The n players with the highest mean price over paid games, with their
    dearest paid game(s)."""
    paid = p.where(F.col("eur") > 0).select("playerid", "title", "eur", "release_date")
    agg = paid.groupBy("playerid").agg(F.avg("eur").alias("avg_spent"), F.max("eur").alias("dearest"))
    best = top_n(agg, n, [F.desc("avg_spent"), F.asc("playerid")], rank_col=None)
    out = _candidates(paid, best, F.col("eur") == F.col("dearest"),
                      [F.desc("avg_spent"), F.asc("playerid"), F.asc_nulls_last("title")], n)
    return out.select("playerid", F.col("title").alias("most_expensive_title"),
                      release_year("release_date").alias("most_expensive_year"),
                      F.col("dearest").alias("most_expensive_game_cost"), "avg_spent")


def top_achievement_players(p: DataFrame, n: int = 20) -> DataFrame:
    """The n players with the highest mean achievements unlocked, with the
    title of their best game (ties to the smallest title)."""
    ach = F.col("achievements_unlocked")
    agg = p.groupBy("playerid").agg(F.avg(ach).alias("avg_achievements"),
                                    F.coalesce(F.sum(ach), F.lit(0)).cast("long").alias("total_achievements_unlocked"),
                                    F.max(ach).alias("max_achievements_in_game"))
    best = top_n(agg, n, [F.desc_nulls_last("avg_achievements"), F.asc("playerid")], rank_col=None)
    rows = rows_of_keys(p.select("playerid", "title", "achievements_unlocked"),
                        best.select("playerid", "max_achievements_in_game"), "playerid") \
        .where(ach == F.col("max_achievements_in_game"))
    best_title = rows.groupBy("playerid").agg(F.min("title").alias("game_with_most_achievements"))
    out = best.join(best_title, "playerid", "left")
    return out.orderBy(F.desc_nulls_last("avg_achievements"), F.asc("playerid")).select(
        "playerid", "game_with_most_achievements", "max_achievements_in_game", "avg_achievements",
        "total_achievements_unlocked")


# ---------------------------------------------------------------- years

def games_per_year(p: DataFrame) -> DataFrame:
    """Distinct games released per year, with every year between the first
    and the last present (0 when none).  A game keeps its smallest
    release_date text."""
    kept = p.where(F.col("gameid").isNotNull() & F.col("release_date").isNotNull()) \
        .groupBy("gameid").agg(F.min("release_date").alias("release_date"))
    years = kept.select(release_year("release_date").alias("year")).where(F.col("year").isNotNull())
    counts = years.groupBy("year").agg(F.count(F.lit(1)).alias("games"))
    span = counts.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).where(F.col("lo").isNotNull())
    spine = span.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    return spine.join(counts, "year", "left") \
        .select(F.col("year").cast("int").alias("year"), F.coalesce("games", F.lit(0)).cast("long").alias("games")) \
        .orderBy("year")


def avg_price_by_year(p: DataFrame) -> DataFrame:
    """Mean price of purchase rows per release year."""
    y = p.select(release_year("release_date").alias("release_year"), "eur").where(F.col("release_year").isNotNull())
    return y.groupBy("release_year").agg(F.avg("eur").alias("avg_price")).orderBy("release_year")


def year_ticks(by_year: DataFrame, step: int = 3, col: str = "release_year") -> DataFrame:
    """Axis ticks for a per-year chart: every ``step``-th year from the
    first year to the last."""
    span = by_year.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).where(F.col("lo").isNotNull())
    return span.select(F.explode(F.sequence("lo", "hi", F.lit(step))).alias("tick"))


def price_year_correlation(p: DataFrame) -> DataFrame:
    """Pearson correlation matrix of release year and price (2 x 2, long)."""
    u = p.select(release_year("release_date").cast("double").alias("y"), "eur") \
        .where(F.col("y").isNotNull() & F.col("eur").isNotNull())
    s = u.agg(F.count(F.lit(1)).alias("n"), F.var_pop("y").alias("vy"), F.var_pop("eur").alias("ve"),
              F.corr("y", "eur").alias("c"))
    ok = (F.col("n") >= 2) & (F.col("vy") > 0) & (F.col("ve") > 0)
    one = F.when(ok, F.lit(1.0))
    off = F.when(ok, F.col("c"))
    cells = F.array(
        F.struct(F.lit("release_year").alias("var_a"), F.lit("release_year").alias("var_b"), one.alias("corr")),
        F.struct(F.lit("release_year").alias("var_a"), F.lit("eur").alias("var_b"), off.alias("corr")),
        F.struct(F.lit("eur").alias("var_a"), F.lit("release_year").alias("var_b"), off.alias("corr")),
        F.struct(F.lit("eur").alias("var_a"), F.lit("eur").alias("var_b"), one.alias("corr")))
    return s.select(F.inline(cells))


def genre_price_trend(p: DataFrame) -> DataFrame:
    """Mean price per cleaned genre and release year, with row counts: the
    price-over-time chart split by genre.  Rows are pre-aggregated per
    (genres text, release_date text) before the genre list is exploded; a
    genre repeated inside one row counts once for that row."""
    pre = p.groupBy("genres", "release_date").agg(F.sum("eur").alias("s"), F.count("eur").alias("c"),
                                                  F.count(F.lit(1)).alias("n"))
    y = pre.select(release_year("release_date").alias("release_year"), "s", "c", "n",
                   F.explode(F.array_distinct(genre_list("genres"))).alias("genre")) \
        .where(F.col("release_year").isNotNull())
    return y.groupBy("genre", "release_year").agg(
        F.try_divide(F.sum("s"), F.sum("c")).alias("avg_price"), F.sum("n").alias("num_rows")) \
        .orderBy("genre", "release_year")


def approx_price_quartiles(p: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles and median (rank error about 1/accuracy).

    Each partition builds a fixed-size quantile summary, so the cost does not
    depend on the number of distinct prices.
    """
    qs = [0.25, 0.5, 0.75]
    s = p.agg(F.percentile_approx("eur", [float(q) for q in qs], accuracy).alias("v"))
    cells = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    return s.where(F.col("v").isNotNull()).select(F.inline(cells)).select("q", "value")


# ---------------------------------------------------------------- jobs

def summary_statistics_job(spark, data_dir):
    return summary_statistics(_purchases(spark, data_dir))


def top_games_by_players_job(spark, data_dir):
    return top_games_by_players(_purchases(spark, data_dir))


def player_count_labels_job(spark, data_dir):
    return player_count_labels(_purchases(spark, data_dir))


def approx_top_games_by_players_job(spark, data_dir):
    return approx_top_games_by_players(_purchases(spark, data_dir))


def top_games_by_achievement_rate_job(spark, data_dir):
    return top_games_by_achievement_rate(_purchases(spark, data_dir))


def top_profitable_games_job(spark, data_dir):
    return top_profitable_games(_purchases(spark, data_dir))


def top_expensive_games_job(spark, data_dir):
    return top_expensive_games(_purchases(spark, data_dir))


def top_developers_job(spark, data_dir):
    return top_developers(_purchases(spark, data_dir))


def players_per_country_job(spark, data_dir):
    return players_per_country(_purchases(spark, data_dir))


def players_per_genre_job(spark, data_dir):
    return players_per_genre(_purchases(spark, data_dir))


def price_vs_popularity_by_genre_job(spark, data_dir):
    return price_vs_popularity_by_genre(_purchases(spark, data_dir))


def genre_combo_stats_job(spark, data_dir):
    return genre_combo_stats(_purchases(spark, data_dir))


def top_genre_diversity_job(spark, data_dir):
    return top_genre_diversity(_purchases(spark, data_dir))


def top_players_by_games_job(spark, data_dir):
    return top_players_by_games(_purchases(spark, data_dir))


def top_spenders_job(spark, data_dir):
    return top_spenders(_purchases(spark, data_dir))


def top_avg_spenders_job(spark, data_dir):
    return top_avg_spenders(_purchases(spark, data_dir))


def top_achievement_players_job(spark, data_dir):
    return top_achievement_players(_purchases(spark, data_dir))


def games_per_year_job(spark, data_dir):
    return games_per_year(_purchases(spark, data_dir))


def avg_price_by_year_job(spark, data_dir):
    return avg_price_by_year(_purchases(spark, data_dir))


def price_year_correlation_job(spark, data_dir):
    return price_year_correlation(_purchases(spark, data_dir))


def genre_price_trend_job(spark, data_dir):
    return genre_price_trend(_purchases(spark, data_dir))


def approx_price_quartiles_job(spark, data_dir):
    return approx_price_quartiles(_purchases(spark, data_dir))
