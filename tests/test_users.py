"""User-state jobs against plain-Python statements of their rules."""

from collections import defaultdict

from pyspark.sql import functions as F

from ludex.plans import users as U
from ludex.sources.tables import read_table
import pytest

from tests import brute
from tests.conftest import sf_dir

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_normalise_user_ratings_matches_python(spark, folder):
    sf001 = sf_dir(folder)
    got = {(r.username, r.gameid): (r.rating, list(r.genres))
           for r in U.normalise_user_ratings(read_table(spark, sf001, "users")).collect()}
    want = {}
    for u in brute.load(sf001, "users"):
        for g, r, genres in brute.rating_entries(u["ratings"]):
            want[(u["username"], g)] = (r, genres)
    assert got == want


def test_rating_entry_edge_cases(spark):
    # made-up stored ratings for the test
    rows = [(1, "a", None, '{"10": {"rating": 4.5, "genres": ["X"]}, "11": {"rating": "4"}, '
                           '"12": {"rating": "4.5"}, "x": {"rating": 1}, "10": {"rating": 2}}', None),
            (2, "b", None, "oops", None), (3, "c", None, None, None)]
    df = spark.createDataFrame(rows, "user_id long, username string, genres string, ratings string, library string")
    got = sorted((r.gameid, r.rating, list(r.genres), r.pos) for r in U.stored_rating_entries(df).collect())
    assert got == [(10, 2, [], 0), (11, 4, [], 1)]


@FOLDERS
def test_user_library_matches_python(spark, folder):
    sf001 = sf_dir(folder)
    got = sorted(tuple(r) for r in U.user_library(read_table(spark, sf001, "users"),
                                                   read_table(spark, sf001, "catalog")).collect())
    cat = brute.first_listing(brute.load(sf001, "catalog"))
    want = []
    for u in brute.load(sf001, "users"):
        for pos, g in brute.library_ints(u["library"]):
            if g in cat:
                c = cat[g]
                img = (c["img"] or "").strip() or (c["header_image"] or "").strip() or ""
                want.append((u["username"], pos, g, c["title"], img))
    assert got == sorted(want)


@FOLDERS
def test_upsert_ratings_batch_matches_python(spark, folder):
    sf001 = sf_dir(folder)
    users = read_table(spark, sf001, "users")
    table, bad = U.upsert_ratings(users, read_table(spark, sf001, "rating_events"),
                                  read_table(spark, sf001, "catalog"))
    got = {(r.username, r.gameid): (r.rating, list(r.genres), r.updated_at) for r in table.collect()}
    names = {u["username"] for u in brute.load(sf001, "users")}
    cat = brute.first_listing(brute.load(sf001, "catalog"))
    state = {}
    for u in brute.load(sf001, "users"):
        for g, r, genres in brute.rating_entries(u["ratings"]):
            state[(u["username"], g)] = (r, genres, None, None)
    seen, best = set(), {}
    for e in brute.load(sf001, "rating_events"):
        if e["event_id"] in seen:
            continue
        seen.add(e["event_id"])
        if e["username"] not in names or e["rating"] is None or not 1 <= e["rating"] <= 5:
            continue
        k = (e["username"], e["gameid"])
        if k not in best or (e["event_time"], e["event_id"]) > best[k][0]:
            best[k] = ((e["event_time"], e["event_id"]), e["rating"])
    for k, ((t, _), r) in best.items():
        g = brute.clean_tokens(cat[k[1]]["genres"]) if k[1] in cat else []
        state[k] = (r, g, t, None)
    want = {k: (v[0], v[1], v[2]) for k, v in state.items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and got[k][1] == want[k][1]
        assert (got[k][2] is None) == (want[k][2] is None)
        if want[k][2] is not None:
            assert got[k][2].replace(tzinfo=None) == want[k][2].replace(tzinfo=None)
    assert bad.where(F.col("reason").isNull()).count() == 0


@FOLDERS
def test_append_library_matches_python(spark, folder):
    sf001 = sf_dir(folder)
    got = sorted((r.username, r.pos, r.gameid) for r in
                 U.append_library(read_table(spark, sf001, "users"), read_table(spark, sf001, "library_adds")).collect())
    names = {u["username"] for u in brute.load(sf001, "users")}
    libs = defaultdict(list)
    for u in brute.load(sf001, "users"):
        libs[u["username"]] = [g for _, g in brute.library_ints(u["library"])]
    seen, events = set(), []
    for e in brute.load(sf001, "library_adds"):
        if e["event_id"] not in seen and e["username"] in names:
            seen.add(e["event_id"])
            events.append(e)
    for e in sorted(events, key=lambda e: (e["event_time"], e["event_id"])):
        if e["gameid"] not in libs[e["username"]]:
            libs[e["username"]].append(e["gameid"])
    want = sorted((u, i + 1, g) for u, lst in libs.items() for i, g in enumerate(lst))
    assert got == want


@FOLDERS
def test_register_accounts_matches_python(spark, folder):
    sf001 = sf_dir(folder)
    got = {r.request_id: (r.accepted, r.new_id) for r in
           U.register_accounts(read_table(spark, sf001, "signups"), read_table(spark, sf001, "users"),
                               read_table(spark, sf001, "developers")).collect()}
    taken = {"user": {u["username"] for u in brute.load(sf001, "users")},
             "developer": {d["username"] for d in brute.load(sf001, "developers")}}
    nxt = {"user": max(u["user_id"] for u in brute.load(sf001, "users")) + 1,
           "developer": max(d["developer_id"] for d in brute.load(sf001, "developers")) + 1}
    want = {}
    for s in sorted(brute.load(sf001, "signups"), key=lambda s: s["request_id"]):
        if s["username"] in taken[s["role"]]:
            want[s["request_id"]] = (False, None)
        else:
            taken[s["role"]].add(s["username"])
            want[s["request_id"]] = (True, nxt[s["role"]])
            nxt[s["role"]] += 1
    assert got == want


@FOLDERS
def test_apply_genre_picks_matches_python(spark, folder):
    sf001 = sf_dir(folder)
    got = {r.user_id: (r.genres, r.changed) for r in
           U.apply_genre_picks(read_table(spark, sf001, "users"), read_table(spark, sf001, "genre_picks")).collect()}
    users = brute.load(sf001, "users")
    names = {u["username"] for u in users}
    best = {}
    for p in brute.load(sf001, "genre_picks"):
        parts = [x.strip() for x in p["genres"].split(",") if x.strip()]
        if len(parts) != 3 or p["username"] not in names:
            continue
        k = (p["picked_at"], p["pick_id"])
        if p["username"] not in best or k > best[p["username"]][0]:
            best[p["username"]] = (k, ",".join(parts))
    want = {u["user_id"]: ((best[u["username"]][1], True) if u["username"] in best else (u["genres"], False))
            for u in users}
    assert got == want
