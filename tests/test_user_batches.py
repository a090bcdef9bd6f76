"""Monthly user batches against a plain-Python run of the same rules."""

import datetime as dt

import pytest

from ludex.plans import user_batches as B
from ludex.sources.tables import read_table
from tests import brute
from tests.conftest import sf_dir


def expected(data):
    catalog = brute.first_listing(brute.load(data, "catalog"))
    state = {}
    for u in brute.load(data, "users"):
        state[u["username"]] = {"id": u["user_id"], "genres": u["genres"],
                                "ratings": {g: (r, genres, None) for g, r, genres in brute.rating_entries(u["ratings"])},
                                "library": [g for _, g in brute.library_ints(u["library"])]}
    feeds = {name: brute.load(data, name) for name in B.FEED_TIMES}
    feeds["signups"] = [s for s in feeds["signups"] if s["role"] == "user"]
    months = sorted({(r[t].year, r[t].month) for name, t in B.FEED_TIMES.items() for r in feeds[name]})
    for month in months:
        part = {name: [r for r in feeds[name] if (r[t].year, r[t].month) == month] for name, t in B.FEED_TIMES.items()}
        for s in sorted(part["signups"], key=lambda s: s["request_id"]):
            if s["username"] not in state:
                state[s["username"]] = {"id": max((u["id"] for u in state.values()), default=0) + 1, "genres": "",
                                        "ratings": {}, "library": []}
        for p in sorted(part["genre_picks"], key=lambda p: (p["picked_at"], p["pick_id"])):
            names = [x.strip() for x in p["genres"].split(",") if x.strip()]
            if len(names) == 3 and p["username"] in state:
                state[p["username"]]["genres"] = ",".join(names)
        for e in part["rating_events"]:
            if e["username"] in state and e["rating"] is not None and 1 <= e["rating"] <= 5:
                ratings, at = state[e["username"]]["ratings"], (e["event_time"], e["event_id"])
                old = ratings.get(e["gameid"])
                if old is None or old[2] is None or at > old[2]:
                    listing = catalog.get(e["gameid"])
                    ratings[e["gameid"]] = (e["rating"], brute.clean_tokens(listing["genres"]) if listing else [], at)
        for a in sorted(part["library_adds"], key=lambda a: (a["event_time"], a["event_id"])):
            if a["username"] in state and a["gameid"] not in state[a["username"]]["library"]:
                state[a["username"]]["library"].append(a["gameid"])
    return {u["id"]: (name, u["genres"], [(g, r, list(x)) for g, (r, x, _) in sorted(u["ratings"].items())], u["library"])
            for name, u in state.items()}


def rows(df):
    return {r.user_id: (r.username, r.genres, [(x.gameid, x.rating, list(x.genres)) for x in r.ratings], list(r.library))
            for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batches_match_python_and_repeat_without_change(spark, folder, tmp_path):
    data = sf_dir(folder)
    got = rows(B.update_user_state_job(spark, data, str(tmp_path)))
    assert got == expected(data)
    assert rows(B.update_user_state_job(spark, data, str(tmp_path))) == got


@pytest.mark.parametrize("again", [False, True])
def test_runs_in_mid_month_lead_to_the_same_state(spark, tmp_path, again):
    """The second run gets only the rest of the feeds, or all of them once more."""
    data = sf_dir("sf0.001")
    users, catalog = (read_table(spark, data, t) for t in ("users", "catalog"))
    feeds = {name: read_table(spark, data, name) for name in B.FEED_TIMES}
    cut = "timestamp '2024-11-13 07:00:00'"
    B.update_user_state(users, catalog, {name: feeds[name].where(f"{t} < {cut}") for name, t in B.FEED_TIMES.items()}, str(tmp_path))
    rest = {name: feeds[name].where("true" if again else f"{t} >= {cut}") for name, t in B.FEED_TIMES.items()}
    assert rows(B.update_user_state(users, catalog, rest, str(tmp_path))) == expected(data)


def test_developers_are_the_same_however_the_feed_is_cut(spark, tmp_path):
    data = sf_dir("sf0.01")
    accounts = {d["username"]: (d["developer_id"], None) for d in brute.load(data, "developers")}
    for s in sorted(brute.load(data, "signups"), key=lambda s: (s["requested_at"], s["request_id"])):
        if s["role"] == "developer" and s["username"] not in accounts:
            accounts[s["username"]] = (max(i for i, _ in accounts.values()) + 1, s["requested_at"])
    developers, signups = (read_table(spark, data, t) for t in ("developers", "signups"))
    for part in ("< timestamp '2024-05-11 03:00:00'", "is not null", "> timestamp '2024-08-02'"):
        got = B.update_developer_state(developers, signups.where(f"requested_at {part}"), str(tmp_path))
    utc = {r.username: (r.developer_id, r.at) for r in got.selectExpr("*", "unix_micros(registered_at) at").collect()}
    assert utc == {name: (i, at and round(at.replace(tzinfo=at.tzinfo or dt.timezone.utc).timestamp() * 1e6))
                   for name, (i, at) in accounts.items()}
