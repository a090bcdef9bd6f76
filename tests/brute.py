"""Plain-Python statements of the user-state rules, used as test oracles on
small tables (read whole into memory, which only a test may do)."""

from __future__ import annotations

import json
import math
import os
import re

import pyarrow.parquet as pq


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _pairs_last(pairs):
    out = {}
    for k, v in pairs:
        out[k] = v
    return out


def rating_entries(ratings: str | None):
    """[(gameid, rating, genres)] in first-appearance order."""
    if ratings is None:
        return []
    try:
        obj = json.loads(ratings, object_pairs_hook=_pairs_last)
    except ValueError:
        return []
    if not isinstance(obj, dict):
        return []
    out = []
    for k, v in obj.items():
        if not re.fullmatch(r"\s*[+-]?\d+\s*", k):
            continue
        if not isinstance(v, dict) or "rating" not in v:
            continue
        r = v["rating"]
        if isinstance(r, bool):
            continue
        if isinstance(r, (int, float)):
            if isinstance(r, float) and (math.isnan(r) or math.isinf(r)):
                continue
            r = int(r)
        elif isinstance(r, str) and re.fullmatch(r"\s*[+-]?\d+\s*", r):
            r = int(r)
        else:
            continue
        g = v.get("genres")
        g = [x for x in g if isinstance(x, str)] if isinstance(g, list) else []
        out.append((int(k), r, g))
    return out


def library_ints(library: str | None):
    if library is None:
        return []
    try:
        arr = json.loads(library)
    except ValueError:
        return []
    if not isinstance(arr, list):
        return []
    return [(i + 1, x) for i, x in enumerate(arr) if isinstance(x, int) and not isinstance(x, bool)]


def first_listing(catalog: list[dict]) -> dict:
    best = {}
    for r in catalog:
        g = r["gameid"]
        if g not in best or r["line_no"] < best[g]["line_no"]:
            best[g] = r
    return best


def clean_tokens(genres: str | None):
    if genres is None:
        return []
    bare = re.sub(r"[\[\]'\"]", "", genres)
    return [p.strip() for p in bare.split(",") if p.strip() != ""]


def preferred(users: list[dict], n: int = 3):
    """{username: [(genre, score or None, source)]}"""
    out = {}
    for u in users:
        scores, first = {}, {}
        for i, (_, r, genres) in enumerate(rating_entries(u["ratings"])):
            for j, g in enumerate(genres):
                scores.setdefault(g, []).append(r)
                first.setdefault(g, (i, j))
        if scores:
            ranked = sorted(scores, key=lambda g: (-sum(scores[g]) / len(scores[g]), first[g]))[:n]
            out[u["username"]] = [(g, sum(scores[g]) / len(scores[g]), "ratings") for g in ranked]
        else:
            names = [x.strip() for x in (u["genres"] or "").split(",") if x.strip()][:n]
            if names:
                out[u["username"]] = [(g, None, "registration") for g in names]
    return out


def listings(catalog: list[dict]):
    seen, out = set(), []
    for r in sorted(catalog, key=lambda r: r["line_no"]):
        if r["line_no"] not in seen:
            seen.add(r["line_no"])
            out.append(r)
    return out


def genre_match(listing: dict, genre: str) -> bool:
    return genre.strip().lower() in [t.lower() for t in clean_tokens(listing["genres"])]
