"""Brute-force delivery-by-delivery replay in DuckDB and Python, for tests.

The reference SQL of the processed tables is run once per delivery with the
raw feeds narrowed to that delivery and earlier ones; the incremental
refresh rules are then applied one delivery at a time with plain Python.
"""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from paddock.plans import presentation as P
from paddock.plans import processed as proc

FEEDS = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times",
         "qualifying")

# Era-neutral scores with ids and result ids, over the processed tables.
SCORES_WITH_IDS_SQL = f"""
WITH res AS ({proc.RESULTS_STATE_SQL}), ra AS ({proc.RACES_STATE_SQL}),
     dr AS ({proc.DRIVERS_STATE_SQL}), co AS ({proc.CONSTRUCTORS_STATE_SQL})
SELECT res.result_id, ra.race_year, co.name AS team_name, res.driver_id, dr.name AS driver_name,
       res.race_id, res.position, res.points
FROM res JOIN dr ON res.driver_id = dr.driver_id JOIN co ON res.constructor_id = co.constructor_id
     JOIN ra ON res.race_id = ra.race_id
WHERE res.position <= 10
"""


class Replay:
    def __init__(self, folder: str):
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone = 'UTC'")
        for t in FEEDS:
            self.con.execute(f"CREATE VIEW all_{t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")

    def deliveries(self, feeds=FEEDS) -> list[str]:
        union = " UNION ".join(f"SELECT file_date FROM all_{t}" for t in feeds)
        return [r[0] for r in self.con.execute(f"SELECT DISTINCT file_date FROM ({union}) ORDER BY 1").fetchall()]

    def as_of(self, d: str) -> None:
        for t in FEEDS:
            self.con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM all_{t} WHERE file_date <= '{d}'")

    def query(self, sql: str) -> pd.DataFrame:
        return self.con.execute(sql).df()


def _val(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def race_results_refresh(rp: Replay):
    """Returns (table keyed by (race_id, driver_name), list of (delivery, written rows))."""
    table: dict = {}
    writes = []
    for d in rp.deliveries(("results", "races", "circuits", "drivers", "constructors")):
        rp.as_of(d)
        rows = rp.query(P.RACE_RESULTS_SQL)
        rows = rows[(rows["file_date"] == d) & rows["driver_name"].notna()]
        counts = rows.groupby(["race_id", "driver_name"]).size()
        dup = set(counts[counts > 1].index)
        written = []
        for rec in rows.to_dict("records"):
            key = (rec["race_id"], rec["driver_name"])
            if key in dup:
                continue
            table[key] = {k: _val(v) for k, v in rec.items()}
            written.append(table[key])
        writes.append((d, written))
    return table, writes


def refresh_standings(rp: Replay, group: tuple[str, ...], key: tuple[str, ...], quarantine: bool):
    table, _ = {}, None
    rr: dict = {}
    stored: dict = {}
    for d in rp.deliveries(("results", "races", "circuits", "drivers", "constructors")):
        rp.as_of(d)
        rows = rp.query(P.RACE_RESULTS_SQL)
        rows = rows[(rows["file_date"] == d) & rows["driver_name"].notna()]
        counts = rows.groupby(["race_id", "driver_name"]).size()
        dup = set(counts[counts > 1].index)
        touched = set()
        for rec in rows.to_dict("records"):
            k = (rec["race_id"], rec["driver_name"])
            if k in dup:
                continue
            rr[k] = {c: _val(v) for c, v in rec.items()}
            touched.add(rr[k]["race_year"])
        for year in touched:
            groups: dict = {}
            for rec in rr.values():
                if rec["race_year"] != year:
                    continue
                g = tuple(rec[c] for c in group)
                pts, wins = groups.get(g, (None, 0))
                if rec["points"] is not None:
                    pts = (pts or 0.0) + rec["points"]
                groups[g] = (pts, wins + (1 if rec["position"] == 1 else 0))
            ranked = []
            # SQL semantics: a sum of only NULLs is NULL, which sorts after every value.
            low = float("-inf")
            for g, (pts, wins) in groups.items():
                p1 = low if pts is None else pts
                better = sum(1 for p2, w2 in groups.values()
                             if (low if p2 is None else p2) > p1
                             or ((low if p2 is None else p2) == p1 and w2 > wins))
                ranked.append((g, pts, wins, better + 1))
            by_key: dict = {}
            for g, pts, wins, rank in ranked:
                kk = tuple(g[group.index(c)] for c in key)
                by_key.setdefault(kk, []).append((g, pts, wins, rank))
            for kk, items in by_key.items():
                if quarantine and len(items) > 1:
                    continue
                for g, pts, wins, rank in items:
                    stored[(year, *kk)] = (year, *g, pts, wins, rank)
    return stored


def refresh_scores(rp: Replay):
    stored: dict = {}
    for d in rp.deliveries(("results", "races", "drivers", "constructors")):
        rp.as_of(d)
        # Several rows for one key in a run (a dimension listing two rows for an id):
        # the lowest result id wins, then the lowest race year and names.
        rows = rp.query(SCORES_WITH_IDS_SQL).sort_values(
            ["result_id", "race_year", "team_name", "driver_name"], na_position="first")
        seen = set()
        for rec in rows.to_dict("records"):
            key = (rec["driver_id"], rec["race_id"])
            if key in seen:
                continue
            seen.add(key)
            pts = rec["points"]
            pts = None if _val(pts) is None else int(math.trunc(pts))
            if key in stored:
                stored[key].update(position=rec["position"], points=pts,
                                   calculated_points=11 - rec["position"], updated=True)
            else:
                stored[key] = dict(race_year=rec["race_year"], team_name=_val(rec["team_name"]),
                                   driver_id=rec["driver_id"], driver_name=_val(rec["driver_name"]),
                                   race_id=rec["race_id"], position=rec["position"], points=pts,
                                   calculated_points=11 - rec["position"], updated=False)
    return stored
