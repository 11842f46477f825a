"""Skill ratings against Newton's method on a dense matrix, over given and made-up matches."""

import math

import numpy as np
import pytest

from conftest import data_dir
from dimfold.operators.ratings import newton_step, side_strengths
from dimfold.plans import players
from dimfold.sources.tables import read_input


def exact(rows):
    """Strengths for rows of (match, side, player, won)."""
    matches = {}
    for match, *row in rows:
        matches.setdefault(match, []).append(row)
    matches = [m for m in matches.values() if len({side for side, *_ in m}) > 1]
    names = sorted({player for m in matches for _, player, _ in m})
    place, leads, won = {name: i for i, name in enumerate(names)}, [], []
    for m in matches:
        for side, _, win in m:
            lead = np.zeros(len(names))
            own = [place[p] for s, p, _ in m if s == side]
            others = [place[p] for s, p, _ in m if s != side]
            lead[own], lead[others] = 1 / len(own), -1 / len(others)
            leads.append(lead)
            won.append(win)
    leads, won, strength = np.array(leads), np.array(won, float), np.zeros(len(names))
    for _ in range(30):
        chance = 1 / (1 + np.exp(-leads @ strength))
        bend = leads.T @ (leads * (chance * (1 - chance))[:, None]) + np.eye(len(names))
        strength -= np.linalg.solve(bend, leads.T @ (chance - won) + strength)
    return dict(zip(names, strength, strict=True))


def test_strengths_of_uneven_sides(spark, tmp_path):
    rows = [("m1", "r", "a", 1), ("m1", "r", "b", 1), ("m1", "b", "c", 0), ("m2", "1", "a", 1), ("m2", "2", "b", 0), ("m2", "3", "d", 0), ("m3", "x", "e", 1), ("m3", "x", "f", 1)]
    rows += [(f"n{i}", side, player, int(side == "r")) for i in range(40) for side, player in (("r", "a"), ("b", f"p{i % 7}"))]
    results = spark.createDataFrame(rows, "match string, side string, player string, won int")
    got = {r.player: r.strength for r in side_strengths(results, str(tmp_path / "some")).collect()}
    want = exact(rows)
    assert got.keys() == want.keys() and "e" not in got
    assert all(got[p] == pytest.approx(want[p], abs=1e-8) for p in want)
    assert side_strengths(results.limit(0), str(tmp_path / "none")).count() == 0


def test_steps_broadcast_no_players(spark, tmp_path):
    plans = []

    def saved(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        df.write.parquet(f"{tmp_path}/{len(plans)}")
        return spark.read.parquet(f"{tmp_path}/{len(plans)}")

    rows = saved(spark.createDataFrame([(1, 1, 1, 1, 1), (1, 2, 2, 1, 1)], "match long, side int, player long, n long, n_others long"))
    here = saved(spark.createDataFrame([(1, 1, 1.5, 0.0, 0.5), (2, 1, 1.5, 0.0, -0.5)], "player long, matches long, scale double, strength double, rest double"))
    assert newton_step(rows, here, 0.1, saved).count() == 2
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)


def test_ratings_of_the_match_tables(spark):
    root = data_dir("sf0.001")
    over = {r.match_id for r in read_input(spark, root, "match_records").filter("is_match_over").collect()}
    details = {(r.match_id, r.player_gamertag): r for r in read_input(spark, root, "match_details").collect() if r.match_id in over}
    want = exact([(m, p if r.team_id is None else r.team_id, p, r.did_win) for (m, p), r in details.items()])
    got = {r.player_gamertag: r.skill_rating for r in players.player_skill_ratings(spark, root).collect()}
    assert got.keys() == want.keys() and np.mean(list(got.values())) == pytest.approx(1500)
    assert all(got[p] == pytest.approx(1500 + 400 * want[p] / math.log(10), abs=1e-6) for p in want)
