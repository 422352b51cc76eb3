"""The friend network and near rivals, against brute force on made-up rows."""

import math
import random

import numpy as np
import pytest

from revel.plans.competition import local_competition, near_pairs
from revel.plans.friends import friend_influence
from revel.session import scratch_path


def _exact_influence(friends):
    users = sorted(friends)
    at = {u: i for i, u in enumerate(users)}
    n = len(users)
    step = np.full((n, n), 0.0)
    for u, listed in friends.items():
        if listed:
            step[[at[v] for v in listed], at[u]] = 1 / len(listed)
        else:
            step[:, at[u]] = 1 / n
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))))


def test_influence_solves_its_equations(spark):
    rng = random.Random(3)
    keys = [f"u{i}" for i in range(120)]
    rows, friends = [], {}
    for i, u in enumerate(keys):
        # A long chain at the end takes most rounds to settle.
        some = [keys[i + 1]] if 80 <= i < 119 else rng.sample(keys[:80], rng.choice([0, 1, 2, 9])) + ["u0"] * (i % 2)
        friends[u] = set(some) - {u}
        text = rng.choice([None, "None", ""]) if not some else " ,".join([*some, some[0], u, "nobody", ""])
        rows += [(u, i, text), (u, 1000 + i, "u5, u6")]
    users = spark.createDataFrame(rows, "user_id string, line_no long, friends string").repartition(4)
    got = {r.user_id: r for r in friend_influence(users, scratch_path(spark, "friends")).collect()}
    exact = _exact_influence(friends)
    assert set(got) == set(exact) and abs(sum(r.influence for r in got.values()) - 1) < 1e-9
    for u, r in got.items():
        assert abs(r.influence / exact[u] - 1) < 0.01
        assert (r.n_friends, r.n_listed_by) == (len(friends[u]), sum(u in f for f in friends.values()))


def test_influence_of_nobody_and_of_strangers(spark):
    make = lambda rows: spark.createDataFrame(rows, "user_id string, line_no long, friends string")
    assert friend_influence(make([]), scratch_path(spark, "friends")).count() == 0
    alone = friend_influence(make([("a", 1, None), ("b", 2, "b")]), scratch_path(spark, "friends")).collect()
    assert [r.influence for r in alone] == pytest.approx([0.5, 0.5])


def _km(a, b):
    (la, lo), (lb, lp) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _places():
    """Clusters a few kilometres wide: at the poles, on the date line, near 0, 0 and crowded in a town."""
    rng = random.Random(5)
    places = [(90.0, 12.0), (-90.0, 5.0), (0.0, 0.01), (45.0, 180.0), (45.0, -180.0), (40.0, -75.0)]
    for lat, lon, n in [(90, 0, 60), (-89.98, 30, 60), (89.9, 179, 60), (45, 180, 80), (0, 0, 80), (0, -180, 60), (40, -75, 200), (70, 20, 60)]:
        for _ in range(n):
            north = lat + rng.uniform(-0.05, 0.05)
            north = north if abs(north) <= 90 else math.copysign(180, lat) - north
            wide = 180 if abs(lat) > 89 else 0.05 / math.cos(math.radians(lat))
            east = lon + rng.uniform(-wide, wide)
            places.append((north, (east + 180) % 360 - 180))
    return places


@pytest.mark.parametrize("together", [5000, 7])
def test_near_pairs_equal_all_pairs(spark, together):
    places = _places()
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "id long, latitude double, longitude double")
    for km in (2.0, 0.3):
        got = sorted((r.id, r.near_id) for r in near_pairs(rows, km, [], together).collect())
        expected = [(i, j) for i, p in enumerate(places) for j, q in enumerate(places) if i != j and _km(p, q) <= km]
        assert got == expected and len(got) > 100


def test_rivals_share_a_category(spark):
    rng = random.Random(8)
    kinds = ["Bars", "bars", "Food, Bars ", "Food", None, "", " Pets ,Food,Food"]
    rows = [(f"b{i}", i, *p, rng.choice([0, 1, 1, None]), rng.choice([None, 1.0, 4.5]), rng.choice(kinds))
            for i, p in enumerate(_places()[-260:])]
    rows += [("b1", 900, 0.0, 0.0, 0, 1.0, "Food"), ("zero", 901, 0.0, 0.0, 1, 1.0, "Food"), ("lost", 902, None, 1.0, 1, 1.0, "Food")]
    got = {r[0]: tuple(r)[1:] for r in local_competition(spark.createDataFrame(
        rows, "business_id string, line_no long, latitude double, longitude double, is_open long, stars double, categories string")).collect()}
    names = lambda c: {x.strip() for x in (c or "").split(",")} - {""}
    counted = [r for r in rows[:-3] if r[4] == 1]
    assert set(got) == {r[0] for r in counted}
    for b in counted:
        near = [(_km(b[2:4], r[2:4]), r[5]) for r in counted if r is not b and names(b[6]) & names(r[6])]
        near = [x for x in near if x[0] <= 2]
        stars = [s for _, s in near if s is not None]
        n, mean, km = got[b[0]]
        assert n == len(near)
        assert mean == (pytest.approx(sum(stars) / len(stars)) if stars else None)
        assert km == (pytest.approx(min(near)[0]) if near else None)
