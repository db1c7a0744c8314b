"""Density areas against comparing every spot with every other."""

import math
import random

import pytest

from skyledger.plans import areas

from conftest import rows_df


def _km(a, b) -> float:
    (la, lo), (lb, mo) = (map(math.radians, p) for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - mo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def _by_comparing_all(counts: dict, near_km: float, one_in: int) -> dict:
    total = sum(counts.values())
    near = {p: [q for q in counts if _km(p, q) <= near_km] for p in counts}
    core = {p for p in counts if one_in * sum(counts[q] for q in near[p]) >= total}
    cluster = {p: {p} for p in core}
    for p in core:
        for q in near[p]:
            if q in core and cluster[p] is not cluster[q]:
                cluster[p] |= cluster[q]
                for r in cluster[q]:
                    cluster[r] = cluster[p]
    name = {p: min(cluster[p], key=lambda q: (-counts[q], q)) for p in core}
    out = {}
    for p, n in counts.items():
        around = [(_km(p, q), q) for q in near[p] if q in core]
        role = "core" if p in core else "border" if around else "noise"
        of = name[p] if p in core else name[min(around)[1]] if around else (None, None)
        out[p] = (n, role, *of)
    return out


@pytest.mark.parametrize(("near_km", "one_in"), [(25.0, 12), (60.0, 40)])
def test_areas_match_comparing_all_spots(spark, near_km, one_in):
    draw = random.Random(8)
    centres = [(47.2, -122.6), (47.5, -122.1), (0.0, 180.0), (0.1, -179.9), (89.95, 10.0), (89.9, -170.0), (-33.0, 151.0)]
    spots = [(round(lat + draw.uniform(-0.3, 0.3), 4), round(lon + draw.uniform(-0.3, 0.3), 4)) for lat, lon in centres for _ in range(25)]
    spots = [(min(lat, 90.0), (lon + 180) % 360 - 180) for lat, lon in spots] + [(47.2, -122.6)] * 60 + [(10.0, 10.0 + i) for i in range(9)]
    rows = [{"latitude": lat, "longitude": lon} for lat, lon in spots]
    # None of these counts: out of range and without a place.
    odd = [{"latitude": 91.0}, {"longitude": -181.0}, {"latitude": None}]
    counts: dict = {}
    for p in spots:
        counts[p] = counts.get(p, 0) + 1
    rows = rows_df(spark, rows + odd).unionByName(rows_df(spark, rows[:7]))  # some deliveries twice
    found = areas.density_clusters(rows.repartition(5), near_km, one_in).collect()
    assert {(r["latitude"], r["longitude"]): tuple(r)[2:] for r in found} == _by_comparing_all(counts, near_km, one_in)
    assert {"core", "noise"} <= {r["role"] for r in found}


def test_no_reports_give_no_areas(spark):
    assert areas.density_clusters(rows_df(spark, [{"latitude": None}])).count() == 0
