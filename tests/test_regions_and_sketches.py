"""Grid regions against a brute-force union-find, and sketches against exact counts."""

import random

from cellscope.operators.components import grid_regions
from cellscope.plans import  location


def _brute_regions(grids):
    parent = {g: g for g in grids}

    def find(g):
        while parent[g] != g:
            parent[g] = parent[parent[g]]
            g = parent[g]
        return g

    for (x, y) in grids:
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                n = (x + dx, y + dy)
                if n in parent:
                    a, b = find((x, y)), find(n)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
    members = {}
    for g in grids:
        members.setdefault(find(g), []).append(g)
    return {g: (min(m), len(m)) for m in members.values() for g in m}


def test_grid_regions_match_union_find(spark):
    rng = random.Random(7)
    grids = {(rng.randrange(-5, 40), rng.randrange(-5, 40)) for _ in range(500)}
    # a long snake and a lone grid far away, to need several rounds
    grids |= {(100 + i, 100 + (i % 2)) for i in range(60)} | {(-3000, 2**31 - 1)}
    df = spark.createDataFrame(sorted(grids), "x int, y int")
    got = {(r.x, r.y): ((r.region_x, r.region_y), r.region_size) for r in grid_regions(df).collect()}
    assert got == _brute_regions(grids)


def test_hotspot_regions_law(spark, data_dir):
    rows = location.hotspot_regions(spark, f"{data_dir}/sf0.01").collect()
    by_region = {}
    for r in rows:
        by_region.setdefault((r.region_x, r.region_y), []).append(r)
    for (rx, ry), members in by_region.items():
        assert len(members) == members[0].region_size
        assert min((m.x, m.y) for m in members) == (rx, ry)
