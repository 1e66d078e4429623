"""Artist groups and shared stretches of export files against simple searches."""

import random

from spinmatch.operators.identity import artist_identity_groups
from spinmatch.operators.reexports import common_stretches
from spinmatch.plans.catalog_jobs import enrich_tracks_basic_from_tables
from spinmatch.plans.listening_jobs import artist_identity_groups_from_tables


def union_find(rows):
    """(group, artists, names) of every artist id, from (name, id) rows."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for name, artist in rows:
        parent[root(("name", name))] = root(("id", artist))
    members = {}
    for row in rows:
        members.setdefault(root(("id", row[1])), []).append(row)
    return {
        artist: (min(i for _, i in group), len({i for _, i in group}), len({n for n, _ in group}))
        for group in members.values() for _, artist in group
    }


def groups_of(df):
    return {r.artistID: (r.group_id, r.n_artists, r.n_names) for r in df.collect()}


def test_groups_equal_union_find(spark):
    rng = random.Random(3)
    rows = [(f"n{rng.randrange(60)}", f"i{rng.randrange(80):02}") for _ in range(70)]
    rows += [(f"c{i // 2}", f"z{(i + 1) // 2:03}") for i in range(120)]  # one long chain
    df = spark.createDataFrame([*rows, *rows[:5], ("n1", None), (None, "lone")], "artistName string, artistID string")
    got = groups_of(artist_identity_groups(df))
    assert got.pop("lone") == ("lone", 1, 0)
    assert got == union_find(rows)


def test_groups_of_the_study_equal_union_find(spark, mid_root):
    pairs = enrich_tracks_basic_from_tables(spark, mid_root).filter("artistID IS NOT NULL")
    rows = [(r.artistName, r.artistID) for r in pairs.select("artistName", "artistID").distinct().collect()]
    assert groups_of(artist_identity_groups_from_tables(spark, mid_root)) == union_find(rows)


def stretches(a, b, least):
    """(start in a, start in b, length) of all longest common runs."""
    found = []
    for i in range(len(a)):
        for j in range(len(b)):
            if a[i] == b[j] and (i == 0 or j == 0 or a[i - 1] != b[j - 1]):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n]:
                    n += 1
                if n >= least:
                    found.append((i, j, n))
    return found


def test_shared_stretches_equal_brute_force(spark):
    rng = random.Random(12)

    def play():
        return f"t{rng.randrange(3)}", rng.choice(["A", None]), rng.choice(["B", None]), rng.randrange(2)

    base = [play() for _ in range(60)]
    files = {
        ("P1", "P1_a"): base, ("P1", "P1_b"): base[20:45] + [play() for _ in range(5)] + base[5:18],
        ("P1", "P1_c"): [base[0]] * 9, ("P1", "P1_d"): [base[0]] * 7, ("P2", "P2_a"): base, (None, "x"): base,
    }
    rows = [(p, f, i, *r) for (p, f), records in files.items() for i, r in enumerate(records)]
    schema = "personID string, source_file string, file_pos int, endTime string, artistName string, trackName string, msPlayed long"
    got = common_stretches(spark.createDataFrame(rows + rows[:9], schema), min_records=4).collect()
    own = {f: r for (p, f), r in files.items() if p == "P1"}
    want = {
        ("P1", a, b, i, j, n) for a in own for b in own if a < b for i, j, n in stretches(own[a], own[b], 4)
    }
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert ("P1", "P1_a", "P1_b", 20, 0, 25) in want
