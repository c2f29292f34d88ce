"""Comparisons between rows (names, links, teammates, similar players, spans of seasons) against brute force."""

import collections
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import oracle
from dugout.operators import eras, evidence, similarity, spelling, teammates
from dugout.plans import jobs, profiles
from dugout.plans.build import CareerBuild


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_near_names_equal_all_pairs(spark, limit):
    rng = random.Random(limit)
    word = lambda: "".join(rng.choice("abé ") for _ in range(rng.choice([0, 1, 2, 3, 5, 6, 8, 11])))
    people = lambda start: [(f"{start}{i}", word(), rng.choice([None, 1900, 1901, 1902, 1950])) for i in range(250)] + [(f"{start}x", None, 1900)]
    left, right = people("l"), people("r") + [("same", "abababab", 1901), ("long", "ab" * 200, 1901)]
    left += [("long", "ab" * 199 + "b", 1902)]
    frames = [spark.createDataFrame(rows, "id string, name string, year long") for rows in (left, right)]
    got = [tuple(r) for r in spelling.near_names(*frames, limit).collect()]
    near = lambda a, b: a is None or b is None or abs(a - b) <= 1
    want = {(i, j, d) for i, a, y in left for j, b, z in right if a and b and near(y, z) and abs(len(a) - len(b)) <= limit and (d := edits(a, b)) <= limit}
    assert len(got) == len(set(got)) and set(got) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_name_link_candidates_equal_all_pairs(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    players, foreign = ({(r.id, r.name_key, r.year) for r in side(spark, base).collect()} for side in (jobs.named_players, jobs.named_foreign_ids))
    known = {i for i, *_ in players} & {i for i, *_ in foreign}
    near = lambda a, b: a is None or b is None or abs(a - b) <= 1
    want = {
        (i, j, d) for i, a, y in players for j, b, z in foreign
        if i not in known and j not in known and a and b and near(y, z) and abs(len(a) - len(b)) <= 2 and (d := edits(a, b)) <= 2
    }
    assert {tuple(r) for r in jobs.name_link_candidates(spark, base).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scored_links_find_the_equal_ids_without_looking_at_them(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    links = [tuple(r) for r in jobs.scored_links(spark, base).collect()]
    assert len({p for p, *_ in links}) == len({f for _, f, _ in links}) == len(links)
    assert all(0 <= chance <= 1 for *_, chance in links)
    players, foreign = ({r.id for r in side(spark, base).select("id").collect()} for side in (jobs.named_players, jobs.named_foreign_ids))
    equal = players & foreign
    sure = [(p, f) for p, f, chance in links if chance >= 0.9 and p in equal]
    assert sum(p == f for p, f in sure) >= 0.95 * max(len(sure), len(equal))


def test_weights_recover_how_often_links_agree():
    rng = random.Random(4)
    chances = {True: (0.95, 0.9, 0.8), False: (0.1, 0.05, 0.2)}  # full agreement on name, birth year and seasons
    counts = collections.Counter()
    for i in range(40_000):
        counts[tuple(top if rng.random() < p else 0 for top, p in zip((2, 2, 3), chances[i % 4 == 0]))] += 1
    start, weights = evidence.agreement_weights([(*pattern, n) for pattern, n in counts.items()])
    assert 1 / (1 + math.exp(-start)) == pytest.approx(0.25, abs=0.02)
    for field, top, own, other in zip(evidence.FIELDS, (2, 2, 3), *chances.values()):
        assert weights[field][top] == pytest.approx(math.log(own / other), abs=0.15)
    assert evidence.agreement_weights([])[0] == pytest.approx(0)


def test_equal_rivals_leave_no_likely_link(spark):
    seasons = spark.createDataFrame([(i, t, 1900 + y) for i in ("a", "b", "c") for t in ("X",) for y in range(3) if i != "c"], "id string, team string, season long")
    person = lambda rows: evidence.persons(
        spark.createDataFrame([(i, n) for i, n, _ in rows], "id string, name string"),
        spark.createDataFrame([(i, y) for i, _, y in rows], "id string, year long"), seasons)
    twins = [("a", "ann bo", 1880), ("b", "ann bo", 1880), ("c", "", None)]
    assert evidence.scored_links(person(twins), person(twins)).count() == 0
    assert evidence.scored_links(person([]), person(twins)).count() == 0


def test_players_of_one_team_and_birth_year_are_not_all_compared(spark):
    ids = [f"p{i:02d}" for i in range(40)]
    rows = [(i, "X", 1900) for i in ids] + [(i, f"T{n}", 1901) for n, i in enumerate(ids)] + [("only", "Y", 1900)]
    seasons = spark.createDataFrame(rows, "id string, team string, season long")

    def side(word):  # no name has a word in common with one of the other side
        names = spark.createDataFrame([(i, f"{i}{word} {word}{i}") for i in [*ids, "only"]], "id string, name string")
        return evidence.persons(names, names.select("id", F.lit(1880).cast("long").alias("year")), seasons)

    pairs = evidence.compared_pairs(side("a"), side("b"))
    assert {tuple(r) for r in pairs.select("playerID", "foreign_ID").collect()} == {(i, i) for i in [*ids, "only"]}


def distances(members, start):
    """Breadth-first search over a dictionary."""
    teams, found, here = collections.defaultdict(set), {start: 0}, [start]
    own = collections.defaultdict(set)
    for player, *season in members:
        teams[tuple(season)].add(player)
        own[player].add(tuple(season))
    while here:
        here = [p for q in here for s in own[q] for p in teams[s] if found.setdefault(p, found[q] + 1) == found[q] + 1]
        here = sorted(set(here))
    return found, own


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_teammate_distances_equal_a_search_in_memory(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    t = CareerBuild(spark, base).t
    members = [tuple(r) for r in teammates.memberships(t.batting, t.pitching).collect()]
    start = max(m[0] for m in members)
    want, own = distances(members, start)
    rows = jobs.teammate_distance(spark, base).collect()
    assert {r.playerID: r.distance for r in rows} == want and len(rows) == len(want)
    assert all(r.via is None if r.playerID == start else want[r.via] == r.distance - 1 and own[r.via] & own[r.playerID] for r in rows)
    assert jobs.teammate_distance(spark, base, "nobody").count() == 0


def test_a_chain_of_teammates_is_followed_to_its_end(spark):
    chain = [(f"p{i:02}", f"t{j}", 1900) for i in range(12) for j in (i, i + 1)] + [("apart", "t99", 1900)]
    found = teammates.teammate_distance(spark.createDataFrame(chain, "playerID string, teamID string, yearID long"), "p00")
    assert {(r.playerID, r.distance, r.via) for r in found.collect()} == {(f"p{i:02}", i, f"p{i - 1:02}" if i else None) for i in range(12)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_span_of_seasons_is_within_the_error(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    _, seasons = oracle.duckdb_rows(base, "SELECT yearID, list(DISTINCT playerID) FROM fielding GROUP BY yearID ORDER BY yearID")
    want = {}
    for i, (first, _) in enumerate(seasons):
        players = set()
        for last, own in seasons[i:]:
            players |= set(own)
            want[first, last] = len(players)
    got = {(r.from_year, r.to_year): r.players for r in jobs.players_per_span(spark, base).collect()}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
    none = spark.createDataFrame([], "playerID string, yearID long")
    assert eras.players_per_span(eras.season_sketches(none)).count() == 0


def nearest(points, k=5):
    """All pairs: the k least distances for each point."""
    ids, vectors = zip(*sorted(points.items()), strict=True)
    vectors = np.array(vectors)
    apart = np.sqrt(((vectors[:, None] - vectors) ** 2).sum(axis=2)) + np.diag(np.full(len(ids), np.inf))
    return {i: np.sort(row)[: min(k, len(ids) - 1)] for i, row in zip(ids, apart, strict=True)}


def test_similar_players_equal_all_pairs(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exported = [r.asDict() for r in CareerBuild(spark, base).profiles.collect()]
    rows = collections.defaultdict(list)
    for r in profiles.similar_players(spark, base).orderBy("id", "rank").collect():
        rows[r.id].append(r)
    seen = set()
    for role, columns in profiles.COMPARED.items():
        own = [p for p in exported if p["role"] == role]
        known = {c: sorted(p[c] for p in own if p[c] is not None) for c in columns}
        share = lambda c, v: 0.5 if v is None else np.searchsorted(known[c], v) / len(known[c])
        points = {p["id"]: [share(c, p[c]) for c in columns] for p in own}
        for i, want in nearest(points).items():
            got = rows[i]
            seen.add(i)
            assert [r.rank for r in got] == list(range(1, len(want) + 1)) and len({r.similar_id for r in got} - {i}) == len(want)
            assert [r.distance for r in got] == pytest.approx(list(want))
            assert all(r.role == role and r.distance == pytest.approx(math.dist(points[i], points[r.similar_id])) for r in got)
    assert seen == rows.keys()


def test_large_groups_are_searched_within_the_error(spark):
    rng = np.random.default_rng(8)
    vectors = np.r_[rng.random((3000, 4)) @ rng.random((4, 8)), np.full((600, 8), 0.5)]  # the last ones are all equal
    points = {f"p{i:04}": v.tolist() for i, v in enumerate(vectors)}
    frame = spark.createDataFrame([(i, "all", v) for i, v in points.items()], "id string, group string, vector array<double>")
    rows = similarity.nearest_rows(frame, leaf_rows=200).orderBy("id", "rank").collect()
    want = np.concatenate(list(nearest(points).values()))
    assert len(rows) == len(want) and np.mean([r.distance <= 1.1 * d + 1e-9 for r, d in zip(rows, want, strict=True)]) >= 0.95
    assert all(r.distance == pytest.approx(math.dist(points[r.id], points[r.similar_id]), abs=1e-9) for r in rows)


def test_dates_count_only_if_they_are_real(spark):
    texts = ["1920-04-30", " 1920-04-30", "1920-04-31", "1920", "", None, "1920-04-30\n", "0000-00-00", "1920-4-3", "1904-02-29"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(eras.known_date(F.col("t")).alias("d")).collect()
    assert [str(r.d) if r.d else None for r in rows] == ["1920-04-30", *[None] * 8, "1904-02-29"]


def test_approximate_reports_are_near_the_exact_values(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact = CareerBuild(spark, base).t.fielding.where("yearID IS NOT NULL").groupBy("yearID").agg(F.countDistinct("playerID").alias("n"))
    players = {r.yearID: r.players for r in jobs.approx_distinct_players_per_year(spark, base).collect()}
    wanted = {r.yearID: r.n for r in exact.collect()}
    assert players.keys() == wanted.keys() and all(abs(players[y] - n) <= 0.05 * n for y, n in wanted.items())

    values = collections.defaultdict(list)
    for row in jobs.role_war(spark, base).where("WAR IS NOT NULL").collect():
        values[row.role].append(row.WAR)
    found = {r.role: r for r in jobs.approx_war_percentiles(spark, base).collect()}
    assert found.keys() == values.keys()
    for role, known in values.items():
        assert found[role].n == len(known)
        for share, value in ((0.5, found[role].p50), (0.9, found[role].p90)):
            smaller, up_to = sum(v < value for v in known), sum(v <= value for v in known)
            slack = max(1, 0.01 * len(known))  # the rank of a value is a whole number
            assert value in known and smaller - slack <= share * len(known) <= up_to + slack
