"""Streaming totals survive restarts; the stored profile table equals a clean build
after an update by key; empty inputs (first files, pools) leave readable, empty tables."""

import os
import re

from pyspark.sql import functions as F

from dugout.operators import careers
from dugout.plans.build import CareerBuild, Rules
from dugout.plans.upsert import compact_profile_table, create_profile_table, current_profiles, restricted_to, touched_players, upsert_profiles
from dugout.sources import schemas
from dugout.sources.player_parts import PlayerParts, write_player_parts
from dugout.sources.schemas import PROFILE_COLUMNS
from dugout.sources.tables import Tables, read_table
from dugout.streaming import qualification
from dugout.streaming.career_batting import current_totals, latest_state, run_stream, streaming_career_batting
from dugout.streaming.profile_refresh import SEASON_ROWS, as_season_rows, refresh_profiles


def test_stream_restart_neither_loses_nor_double_counts(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    batting = read_table(spark, base, "batting")
    source = os.path.join(scratch, "incoming")
    # The rows arrive in four files, in shuffled order, late rows included.
    parts = batting.withColumn("_b", F.pmod(F.xxhash64("playerID", "yearID", "stint", "G"), F.lit(4)))
    for i in range(4):
        parts.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(f"{source}/part={i}")
    ck, totals = os.path.join(scratch, "ck"), os.path.join(scratch, "totals")
    staged = os.path.join(scratch, "stream")
    os.makedirs(staged)
    for i in range(4):
        for f in os.listdir(f"{source}/part={i}"):
            if f.endswith(".parquet"):
                os.rename(f"{source}/part={i}/{f}", f"{staged}/p{i}-{f}")
        if i in (0, 2):
            continue
        run_stream(spark, staged, ck, totals)
        run_stream(spark, staged, ck, totals)  # a restart with nothing new changes nothing
    got = sorted(tuple(r) for r in current_totals(spark, totals).collect())
    want = careers.career_batting_lines(batting).select("playerID", "G", "AB", "H", "HR", "PA", "BA")
    assert got == sorted(tuple(r) for r in want.collect())


def test_upsert_by_key_equals_clean_build(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    full = Tables(spark, base)
    cut = 2005
    early = {n: getattr(full, n).where((F.col("yearID") < cut) | F.col("yearID").isNull())
             for n in ("batting", "pitching", "fielding")}
    late = [getattr(full, n).where(F.col("yearID") >= cut) for n in ("batting", "pitching", "fielding")]
    table = os.path.join(scratch, "profiles")
    create_profile_table(CareerBuild(spark, base, tables=Tables(spark, base, early)), table)
    touched = touched_players(late)
    upsert_profiles(spark, table, full, touched)
    stored = spark.read.parquet(table)
    new_rows = stored.where(F.col("version") == 1)
    assert new_rows.join(touched.withColumnRenamed("playerID", "owner"), "owner", "left_anti").count() == 0
    got = current_profiles(spark, table).drop("owner")
    want = CareerBuild(spark, base).profiles
    assert sorted(tuple(r) for r in got.select(*want.columns).collect()) == sorted(tuple(r) for r in want.collect())


def test_an_update_can_take_over_the_match_candidates(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    full, build, table = Tables(spark, base), CareerBuild(spark, base), os.path.join(scratch, "profiles")
    create_profile_table(build, table)
    no_values = {name: getattr(full, name).limit(0) for name in ("war_bat", "war_pit")}
    upsert_profiles(spark, table, Tables(spark, base, no_values), touched_players([full.batting]), candidates=build.candidates)
    got = current_profiles(spark, table).select(*PROFILE_COLUMNS)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, CareerBuild(spark, base).profiles.collect()))


def test_profile_refresh_survives_an_empty_first_file(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    source = os.path.join(scratch, "arriving")
    spark.createDataFrame([], SEASON_ROWS).write.parquet(source)
    got = refresh_profiles(spark, Tables(spark, base), source, os.path.join(scratch, "state"))
    cols = [*PROFILE_COLUMNS, "owner"]
    want = CareerBuild(spark, base).owned_profiles
    assert sorted(map(repr, got.select(*cols).collect())) == sorted(map(repr, want.select(*cols).collect()))


def test_stream_of_empty_files_gives_no_totals(spark, scratch):
    source = os.path.join(scratch, "incoming")
    spark.createDataFrame([], schemas.BATTING).write.parquet(source)
    totals = os.path.join(scratch, "totals")
    assert current_totals(spark, totals).count() == 0
    run_stream(spark, source, os.path.join(scratch, "ck"), totals)
    got = current_totals(spark, totals)
    assert got.columns == ["playerID", "G", "AB", "H", "HR", "PA", "BA"]
    assert got.count() == 0


def test_profile_table_with_an_empty_pool(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    nobody = Rules(min_batting_games=10**9, min_starts=10**9, min_relief_games=10**9)
    table = os.path.join(scratch, "profiles")
    create_profile_table(CareerBuild(spark, base, nobody), table)
    assert current_profiles(spark, table).count() == 0
    touched = read_table(spark, base, "batting").select("playerID").distinct()
    upsert_profiles(spark, table, Tables(spark, base), touched, nobody)
    assert current_profiles(spark, table).count() == 0


def test_a_rewritten_source_is_not_counted_twice(spark, data_dir, scratch):
    batting = read_table(spark, os.path.join(data_dir, "sf0.001"), "batting")
    source = os.path.join(scratch, "batting")
    batting.where("yearID < 2000").write.parquet(source)
    streaming_career_batting(spark, scratch, source)
    batting.write.mode("overwrite").parquet(source)
    got = streaming_career_batting(spark, scratch, source)
    want = careers.career_batting_lines(batting).select(*got.columns)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    # The next run resumes from the new state: it reads the added file only.
    states, number = latest_state(spark, source)
    batches = lambda: len([f for f in os.listdir(f"{states}/state-{number}/checkpoint/commits") if f.isdigit()])
    before = batches()
    batting.limit(10).coalesce(1).write.mode("append").parquet(source)
    again = streaming_career_batting(spark, scratch, source)
    want = careers.career_batting_lines(spark.read.parquet(source)).select(*got.columns)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, want.collect()))
    assert latest_state(spark, source) == (states, number) and number == 2 and batches() == before + 1


def test_an_update_reads_only_the_parts_of_its_players(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    full, folder = Tables(spark, base), os.path.join(scratch, "parts")
    write_player_parts(full, folder, parts=16)
    parts = PlayerParts(spark, base, folder, parts=16)
    for name in ("people", "batting", "hall_of_fame"):
        assert sorted(map(repr, getattr(parts, name).collect())) == sorted(map(repr, getattr(full, name).collect()))

    players = full.batting.groupBy("playerID").agg(F.sum("G").alias("g")).orderBy(F.desc("g"), "playerID").limit(2)
    few = restricted_to(parts, players)
    plan = few.batting._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*part#\d+ (IN|=) ", plan)  # other parts are not read
    assert "Exchange hashpartitioning" not in plan  # nor are facts shuffled to find the players
    want = full.batting.join(players, "playerID", "left_semi")
    assert few.batting.count() == want.count() > 0

    table = os.path.join(scratch, "profiles")
    some = {n: getattr(full, n).join(players, "playerID", "left_anti") for n in ("batting", "pitching", "fielding")}
    create_profile_table(CareerBuild(spark, base, tables=Tables(spark, base, some)), table)
    upsert_profiles(spark, table, parts, players)
    rows = lambda df: sorted(map(repr, df.select(*PROFILE_COLUMNS).collect()))
    assert rows(current_profiles(spark, table)) == rows(CareerBuild(spark, base).profiles)

    compact = os.path.join(scratch, "compact")
    compact_profile_table(spark, table, compact)
    assert os.listdir(compact).count("version=1") == 1 and not os.path.exists(f"{compact}/version=0")
    assert rows(current_profiles(spark, compact)) == rows(current_profiles(spark, table))


def test_writing_a_version_twice_keeps_its_deletions(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    full, table = Tables(spark, base), os.path.join(scratch, "profiles")
    create_profile_table(CareerBuild(spark, base), table)
    most = full.batting.groupBy("playerID").agg(F.sum("G").alias("g")).orderBy(F.desc("g"), "playerID").limit(5)
    players = [r.playerID for r in most.collect()]
    # Two of the five players lose all their season rows, so they leave the pool.
    gone = players[:2]
    left = {n: getattr(full, n).where(~F.col("playerID").isin(gone)) for n in ("batting", "pitching", "fielding")}
    touched = spark.createDataFrame([(p,) for p in players], "playerID string")
    results = []
    for _ in range(2):
        upsert_profiles(spark, table, Tables(spark, base, left), touched, version=1)
        results.append(sorted(map(repr, current_profiles(spark, table).collect())))
    assert results[0] == results[1]
    owners = {r.owner for r in current_profiles(spark, table).collect()}
    assert owners and not owners & set(gone)


def test_qualification_changes_go_on_after_a_restart_or_a_repeated_batch(spark, scratch):
    sources = {name: os.path.join(scratch, name) for name in ("batting", "pitching")}
    state = os.path.join(scratch, "state")

    def arrive(name, *rows):
        schema = schemas.TABLES[name]
        full = [tuple(dict(zip(("playerID", "G", "GS"), row)).get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(sources[name])

    changes = lambda: sorted(tuple(r) for r in qualification.qualification_changes(spark, *sources.values(), state).collect())
    arrive("batting", ("a", 499), ("b", 500), ("c", None))
    arrive("pitching", ("c", 10, None))
    first = [("b", 1, None, "position")]
    assert changes() == first and changes() == first
    arrive("batting", ("a", 1))
    arrive("pitching", ("b", 150, 120), ("c", 300, 0))
    second = [("a", 1, None, "position"), *first, ("b", 2, "position", "starter"), ("c", 1, None, "reliever")]
    assert changes() == second
    # Starts turn into relief games: b is neither starter nor reliever then, but still bats often enough.
    arrive("pitching", ("b", 120, 0), ("c", 400, 400))
    third = sorted([*second, ("b", 3, "starter", "position"), ("c", 2, "reliever", "starter")])
    assert changes() == third

    totals = spark.createDataFrame([("a", 600, 0, 0), ("z", 900, 0, 0)], "playerID string, G_bat long, G_pit long, GS_pit long")
    repeat = qualification.report_batch(f"{state}/events")
    repeat(totals, 0)  # batch 0 is complete, so nothing is written
    os.makedirs(f"{state}/events/batch-000000099-broken")  # an attempt that did not finish
    repeat(totals, 99)
    assert sorted(tuple(r) for r in qualification.written_events(spark, f"{state}/events").collect()) == [*third, ("z", 1, None, "position")]


def test_files_that_arrive_together_make_one_batch(spark, data_dir, scratch):
    batting = read_table(spark, os.path.join(data_dir, "sf0.001"), "batting")
    source = os.path.join(scratch, "incoming")
    batting.repartition(5).write.parquet(source)
    results = []
    for name, files, batches in (("together", {}, 1), ("single", {"max_files_per_trigger": 1}, 5)):
        totals = os.path.join(scratch, name)
        run_stream(spark, source, os.path.join(scratch, f"{name}-checkpoint"), totals, **files)
        assert spark.read.parquet(totals).select("batch_id").distinct().count() == batches
        results.append(sorted(tuple(r) for r in current_totals(spark, totals).collect()))
    assert results[0] == results[1]


def test_season_rows_that_arrive_together_make_one_update(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    source, state = os.path.join(scratch, "arriving"), os.path.join(scratch, "state")
    as_season_rows("batting", read_table(spark, base, "batting").limit(20)).repartition(3).write.parquet(source)
    refresh_profiles(spark, Tables(spark, base), source, state)
    assert spark.read.parquet(f"{state}/arrived").select("batch_id").distinct().count() == 1
