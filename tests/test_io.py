"""Sources and sinks: CSV ingest, JSON-lines export with explicit nulls, read back."""

import json
import os

import pytest
from pyspark.sql import functions as F

from dugout.plans import profiles as profile_jobs
from dugout.plans.build import CareerBuild
from dugout.sources import csv_tables, files, schemas


def write_text(path, text, bom=False):
    with open(path, "wb") as f:
        if bom:
            f.write(b"\xef\xbb\xbf")
        f.write(text.replace("\n", "\r\n").encode("utf-8"))


def test_csv_scan_binds_by_name_nulls_tokens_and_casts(spark, scratch):
    path = os.path.join(scratch, "teams.csv")
    # Columns reordered and an extra column, as files from other exports may be.
    write_text(path, "name,extra,yearID,teamID,W,L,lgID,line_no\n"
                     "Red Sox,x,1990,BOS,88.0,74,AL,1\n"
                     "NA,y,,NYA,NULL,,AL,2\n"
                     "Ñandú,z,1991,,90,72,,3\n", bom=True)
    df = files.read_csv_table(spark, path, schemas.TEAMS)
    rows = sorted(df.collect(), key=lambda r: r.line_no)
    assert df.columns == [f.name for f in schemas.TEAMS.fields]
    assert tuple(rows[0]) == ("BOS", 1990, "AL", "Red Sox", 88, 74, 1)
    assert tuple(rows[1]) == ("NYA", None, "AL", None, None, None, 2)
    assert tuple(rows[2]) == (None, 1991, None, "Ñandú", 90, 72, 3)


def test_json_lines_round_trip_keeps_nulls_and_replaces_output(spark, scratch):
    out = os.path.join(scratch, "profiles")
    first = spark.createDataFrame([("a", None, ["1B"]), ("b", 3.5, [])], "id string, WAR double, pos array<string>")
    files.write_json_lines(first, out)
    run = files.current_run(spark, out)
    text = "".join(open(os.path.join(run, f), encoding="utf-8").read() for f in os.listdir(run) if f.endswith(".json"))
    earlier = files.read_json_lines(spark, out, first.schema)
    assert '"WAR":null' in text
    second = spark.createDataFrame([("c", 1.0, ["OF", "1B"])], first.schema)
    files.write_json_lines(second, out)
    back = files.read_json_lines(spark, out, first.schema).collect()
    assert [tuple(r) for r in back] == [("c", 1.0, ["OF", "1B"])]
    assert earlier.count() == 2  # results read before stay valid


def test_a_failed_write_leaves_the_previous_output_readable(spark, scratch):
    out = os.path.join(scratch, "profiles")
    good = spark.createDataFrame([("a",)], "id string")
    files.write_json_lines(good, out)
    failing = spark.range(200).repartition(4).select(
        F.when(F.col("id") == 57, F.raise_error(F.lit("interrupted for the test"))).otherwise(F.lit("b")).alias("id"))
    with pytest.raises(Exception, match="interrupted"):
        files.write_json_lines(failing, out)
    assert [r.id for r in files.read_json_lines(spark, out, good.schema).collect()] == ["a"]


def test_missing_ids_lists_absent_null_and_zero(spark, scratch):
    out = os.path.join(scratch, "export")
    os.makedirs(out)
    with open(os.path.join(out, "part-0.json"), "w", encoding="utf-8") as f:
        f.write('{"id":"a","name":"A","mlbID":null}\n{"id":"b","name":null}\n'
                '{"id":"c","name":"C","mlbID":0}\n{"id":"d","name":"D","mlbID":7}\n{"id":"e","name":"E","mlbID":-3}\n')
    listed = profile_jobs.missing_ids(profile_jobs.read_profiles(spark, out))
    assert sorted(tuple(r) for r in listed.collect()) == [("a", "A"), ("b", None), ("c", "C")]


def test_export_round_trip_equals_built_profiles(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "export")
    written = profile_jobs.career_profiles(spark, base, out)
    assert written.columns == schemas.PROFILE_COLUMNS
    assert written.where(F.col("role").isNull() | F.col("positionsPlayed").isNull()).count() == 0
    a = sorted(tuple(r) for r in written.collect())
    again = profile_jobs.career_profiles(spark, base, out)
    assert a == sorted(tuple(r) for r in again.collect())
    ids = [r[0] for r in a]
    assert len(ids) == len(set(ids))
    report = spark.read.json(files.current_run(spark, profile_jobs.reports_dir(out) + "/pool_summary")).first()
    assert report.exported == len(a)


def test_rebuild_after_an_interrupted_write_equals_one_clean_run(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "profiles")
    # A write that fails part-way through its job stands in for an interrupted run.
    failing = spark.range(200).repartition(4).select(
        F.when(F.col("id") == 57, F.raise_error(F.lit("interrupted for the test"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        failing.write.mode("overwrite").json(out)
    # A stale part file from an older run; the row is made up for the test.
    os.makedirs(out, exist_ok=True)
    with open(os.path.join(out, "part-99999-stale.json"), "w", encoding="utf-8") as f:
        f.write(json.dumps({"id": "stale01", "role": "position", "mlbID": 1, "WAR": 1.0}) + "\n")

    got = sorted(tuple(r) for r in profile_jobs.profile_rebuild_restart(spark, base, out).collect())
    want = sorted(tuple(r) for r in CareerBuild(spark, base).profiles.select("id", "role", "mlbID", "WAR").collect())
    assert got == want
    assert all(r[0] != "stale01" for r in got)


def test_csv_scan_reads_doubled_quotes_and_quoted_line_breaks(spark, scratch):
    path = os.path.join(scratch, "teams.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('teamID,yearID,lgID,name,W,L,line_no\nAAA,1990,X,"The ""Big"", Club",1,2,1\nBBB,1990,X,"Two\nlines",3,4,2\n')
    rows = files.read_csv_table(spark, path, schemas.TEAMS, multi_line=True).orderBy("line_no").collect()
    assert [(r.name, r.W, r.L) for r in rows] == [('The "Big", Club', 1, 2), ("Two\nlines", 3, 4)]


def test_csv_tables_keep_text_numbers_and_row_order(spark, scratch):
    # Made-up rows: headers in another order, a column more, 2B and 3B, and odd text.
    path = os.path.join(scratch, "Batting.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('3B,more,playerID,2B,teamID,lgID,' + ",".join(
            n for n in schemas.BATTING.fieldNames() if n not in ("playerID", "doubles", "triples", "teamID", "lgID")) + "\n")
        f.write('3,x,a,2,"",' + "," * 17 + "\n" + '4,x," b ",,"Two\nlines, ""so""",NA' + "," * 17 + "\n")
    rows = csv_tables.read_csv_rows(spark, path, schemas.BATTING, csv_tables.HEADERS["batting"]).collect()
    assert [(r.playerID, r.doubles, r.triples, r.teamID, r.lgID, r.G) for r in rows] == [
        ("a", 2, 3, "", None, None), (" b ", None, 4, 'Two\nlines, "so"', "NA", None)]
    folder = os.path.join(scratch, "Teams.csv")
    os.makedirs(folder)
    for part, names in (("part-1.csv", ["A"]), ("part-2.csv", ["B", "C", "D"])):
        with open(os.path.join(folder, part), "w", encoding="utf-8") as f:
            f.write("teamID,yearID,lgID,name,W,L\n" + "".join(f"{n},1990,,{n},1,2\n" for n in names))
    ordered = csv_tables.read_csv_rows(spark, folder, schemas.TEAMS).orderBy("line_no").collect()
    assert [r.teamID for r in ordered] == ["A", "B", "C", "D"]


def test_release_diff_names_changed_fields(spark):
    row = lambda **values: tuple(values.get(f.name) for f in schemas.PROFILE.fields)
    before = spark.createDataFrame([row(id="a", WAR=1.0), row(id="b", positionsPlayed=["OF", "1B"]), row(id="c")], schemas.PROFILE)
    after = spark.createDataFrame([row(id="b", positionsPlayed=["1B", "OF"], G=3), row(id="c"), row(id="d", WAR=2.0)], schemas.PROFILE)
    got = sorted(tuple(r) for r in profile_jobs.release_diff(before, after).collect())
    assert got == [("a", "removed", [], 1.0, None), ("b", "changed", ["positionsPlayed", "G"], None, None), ("d", "added", [], None, 2.0)]


def test_lookup_sample_and_copies_equal_the_full_build(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    built = {r.id: r for r in CareerBuild(spark, base).profiles.collect()}
    copies = profile_jobs.two_way_variants(spark, base).collect()
    assert {r.id for r in copies} == {i for i in built if i.endswith("_alt")}
    sample = profile_jobs.pool_sample(spark, base).collect()
    assert len(sample) == min(10, len(built))
    found = profile_jobs.player_lookup(spark, base, "quorvad01").collect()
    for row in [*copies, *sample, *found]:
        assert all(row[c] == built[row.id][c] for c in row.asDict())
    plan = profile_jobs.player_lookup(spark, base, "quorvad01")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and "batting.parquet" in line]
    assert scans and all("EqualTo(playerID,quorvad01)" in line or "In(playerID" in line for line in scans)
