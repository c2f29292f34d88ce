"""Plan checks: no Python evaluation, no cartesian products over facts, no window
without a partition key over fact data, filters and columns pushed to the scans."""

import os

import pytest
from pyspark.sql import functions as F

from dugout.operators import careers
from dugout.plans import jobs
from dugout.plans.build import CareerBuild


def executed(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_is_native_and_partitioned(spark, data_dir):
    plan = executed(CareerBuild(spark, os.path.join(data_dir, "sf0.001")).profiles)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.hall_of_fame_inductees(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(inducted), IsNotNull(category), EqualTo(inducted,Y), EqualTo(category,Player)]" in plan
    assert "ReadSchema: struct<playerID:string,inducted:string,category:string>" in plan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    a = sorted(tuple(r) for r in jobs.mlb_id_cascade(spark, base).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in jobs.mlb_id_cascade(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_statistics_equal_the_direct_career_lines(spark, data_dir, folder):
    """The profile build takes its totals from team-level aggregates; they must equal
    the career lines and span aggregated straight from the fact rows."""
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    profiles = CareerBuild(spark, base).pool_profiles
    direct = [
        (jobs.career_batting_lines(spark, base), careers.BATTING_LINE_COLUMNS[1:]),
        (jobs.career_pitching_lines(spark, base), careers.PITCHING_LINE_COLUMNS[1:]),
        (jobs.career_span(spark, base), ["firstYear", "lastYear"]),
    ]
    for lines, columns in direct:
        shared = [c for c in columns if c in profiles.columns]
        assert shared
        mine = profiles.select(F.col("id").alias("playerID"), *shared)
        theirs = profiles.select(F.col("id").alias("playerID")).join(lines.select("playerID", *shared), "playerID", "left")
        assert mine.exceptAll(theirs).count() == 0
        assert theirs.exceptAll(mine).count() == 0


# Queries that link every people player, with the number of their broadcasts.
LINKED = {
    jobs.mlb_id_exact: 1,
    jobs.ambiguous_name_matches: 1,
    jobs.linkage_conflicts: 3,  # the cascade twice, and the few shared IDs
    jobs.match_audit: 1,
    jobs.mlb_id_by_name: 1,
    jobs.mlb_id_by_truncated_key: 1,
    jobs.mlb_id_cascade: 1,
    jobs.war_by_name: 1,
    jobs.war_by_stripped_key: 1,
    jobs.war_by_truncated_key: 1,
    jobs.war_cascade: 1,
    jobs.war_exact: 1,
}


@pytest.mark.parametrize("query", LINKED, ids=lambda q: q.__name__)
def test_linking_broadcasts_only_the_candidates_of_the_empty_key(spark, data_dir, query):
    """Whatever the files' sizes, the players' keys never pass through the driver."""
    plan = query(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastExchange") == LINKED[query]


def test_profiles_start_from_stored_careers_and_link_only_the_pool(spark, data_dir):
    build = CareerBuild(spark, os.path.join(data_dir, "sf0.001"))
    build.store_pool_careers()
    plan = build.profiles._jdf.queryExecution().executedPlan().toString()
    assert "fielding.parquet" in plan
    assert "batting.parquet" not in plan and "pitching.parquet" not in plan  # season rows are summed once
    links = build.pool_cascade
    want = build.cascade.join(build.pool.select("playerID"), "playerID", "left_semi").select(*links.columns)
    assert sorted(map(repr, links.collect())) == sorted(map(repr, want.collect()))
