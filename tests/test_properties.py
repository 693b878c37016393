"""Properties that hold for any input: counts that must add up, results that
must not depend on input order or partitioning, and plan shapes."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of
from matchstats.plans import records, reports
from matchstats.sources.tables import read_results


def test_outcomes_add_up_to_matches(spark, odd):
    table = records.team_records(read_results(spark, odd))
    assert table.where(F.col("wins") + F.col("draws") + F.col("losses") != F.col("matches")).count() == 0


def test_unpivot_doubles_the_rows(spark, odd):
    results = read_results(spark, odd)
    assert records.sides(results, dated_only=False).count() == 2 * results.count()


def test_run_lengths_add_up_to_clean_rows(spark, odd):
    results = read_results(spark, odd)
    runs = records.all_runs(results, "clean_sheet").agg(F.sum("length")).first()[0]
    timeline = records.sides(results)
    clean = timeline.where(F.col("gf").isNotNull() & F.col("ga").isNotNull() & (F.col("ga") == 0)).count()
    assert runs == clean


def test_results_do_not_depend_on_input_order_or_partitioning(spark, odd):
    results = read_results(spark, odd)
    shuffled = results.withColumn("_r", F.rand(11)).repartition(13).orderBy("_r").drop("_r")
    for plan in (reports.clean_sheet_leaders, reports.clean_sheet_streaks, records.rolling_form):
        assert_same_rows(rows_of(plan(shuffled)), rows_of(plan(results)))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(records.team_match_timeline(shuffled))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_rows(few, rows_of(records.team_match_timeline(results)))


def test_run_reports_have_no_unpartitioned_window(spark, odd):
    results = read_results(spark, odd)
    for df in (reports.clean_sheet_streaks(results), reports.clean_sheet_leaders(results),
               records.team_match_timeline(results)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for line in plan.splitlines():
            if "Window [" in line:
                # A window line reads "Window [functions], [partition keys], [order]".
                assert "], []," not in line and not line.rstrip().endswith("], []"), line
