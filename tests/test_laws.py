"""Laws that have no SQL statement: the CSV round trip, the quantile sketch's
rank error, and plan shape (filters reach the scan, no Python in the plan)."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from matchstats.jobs import goals as goal_jobs
from matchstats.jobs import records as record_jobs
from matchstats.jobs import reports as report_jobs
from matchstats.sources.files import fresh_path, scan_csv, sink_csv
from matchstats.sources.tables import RESULTS_COLUMNS


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up names with blanks, quotes, commas, line breaks, tabs and accents.
    values = [
        (" padded ", "tab\tinside", '"quoted"', "a,b", "line\nbreak", "", None, "Curaçao", " nbsp"),
        ("trail\r", "\\back\\", '""', ",", "  ", "x", "Türkiye", None, "NA"),
    ]
    df = spark.createDataFrame(values, ", ".join(f"{c} string" for c in RESULTS_COLUMNS))
    path = fresh_path(spark, "tests", "roundtrip")
    sink_csv(df, path)
    back = scan_csv(spark, path)
    assert back.columns == RESULTS_COLUMNS
    assert Counter(tuple(r) for r in back.collect()) == Counter(values)


def test_minute_quantiles_are_within_one_percent_in_rank(spark, sf001):
    got = {r["tournament"]: (r["p50"], r["p90"]) for r in goal_jobs.approx_goal_minute_quantiles(spark, sf001).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW goalscorers AS SELECT * FROM read_parquet('{os.path.join(sf001, 'goalscorers.parquet')}')")
    con.execute(f"CREATE VIEW results AS SELECT * FROM read_parquet('{os.path.join(sf001, 'results.parquet')}')")
    from matchstats.plans.sqltext import int_

    minutes = con.sql(
        f"""SELECT r.tournament, {int_('g.minute')} AS m FROM goalscorers g JOIN results r
            ON g.date = r.date AND g.home_team = r.home_team AND g.away_team = r.away_team
            WHERE {int_('g.minute')} IS NOT NULL"""
    ).fetchall()
    by_t = {}
    for t, m in minutes:
        by_t.setdefault(t, []).append(m)
    assert set(got) == set(by_t)
    for t, ms in by_t.items():
        ms.sort()
        n = len(ms)
        for q, value in zip((0.5, 0.9), got[t]):
            target = q * n
            lo = sum(1 for m in ms if m < value)
            hi = sum(1 for m in ms if m <= value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (t, q, value)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [report_jobs.clean_sheet_leaders, report_jobs.stage_counts, record_jobs.rolling_form, goal_jobs.top_scorers],
)
def test_plans_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(goal_jobs.penalty_share_by_team(spark, sf001))
    assert "ReadSchema: struct<team:string,own_goal:string,penalty:string>" in plan
    assert "PushedFilters: [IsNotNull(own_goal), EqualTo(own_goal,FALSE)]" in plan


def test_distinct_opponent_estimates_are_within_bounds(spark, sf001, duck_sf001):
    from matchstats.plans.sqltext import strip

    got = {r["team"]: r["opponents"] for r in goal_jobs.approx_distinct_opponents(spark, sf001).collect()}
    exact = dict(
        duck_sf001.sql(
            f"""SELECT team, count(DISTINCT opp) FROM (
                    SELECT {strip('home_team')} AS team, {strip('away_team')} AS opp FROM results
                    UNION ALL SELECT {strip('away_team')}, {strip('home_team')} FROM results)
                WHERE team IS NOT NULL GROUP BY team"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    errors = [abs(got[t] - exact[t]) / max(exact[t], 1) for t in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_scan_lines_gives_one_line_per_row_plus_headers(spark, sf001):
    from pyspark.sql import functions as F

    from matchstats.jobs import operators
    from matchstats.sources.tables import read_results

    lines = operators.scan_lines(spark, sf001)
    headers = lines.where(F.col("value").startswith("date,"))
    files = lines.select("file_name").distinct().count()
    assert headers.count() == files
    assert lines.count() - files == read_results(spark, sf001).count()


def test_command_line_runs_a_job_by_name(spark, sf001):
    import tempfile

    import pyarrow.parquet as pq

    from matchstats.__main__ import find_job, main

    assert find_job("clean_sheet_streaks").__name__ == "clean_sheet_streaks"
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "streaks")
    main(["clean_sheet_streaks", sf001, out])
    assert pq.read_table(out).num_rows == 15
