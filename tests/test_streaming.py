"""Streaming jobs resume from their checkpoint without losing or repeating
input: files arrive in two waves with a stop in between, and the final table
equals the batch result over all files."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, rows_of
from matchstats.plans import records, reports
from matchstats.sources import feed
from matchstats.sources.tables import read_goalscorers, read_match_lines, read_results
from matchstats.streaming import jobs


def _land(table_path: str, landing: str, pieces: int, start: int, stop: int) -> None:
    """Copy rows of a table into ``landing`` as numbered Parquet files with
    increasing modification times (made-up arrivals for the test)."""
    table = pq.read_table(table_path)
    size = -(-table.num_rows // pieces)
    for i in range(start, stop):
        path = os.path.join(landing, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        stamp = 1_700_000_000 + i * 60
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def work():
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    return root, landing


def test_late_goal_stream_resumes_without_double_counting(spark, odd, work):
    root, landing = work
    results = read_results(spark, odd)
    src = os.path.join(odd, "goalscorers.parquet")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    _land(src, landing, 6, 0, 3)
    jobs.late_goal_matches_stream(spark, landing, results, out, ckpt)
    _land(src, landing, 6, 3, 6)
    got = jobs.late_goal_matches_stream(spark, landing, results, out, ckpt)
    again = jobs.late_goal_matches_stream(spark, landing, results, out, ckpt)
    expected = rows_of(reports.late_goal_matches(results, read_goalscorers(spark, odd)))
    assert_same_rows(rows_of(got), expected)
    assert_same_rows(rows_of(again), expected)


def test_team_records_stream_counts_each_match_once(spark, odd, work):
    root, landing = work
    src = os.path.join(odd, "results.parquet")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    _land(src, landing, 4, 0, 1)
    jobs.team_records_stream(spark, landing, out, ckpt)
    _land(src, landing, 4, 1, 4)
    got = jobs.team_records_stream(spark, landing, out, ckpt)
    assert_same_rows(rows_of(got), rows_of(records.team_records(read_results(spark, odd))))


def test_world_cup_goal_stream_matches_batch(spark, odd, work):
    root, landing = work
    results = read_results(spark, odd)
    _land(os.path.join(odd, "goalscorers.parquet"), landing, 3, 0, 3)
    got = jobs.world_cup_goals_stream(spark, landing, results, os.path.join(root, "o"), os.path.join(root, "c"))
    expected = reports.team_goal_span(results, read_goalscorers(spark, odd))
    assert_same_rows(rows_of(got), rows_of(expected))


def test_raw_feed_files_ingest_once_in_arrival_order(spark, odd, work):
    root, landing = work
    lines = pq.read_table(os.path.join(odd, "match_lines.parquet")).to_pandas()
    names = sorted(lines["file_name"].unique(), key=lambda n: lines[lines.file_name == n].received_at.min())
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")

    def deliver(batch):
        for name in batch:
            rows = lines[lines.file_name == name].sort_values("line_no")
            path = os.path.join(landing, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8", newline="") as fh:
                fh.write("".join(v + "\n" for v in rows["value"]))
            stamp = rows["received_at"].min().timestamp()
            os.utime(path, (stamp, stamp))

    half = len(names) // 2
    deliver(names[:half])
    jobs.match_lines_incremental_ingest(spark, landing, out, ckpt, raw_files=True)
    deliver(names[half:])
    time.sleep(0.01)
    got = jobs.match_lines_incremental_ingest(spark, landing, out, ckpt, raw_files=True)
    expected = feed.parse_lines(read_match_lines(spark, odd))
    assert_same_rows(rows_of(got), rows_of(expected))


def test_live_match_goals_stream_resumes_exactly(spark, odd, work):
    import duckdb

    root, landing = work
    src = os.path.join(odd, "goalscorers.parquet")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    _land(src, landing, 5, 0, 2)
    jobs.live_match_goals_stream(spark, landing, out, ckpt)
    _land(src, landing, 5, 2, 5)
    got = rows_of(jobs.live_match_goals_stream(spark, landing, out, ckpt))
    expected = duckdb.sql(
        f"""SELECT date, home_team, away_team,
                   count(*) FILTER (WHERE team = home_team),
                   count(*) FILTER (WHERE team <> home_team AND team = away_team),
                   count(*) FILTER (WHERE team <> home_team AND team <> away_team)
            FROM read_parquet('{src}') GROUP BY ALL"""
    ).fetchall()
    assert_same_rows(got, [tuple(r) for r in expected])
