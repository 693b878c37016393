"""Small inputs worked out by hand: data changes between runs, folder tables,
odd lines and the jobs that repair or decide something. All rows are made up."""

from __future__ import annotations

import datetime
import os
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from matchstats.functions import split_fields, without_accents
from matchstats.functions.text import report_line
from matchstats.jobs import goals as goal_jobs
from matchstats.jobs import quality, reports, streams
from matchstats.operators.graph import bfs_hops, connected_components
from matchstats.plans import chronicle
from matchstats.plans.confederations import team_name_suggestions
from matchstats.plans.finals import edition_summaries, tournament_winners
from matchstats.plans.goals import hat_tricks, outcomes_by_lead
from matchstats.sources import ingest
from matchstats.sources.files import input_id, read_exports, replace_output, work_path, work_root
from matchstats.sources.tables import GOALSCORERS_COLUMNS, RESULTS_COLUMNS, read_confederation_entries

RESULTS = ", ".join(f"{c} string" for c in RESULTS_COLUMNS)
GOALS = ", ".join(f"{c} string" for c in GOALSCORERS_COLUMNS)


def _match(date, home, away, h, a, tournament="Friendly"):
    return (date, home, away, h, a, tournament, "City", "Country", "FALSE")


def _goal(date, home, away, team, minute="10"):
    return (date, home, away, team, "Player", minute, "FALSE", "FALSE")


def test_trailing_empty_fields_before_a_carriage_return_stay(spark):
    rows = spark.createDataFrame([("a,b,,\r",), ("a,b,,",), (",,",)], "v string").select(split_fields("v")).collect()
    assert [r[0] for r in rows] == [["a", "b", "", ""], ["a", "b"], []]


def test_components_and_distances_of_long_chains(spark):
    edges = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(20)] + [("x", "y"), ("y", "y")]
    both = spark.createDataFrame(edges + [(b, a) for a, b in edges], "src string, dst string")
    nodes = both.select(F.col("src").alias("node")).unionByName(spark.createDataFrame([("alone",)], "node string"))
    found = {r["node"]: r["component"] for r in connected_components(nodes, both).collect()}
    assert found == {**{f"n{i:02d}": "n00" for i in range(21)}, "x": "x", "y": "x", "alone": "alone"}
    hops = {r["node"]: r["hops"] for r in bfs_hops(nodes, both, "n00").collect()}
    assert hops == {f"n{i:02d}": i for i in range(21)}


def test_a_second_run_sees_changed_results_and_leaves_other_folders_alone(spark, tmp_path):
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    for folder, score in ((one, "2"), (two, "0")):
        spark.createDataFrame([_match("2020-01-01", "Serbia", "Peru", score, "1")], RESULTS).write.parquet(f"{folder}/results.parquet")
    assert reports.head_to_head(spark, one).first()["WinPercentage"] == 100
    first = reports.clean_sheet_streaks(spark, one)
    reports.clean_sheet_streaks(spark, two)
    assert first.count() == 0
    rows = spark.createDataFrame([_match("2020-01-01", "Serbia", "Peru", "0", "1")], RESULTS)
    rows.write.mode("overwrite").parquet(f"{one}/results.parquet")
    assert reports.head_to_head(spark, one).first()["WinPercentage"] == 0


def test_streams_read_folder_tables_and_parts_that_arrive_later(spark, tmp_path):
    folder = str(tmp_path)
    goals = [_goal("2020-01-01", "A", "B", "A", m) for m in ("61", "70", "80", "90")]
    spark.createDataFrame([_match("2020-01-01", "A", "B", "4", "0")], RESULTS).write.parquet(f"{folder}/results.parquet")
    spark.createDataFrame(goals[:3], GOALS).repartition(3).write.parquet(f"{folder}/goalscorers.parquet")
    assert streams.live_match_goals_stream(spark, folder).first()["home_goals"] == 3
    assert streams.late_goal_matches_stream(spark, folder).count() == 0
    spark.createDataFrame(goals[3:], GOALS).write.mode("append").parquet(f"{folder}/goalscorers.parquet")
    assert streams.live_match_goals_stream(spark, folder).first()["home_goals"] == 4
    assert [(r["HomeTeam"], r["LateGoals"], r["TotalGoals"]) for r in streams.late_goal_matches_stream(spark, folder).collect()] == [("A", 4, 4)]
    assert {r["team"] for r in streams.team_records_stream(spark, folder).collect()} == {"A", "B"}


def test_jobs_read_csv_exports(spark, tmp_path):
    rows = [_match("2020-01-01", "Serbia", "Peru", "2", "1"), _match("2021-01-01", "Peru", "Serbia", "2", "2")]
    spark.createDataFrame(rows, RESULTS).write.parquet(f"{tmp_path}/p/results.parquet")
    spark.createDataFrame(rows, RESULTS).write.option("header", True).csv(f"{tmp_path}/c/results.csv")
    assert reports.head_to_head(spark, f"{tmp_path}/c").collect() == reports.head_to_head(spark, f"{tmp_path}/p").collect()


def test_ingest_writes_a_typed_table_and_a_quarantine(spark, tmp_path):
    rows = [_match("2020-01-01", " A ", "B", "2", "NA"), _match("soon", "A", "B", "1", "1"), _match("2020-01-02", "A", "B", "x", "1")]
    found = ingest.classify_results(spark.createDataFrame(rows, RESULTS))
    quality.write_ingested(found, ingest.RESULTS_TYPED, RESULTS_COLUMNS, f"{tmp_path}/t")
    typed = spark.read.parquet(f"{tmp_path}/t/typed")
    assert dict(typed.dtypes)["date"] == "date" and dict(typed.dtypes)["home_score"] == "int"
    assert typed.columns == ingest.RESULTS_TYPED
    assert [tuple(r)[:5] for r in typed.collect()] == [(datetime.date(2020, 1, 1), "A", "B", 2, None)]
    aside = spark.read.parquet(f"{tmp_path}/t/quarantine").collect()
    assert sorted(r["reason"] for r in aside) == ["bad_date", "bad_score"]


def test_strict_scores_skip_or_stop(spark, tmp_path):
    rows = [_match("d", "A", "B", " +2", "1"), _match("d", "A", "C", "1.0", "1"), _match("d", "A", "D", None, "1")]
    spark.createDataFrame(rows, RESULTS).write.parquet(f"{tmp_path}/results.parquet")
    assert [tuple(r) for r in quality.cast_int_strict(spark, str(tmp_path)).collect()] == [("d", "A", "B", 2, 1)]
    with pytest.raises(Exception, match="malformed score"):
        quality.cast_int_strict(spark, str(tmp_path), "error").collect()


def test_orphan_goals_find_their_match(spark, tmp_path):
    matches = [_match("2020-01-02", "Peru", "Chile", "1", "0")] * 2 + [
        _match("2020-03-01", "Iran", "Iraq", "1", "0"), _match("2020-03-03", "Iran", "Iraq", "1", "0")]
    goals = [_goal("2020-01-02", "peru ", "Chile", "Peru"), _goal("2020-01-03", "Peru", "Chile", "Peru"),
             _goal("2020-03-02", "Iran", "Iraq", "Iran"), _goal("2020-01-02", "Peru", "Chile", "Peru")]
    spark.createDataFrame(matches, RESULTS).write.parquet(f"{tmp_path}/results.parquet")
    spark.createDataFrame(goals, GOALS).write.parquet(f"{tmp_path}/goalscorers.parquet")
    found = {(r["date"], r["home_team"]): r["match_date"] for r in quality.orphan_goal_repair(spark, str(tmp_path)).collect()}
    assert found == {("2020-01-02", "peru "): "2020-01-02", ("2020-01-03", "Peru"): "2020-01-02", ("2020-03-02", "Iran"): None}


def test_tournament_winners(spark):
    def stage(edition, no, home, away, name="Final", pens=(None, None)):
        return (edition, no, "Cup", 2000, name, f"2000-01-0{edition}", home, away, *pens)

    columns = ("edition_id long, match_no long, tournament string, season long, stage string, date string, "
               "home_team string, away_team string, home_penalties string, away_penalties string")
    stages = [stage(1, 1, "A", "B"), stage(1, 2, "C", "D", " FINAL"), stage(2, 5, "A", "B", pens=("3", " 4")),
              stage(3, 1, "A", "B"), stage(4, 1, "A", "B", "Semi-final"), stage(5, 1, "A", "B")]
    results = [_match("2000-01-01", "A", "B", "1", "0"), _match("2000-01-01", "C", "D", "0", "2"), _match("2000-01-02", "A", "B", "1", "1"),
               _match("2000-01-03", "A", "B", "1", "0"), _match("2000-01-03", "A", "B", "0", "1")]
    rows = tournament_winners(spark.createDataFrame(stages, columns), spark.createDataFrame(results, RESULTS)).collect()
    assert {r["edition_id"]: (r["champion"], r["runner_up"]) for r in rows} == {1: ("D", "C"), 2: ("B", "A"), 3: (None, None), 5: (None, None)}


def test_a_published_report_replaces_the_last_one_of_its_data(spark, tmp_path):
    def run(folder, scores):
        rows = [_match(f"2020-01-0{i + 1}", "A", "B", *s, "FIFA World Cup") for i, s in enumerate(scores)]
        spark.createDataFrame(rows, RESULTS).write.mode("overwrite").parquet(f"{tmp_path}/{folder}/results.parquet")
        return {r["Team"]: r["CleanSheetStreak"] for r in reports.clean_sheet_streaks(spark, f"{tmp_path}/{folder}").collect()}

    def published(folder):
        path = work_path(spark, "reports", input_id(spark, f"{tmp_path}/{folder}"), "output=clean_sheet_streaks")
        return {r["Team"]: int(r["CleanSheetStreak"]) for r in spark.read.csv(path, header=True).collect()}

    assert run("one", [("1", "0"), ("2", "0")]) == published("one") == {"A": 2}
    assert run("two", [("0", "1")]) == published("two") == {"B": 1}
    assert run("one", [("0", "3")]) == published("one") == {"B": 1}
    assert run("one", [("1", "1")]) == published("one") == {}
    assert published("two") == {"B": 1}


def test_a_failed_write_keeps_the_old_output(spark, tmp_path):
    path = replace_output(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="broken"):
        replace_output(spark.range(9).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), str(tmp_path), "numbers")
    assert spark.read.parquet(path).count() == 3
    assert spark.read.parquet(replace_output(spark.range(2), str(tmp_path), "numbers")).count() == 2


def test_scores_change_only_with_the_feed(spark):
    def line(no, score, day=1, key="2020-01-01,A,B"):
        return ("f.csv", no, f"{key},{score},Cup", datetime.datetime(2025, 1, day))

    results = [_match("2020-01-01", "A", "B", "1", "0"), _match("2020-01-01", " A", "B", "1.0", "0"),
               _match("2020-01-02", "A", "B", "1", "0"), _match("2020-01-02", "A", "B", "2", "0"), _match("2020-01-03", "A", "B", "NA", "NA")]
    lines = [line(2, "1,0"), line(3, "2,0"), line(3, "2,0"), line(1, "2,0", 2), line(9, "NA,NA", 3), line(8, "1,0", 4),
             line(4, "1,0", key="2020-01-02,A,B"), line(5, "NA,NA", key="2020-01-03,A,B")]
    lines = spark.createDataFrame(lines, "file_name string, line_no long, value string, received_at timestamp_ntz")
    found = sorted(map(tuple, chronicle.match_score_history(spark.createDataFrame(results, RESULTS), lines).collect()), key=lambda r: (r[0], r[3]))
    days = {n: datetime.datetime(2025, 1, n) for n in range(1, 5)} | {0: None}
    assert [(r[0].day, *r[3:]) for r in found] == [
        (1, 1, 1, 0, None, days[1]), (1, 2, 2, 0, days[1], days[3]), (1, 3, None, None, days[3], days[4]), (1, 4, 1, 0, days[4], None),
        (2, 1, 1, 0, days[1], None), (3, 1, None, None, None, None)]


def test_the_title_passes_with_each_defeat_of_its_holder(spark):
    matches = [_match("2000-01-01", "A", "B", "1", "1"), _match("2000-01-02", "A", "B", "1", "0"), _match("2000-01-02", "A", "C", "0", "0"),
               _match("2000-01-03", "C", "B", "0", "2"), _match("2000-01-04", "C", "A", "3", "0"), _match("2000-01-04", "C", "A", "3", "0"),
               _match("2000-01-05", "C", "C", "0", "9"), _match("2000-01-06", "D", "C", "1", "0"), _match("2000-01-07", "D", "A", "1", "0")]
    found = chronicle.lineal_title_reigns(spark.createDataFrame(matches, RESULTS)).orderBy("reign").collect()
    assert [(r["reign"], r["team"], r["start_date"].day, r["defences"], r["lost_to"]) for r in found] == [
        (1, "A", 2, 1, "C"), (2, "C", 4, 1, "D"), (3, "D", 6, 1, None)]
    assert chronicle.lineal_title_reigns(spark.createDataFrame([], RESULTS)).collect() == []


def test_title_reigns_pass_over_years_and_leave_little_on_disk(spark):
    # Made-up matches of twelve teams over five years; the title is followed match by match.
    rng = random.Random(5)
    played = sorted((str(datetime.date(2000, 1, 1) + datetime.timedelta(days=rng.randrange(1800))), *rng.sample("ABCDEFGHIJKL", 2),
                     rng.randrange(3), rng.randrange(3)) for _ in range(3000))
    expected = []
    for day, home, away, h, a in played:
        if h != a and (not expected or expected[-1][0] == (away if h > a else home)):
            winner = home if h > a else away
            if expected:
                expected[-1][3:] = day, winner
            expected.append([winner, day, 0, None, None])
        elif expected and expected[-1][0] in (home, away):
            expected[-1][2] += 1

    def used():
        root = re.sub("^file:/*", "/", work_root(spark))
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(root) for f in files)

    before = used()
    results = spark.createDataFrame([_match(d, x, y, str(h), str(a)) for d, x, y, h, a in played], RESULTS)
    found = chronicle.lineal_title_reigns(results).orderBy("reign").collect()
    assert [r["reign"] for r in found] == list(range(1, len(expected) + 1))
    assert [[r["team"], str(r["start_date"]), r["defences"], r["end_date"] and str(r["end_date"]), r["lost_to"]] for r in found] == expected
    assert used() - before < 100 * len(played)


def test_outcomes_by_lead_moves_each_table_once(spark):
    results, goals = spark.createDataFrame([], RESULTS), spark.createDataFrame([], GOALS)
    plan = outcomes_by_lead(results, goals)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(date", plan)) == 2


def test_exports_are_read_by_the_header_of_each_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,y,z\n1,,"a,b"\n x ,y,\n')
    (tmp_path / "b.csv").write_text('more,z,y,x\nm,"",2,3\n\n')
    (tmp_path / "c.csv").write_text("z,y,x\n")
    found = read_exports(spark, str(tmp_path), ["x", "y", "z"]).collect()
    assert sorted(map(str, map(tuple, found))) == ["(' x ', 'y', None)", "('1', None, 'a,b')", "('3', '2', '')"]
    with pytest.raises(ValueError, match="header"):
        read_exports(spark, str(tmp_path), ["other"])


def test_report_rows_become_text(spark):
    report = spark.sql("SELECT 'A' AS team, DATE '2020-01-02' AS day, 33.3D AS share, 0D AS none, CAST(NULL AS INT) AS year, 7L AS n")
    assert report.select(report_line(report)).first()[0] == "A,2020-01-02,33.3,0.0,,7"


def test_edition_summaries(spark):
    def goal(date, home, away, team, scorer, own="FALSE"):
        return (date, home, away, team, scorer, "10", own, "FALSE")

    columns = ("edition_id long, match_no long, tournament string, season long, stage string, date string, "
               "home_team string, away_team string, home_penalties string, away_penalties string")
    stages = [(1, 1, "Old name", 1999, "Group", "d1", "A", "B", None, None), (1, 2, "Cup", 2000, "Group", "d1", "A", "B", None, None),
              (1, 3, "Cup", 2000, "Final", "d2", "A", "C", None, None), (2, 1, "Cup", 2004, "Group", "d3", "A", "C", None, None)]
    results = [_match("d1", "A", "B", "2", "1")] * 2 + [_match("d2", "A", "C", "0", "1"), _match("d3", "A", "C", "1", "0"), _match("d3", "A", "C", "1", "1")]
    goals = [goal("d1", "A", "B", "A", "Zoe "), goal("d1", "A", "B", "B", "Ann"), goal("d1", "A", "B", "A", "Own", "TRUE"),
             goal("d2", "A", "C", "C", " "), goal("d9", "A", "C", "C", "Ann")]
    tables = [spark.createDataFrame(stages, columns), spark.createDataFrame(results, RESULTS), spark.createDataFrame(goals, GOALS)]
    found = {r["edition_id"]: tuple(r)[1:] for r in edition_summaries(*tables).collect()}
    assert found == {1: ("Cup", 2000, 2, 2, 4, "C", ["Ann", "Zoe"], 1), 2: ("Cup", 2004, 1, 0, 0, None, [], 0)}


def test_matches_of_editions_are_not_broadcast(spark, capsys):
    stages = "edition_id long, match_no long, tournament string, season long, stage string, date string, home_team string, away_team string, home_penalties string, away_penalties string"
    tables = [spark.createDataFrame([], schema) for schema in (
        stages, *(", ".join(f"{c} string" for c in columns) for columns in (RESULTS_COLUMNS, GOALSCORERS_COLUMNS)))]
    edition_summaries(*(t.where(F.rand() >= 0) for t in tables)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [date#" in plan
    assert not re.search(r"BroadcastHashJoin \[date#.*\], Inner", plan)


def _edits(a, b):
    """Edit distance, one row of the table at a time."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _folded(name):
    bare = name.strip("".join(map(chr, range(33))) + "\u00a0").lower()
    return "".join(c for c in unicodedata.normalize("NFD", bare) if not unicodedata.category(c).startswith("M"))


def _suggested(unlisted, listed):
    """All pairs of names compared."""
    for name in unlisted:
        near = [(_edits(_folded(name), _folded(other)), other) for other in listed]
        near = [(n, other) for n, other in near if n <= min(2, len(_folded(name)) // 5, len(_folded(other)) // 5)]
        yield from ((name, other, n) for n, other in near if n == min(near)[0])


def test_name_suggestions_equal_a_comparison_of_all_pairs(spark):
    listed = ["Peru", "Chile", "Côte d'Ivoire", "Curaçao", "Czech Republic", "Slovakia", "Slovenia", "Northern Ireland", "a", "\u00a0", "Réunion", "Sint Maarten"]
    unlisted = ["peru\u00a0", "Perv", "Chle", "Chille", "Cote d'Ivoire", "Cote dIvoir", "curacao", "CURACAOO", "zech Republi", "Slovekia", "Slovnia",
                "Slovvenia", "Norhtern Ireland", "NorthernIreland!", "A", "b", "\u00a0\u00a0", "Re\u0301union", "Saint Marten", "Saint Martin", "x" * 3000]
    results = spark.createDataFrame([_match("d", name, "Peru", "1", "0") for name in unlisted * 2], RESULTS)
    entries = spark.createDataFrame([(i, "C", name) for i, name in enumerate(listed)], "seq long, confederation string, team string")
    found = team_name_suggestions(results, entries).select("team", "suggestion", "edits").collect()
    assert sorted(map(tuple, found)) == sorted(_suggested(unlisted, listed))


def test_name_suggestions_on_the_tables(spark, sf001):
    unlisted = [r["team"] for r in goal_jobs.unknown_teams(spark, sf001).collect()]
    listed = {r["team"] for r in goal_jobs.confederation_dimension(spark, sf001).select("team").collect()}
    found = goal_jobs.team_name_suggestions(spark, sf001).select("team", "suggestion", "edits").collect()
    assert sorted(map(tuple, found)) == sorted(_suggested(unlisted, listed))


def test_accents_go_and_other_letters_stay(spark):
    row = spark.createDataFrame([("Ångström São e\u0301 ǖ ø ß Ω 한",)], "v string").select(without_accents("v")).first()
    assert row[0] == "Angstrom Sao e u ø ß Ω 한"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_changes_are_those_of_a_merged_table(spark, folder, request, tmp_path):
    data = request.getfixturevalue(folder)
    quality.results_upsert(spark, data).select(*RESULTS_COLUMNS).write.parquet(f"{tmp_path}/results.parquet")
    goals, entries = reports.read_goalscorers(spark, data), read_confederation_entries(spark, data)
    lines = [{}, {}]
    for count, where in zip(lines, (data, str(tmp_path))):
        for r in reports.reports_from_exports(reports.read_results(spark, where), goals, entries).collect():
            count[tuple(r)] = count.get(tuple(r), 0) + 1
    changed = {(*key, lines[0].get(key, 0), lines[1].get(key, 0)) for key in lines[0].keys() | lines[1].keys()}
    found = [tuple(r) for r in reports.report_changes(spark, data).collect()]
    assert len(found) == len(set(found)) and set(found) == {r for r in changed if r[2] != r[3]}
