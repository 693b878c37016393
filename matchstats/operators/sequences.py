"""Ordered per-team sequences: numbering, runs (gaps and islands), rolling sums.

A team's history is ordered by date and then by tie-break columns. The naive
plan, one window partitioned by team, sorts each team's whole history in a
single task, so one team holding a large share of all rows becomes the
bottleneck of the job. These operators split the work in two levels instead:

1. rows are numbered and labelled inside each ``(team, year)`` group, a window
   whose groups hold one team's matches of one calendar year;
2. each ``(team, year)`` group is reduced to a one-row summary (row count,
   failures) and a running sum over a team's summaries gives every year its
   offset. A team has at most one summary per calendar year, so this window's
   largest group is bounded by the calendar, not by the size of the data.

Joining the offsets back gives every row its position in the team's order and
the number of failing rows before it, which is all a runs query needs: the
runs themselves are then an ordinary ``groupBy`` with partial aggregation. The
rows themselves are shuffled once, by team and year; everything else that moves
is a summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding


# Copies of a row that are written out from one array at a time.
EXPANDED = 10_000
# Rows that one task is to sort or group at most, as long as no single key has more.
ROWS_PER_PART = 250_000


def _order(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def parts_for(df: DataFrame) -> int:
    """How many parts to deal rows into: as many as the session's shuffles have, or more
    where they would be large, so the memory of a task does not grow with the table."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.count() // ROWS_PER_PART + 1)


def number_blocks(
    df: DataFrame,
    key: str,
    date_col: str,
    tie_break: Sequence[Column | str],
    flag: str | None = None,
    prefix_sums: dict[str, str] | None = None,
) -> DataFrame:
    """Identical rows collapsed into blocks and numbered in the key's order.

    One row per distinct input row, with ``_copies`` (how many times it
    occurs), ``_first_seq`` (the 1-based position of its first copy in the
    key's ``(date, *tie_break)`` order), ``_fails_first`` (with ``flag``: false
    flags before its first copy) and, for each ``prefix_sums`` entry, the sum
    of that column over the key's rows before its first copy.

    It also has ``_year`` and ``_in_year``, the key's rows of that year before it.

    Copies are merged as soon as the rows of a key and year have come together,
    so a group of repeated rows, however large, reaches the windows as one row.
    Equal order values are broken by the remaining columns, so identical rows are
    contiguous.
    """
    columns = df.columns
    sums = dict(prefix_sums or {})
    # Rows are not combined before the shuffle: hardly any are equal, and tables of
    # different rows would fill the memory of the tasks that read the input.
    # Naming the number of parts keeps Spark from joining small parts to large ones.
    # Rows without a key or date have no place in any order. Both uses of the blocks
    # need the same rows, or each would have a shuffle of its own.
    dated = df.withColumn("_year", F.year(date_col)).where(F.col(key).isNotNull() & F.col("_year").isNotNull())
    dealt = dated.repartition(parts_for(dated), key, "_year")
    blocks = dealt.groupBy(*columns, "_year").agg(F.count(F.lit(1)).alias("_copies"))
    if flag is not None:
        blocks = blocks.withColumn("_fail", (~F.col(flag)).cast("long"))
        sums["_fail"] = "_fails_first"
    named = {c for c in tie_break if isinstance(c, str)}
    rest = [c for c in columns if c not in (key, date_col) and c not in named]
    order = [F.col(date_col), *_order(tie_break), *[F.col(c) for c in rest]]
    earlier_in_year = Window.partitionBy(key, "_year").orderBy(*order).rowsBetween(_UNBOUNDED, -1)
    weighted = {"_rows": F.col("_copies"), **{f"_v{i}": F.col("_copies") * F.col(v) for i, v in enumerate(sums)}}
    ranked = blocks.withColumns(
        {f"_in{name}": F.coalesce(F.sum(value).over(earlier_in_year), F.lit(0)) for name, value in weighted.items()})

    # The summaries come from the same blocks, so they reuse the shuffle above.
    years = blocks.groupBy(key, "_year").agg(*[F.sum(value).alias(name) for name, value in weighted.items()])
    before = Window.partitionBy(key).orderBy("_year").rowsBetween(_UNBOUNDED, -1)
    years = years.select(key, "_year", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off{c}") for c in weighted])

    # One offset row per key and year: they grow with the number of keys and are
    # never broadcast. The ranked side is already partitioned on (key, year); only
    # the offsets move.
    out = ranked.join(years.hint("merge"), on=[key, "_year"], how="inner")
    results = {"_first_seq": (F.col("_off_rows") + F.col("_in_rows") + 1).cast("long"), "_in_year": F.col("_in_rows")}
    for i, value in enumerate(sums):
        results[sums[value]] = F.col(f"_off_v{i}") + F.col(f"_in_v{i}")
    return out.withColumns(results).drop(*[f"{part}{name}" for part in ("_off", "_in") for name in weighted])


def number_rows(
    df: DataFrame,
    key: str,
    date_col: str,
    tie_break: Sequence[Column | str],
    flag: str | None = None,
    seq_col: str = "seq",
    fails_col: str = "fails_before",
    prefix_sums: dict[str, str] | None = None,
) -> DataFrame:
    """Number each key's rows from 1 in ``(date, *tie_break)`` order.

    With ``flag`` (a non-null boolean column), also adds ``fails_col``: how many
    of the key's rows before this one have a false flag. ``prefix_sums`` maps
    numeric columns to outputs holding their sum over all of the key's rows
    before this one (0 for the first row). Rows with a NULL date must be
    removed beforehand. Rows equal in every order column get consecutive
    numbers.

    The numbering runs on blocks of identical rows (:func:`number_blocks`);
    each block is then expanded back into its copies, copy ``i`` taking
    position ``first + i``.
    """
    sums = dict(prefix_sums or {})
    firsts = {v: f"_first_{i}" for i, v in enumerate(sums)}
    blocks = number_blocks(df, key, date_col, tie_break, flag=flag, prefix_sums=firsts)
    # In two steps, so no array grows with the number of copies.
    rows = blocks.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(EXPANDED).cast("long"))))
    last = F.least(F.col("_from") + EXPANDED, F.col("_copies")) - 1
    rows = rows.withColumn("_i", F.explode(F.sequence(F.col("_from"), last))).drop("_from")
    cols = {seq_col: F.col("_first_seq") + F.col("_i")}
    if flag is not None:
        cols[fails_col] = F.col("_fails_first") + F.col("_i") * F.col("_fail")
    for value, out in sums.items():
        cols[out] = F.col(firsts[value]) + F.col("_i") * F.col(value)
    helpers = ["_copies", "_first_seq", "_year", "_in_year", "_i", *firsts.values()]
    if flag is not None:
        helpers += ["_fail", "_fails_first"]
    return rows.withColumns(cols).drop(*helpers)


def runs(
    df: DataFrame,
    key: str,
    date_col: str,
    tie_break: Sequence[Column | str],
    succeeds: Column,
    breaker_col: str = "opponent",
) -> DataFrame:
    """Every maximal run of consecutive succeeding rows of each key.

    One row per run: ``key, start_seq, length, start_date, end_date, broken_by``
    where ``start_seq`` is the 1-based position of the run's first row in the
    key's order and ``broken_by`` is ``breaker_col`` of the row right after the
    run (NULL when the run reaches the key's last row). ``succeeds`` must never
    be NULL.

    A row's segment is the number of failing rows before it, so a segment is a
    run followed by the single row that ended it; one ``groupBy(key, segment)``
    then yields all run attributes at once. Segments are put together year by year
    first, and failing rows that follow another failing row of their year end no
    run, so they are left out before anything moves. It works on blocks of identical
    rows: a succeeding block adds all its copies to one run, and a failing
    block ends the run before it with its first copy (its other copies end
    empty runs).
    """
    flagged = df.select(key, date_col, *[c for c in tie_break if isinstance(c, str) and c not in (key, date_col)],
                        breaker_col, succeeds.alias("_ok"))
    flagged = flagged.select(*dict.fromkeys(flagged.columns))
    blocks = number_blocks(flagged, key, date_col, tie_break, flag="_ok")
    ok = F.col("_ok")
    in_year = blocks.groupBy(key, "_year", F.col("_fails_first").alias("_segment")).agg(
        F.sum(F.when(ok, F.col("_copies")).otherwise(F.lit(0))).alias("length"),
        F.min(F.when(ok, F.col("_first_seq"))).alias("start_seq"),
        F.min(F.when(ok, F.col(date_col))).alias("start_date"),
        F.max(F.when(ok, F.col(date_col))).alias("end_date"),
        F.max(F.when(~ok, F.col(breaker_col))).alias("broken_by"),
        F.min("_in_year").alias("_in_year"),
    )
    # A run can only reach into a year up to the first of its rows.
    grouped = in_year.where((F.col("length") > 0) | (F.col("_in_year") == 0)).groupBy(key, "_segment").agg(
        F.sum("length").alias("length"),
        F.min("start_seq").alias("start_seq"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.max("broken_by").alias("broken_by"),
    )
    return grouped.where(F.col("length") > 0).select(
        key, "start_seq", F.col("length").cast("long").alias("length"), "start_date", "end_date", "broken_by"
    )


def longest_run_per_key(run_rows: DataFrame, key: str) -> DataFrame:
    """Each key's longest run, the earliest one when several are equally long.

    A ``max`` over a struct ordered by (length, -start_seq) is an ordinary
    aggregate with map-side partial aggregation, so a key with many runs never
    lands whole in one task."""
    best = F.max(
        F.struct(
            F.col("length"),
            (-F.col("start_seq")).alias("_neg_start"),
            F.col("start_seq"),
            F.col("start_date"),
            F.col("end_date"),
            F.col("broken_by"),
        )
    ).alias("_best")
    return run_rows.groupBy(key).agg(best).select(
        key,
        F.col("_best.start_seq").alias("start_seq"),
        F.col("_best.length").alias("length"),
        F.col("_best.start_date").alias("start_date"),
        F.col("_best.end_date").alias("end_date"),
        F.col("_best.broken_by").alias("broken_by"),
    )


def rolling_sum(
    df: DataFrame,
    key: str,
    seq_col: str,
    value: str,
    width: int,
    sum_col: str,
    count_col: str,
    block: int = 4096,
) -> DataFrame:
    """Sum of ``value`` over each row and up to ``width - 1`` rows before it in the
    key's ``seq`` order (``seq`` numbered from 1 without gaps), with the number
    of rows in that frame. See :func:`rolling_sums`."""
    return rolling_sums(df, key, seq_col, {value: sum_col}, width, count_col, block)


def rolling_sums(
    df: DataFrame,
    key: str,
    seq_col: str,
    sums: dict[str, str],
    width: int,
    count_col: str,
    block: int = 4096,
) -> DataFrame:
    """For each ``value -> output`` of ``sums``, the sum of ``value`` over each
    row and up to ``width - 1`` rows before it in the key's ``seq`` order, plus
    the number of rows in that frame as ``count_col``.

    Rows are cut into blocks of ``block`` consecutive positions per key. The
    last ``width - 1`` rows of each block are copied into the next block as
    look-back context, so every window runs within a ``(key, block)`` group of
    at most ``block + width - 1`` rows, whatever the size of the key.
    """
    if width < 1 or block < width:
        raise ValueError("need 1 <= width <= block")
    pos = F.col(seq_col) - 1
    home_block = F.floor(pos / block).cast("long")
    blocks = F.when((pos % block) >= block - (width - 1), F.array(home_block, home_block + 1)).otherwise(
        F.array(home_block)
    )
    # One pass over the input: position 0 of the exploded array is the row's own
    # block, position 1 (last rows of a block only) the copy used as context.
    both = df.select("*", F.posexplode(blocks).alias("_copy", "_block"))
    frame = Window.partitionBy(key, "_block").orderBy(seq_col).rowsBetween(-(width - 1), 0)
    cols = {out: F.sum(value).over(frame) for value, out in sums.items()}
    cols[count_col] = F.count(F.lit(1)).over(frame)
    out = both.withColumns(cols)
    return out.where(F.col("_copy") == 0).drop("_block", "_copy")
