"""Spelling variants: words that are one slip away from a much more frequent word.

Two words are near when one inserted, deleted or replaced letter turns one into
the other. Such words have nearly the same letters, so the letters of a word are
taken as a binary vector, one place for each occurrence of each letter: near words
differ in at most two places. PartEnum (Arasu, Ganti and Kaushik, 2006) finds
these pairs exactly: the places are dealt into a few parts, two differences leave
all parts but two alike, and a signature is made for every choice of those. As a
single slip also spares the first or the second half of the word, a signature
holds the spared half too. Equal signatures are joined and every pair is checked,
so no pair is lost and none is wrong.

Defined cases: words are runs of Latin letters, and only A to Z are lower-cased;
NULL and empty texts have no words; repeated rows count as often as they occur;
other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchstats.llm.common import keep

WORD = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 7
LEAST_COUNT = 2
# How much more frequent a word must be to count as the right form of another.
RATIO = 10
PARTS = 4


def lower(word: Column) -> Column:
    """The word with A to Z in lower case and all other letters as they are."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: the words of all texts that are long and frequent enough."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") >= least_length).groupBy(lower(F.col("word")).alias("word")).count()
    return counts.where(F.col("count") >= least_count).withColumnRenamed("count", "n")


def signatures(word: Column) -> Column:
    """Numbers of which near words have at least one in common."""
    letters = F.array_sort(F.split(word, ""))
    found = []
    for shorter in (0, 1):  # the word is the shorter one of a pair, or as long, or one letter longer
        length = F.length(word) - shorter
        half = F.floor(length / 2).cast("int")
        spared = F.left(word, half), F.right(word, length - half)
        for same in combinations(range(PARTS), PARTS - 2):
            rest = F.array_join(F.filter(letters, lambda x: F.pmod(F.ascii(x), F.lit(PARTS)).isin(*same)), "")
            found += [F.xxhash64(F.lit(str((side, same))), length, kept, rest) for side, kept in enumerate(spared)]
    return F.array(*found)


def odd_letters(word: Column) -> Column:
    """One bit for each letter that occurs an odd number of times, 64 letters
    apart sharing one. A slip changes at most two bits."""
    def flip(bits: Column, letter: Column) -> Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.ascii(letter), F.lit(64))))

    return F.aggregate(F.split(word, ""), F.lit(0).cast("long"), flip)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)``: all pairs of near words, in both directions."""
    signed = words.select("word", odd_letters(F.col("word")).alias("bits"), F.explode(signatures(F.col("word"))).alias("signature"))
    one, two = signed.alias("one"), signed.alias("two")
    alike = (
        (F.col("one.signature") == F.col("two.signature"))
        & (F.col("one.word") < F.col("two.word"))
        & (F.bit_count(F.col("one.bits").bitwiseXOR(F.col("two.bits"))) <= 2)
        & (F.levenshtein("one.word", "two.word", 1) == 1)
    )
    pairs = one.join(two, alike).select(F.col("one.word").alias("a"), F.col("two.word").alias("b")).distinct()
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))
    return pairs.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms (word, form)``: where following the forms ends.
    Every round doubles the steps that have been followed."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = keep(roots.join(onward, "root", "left"), "roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)``, one row per word. ``form`` is the
    most frequent near word, if it is ``ratio`` times as frequent as the word;
    ``root`` is where the forms of forms end, the word itself if it has none."""
    words = keep(word_counts(docs), "words")
    pairs = near_words(words).join(words.toDF("near", "near_n"), "near")
    found = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    better = -F.col("best.col1") >= ratio * F.col("n")
    known = keep(words.join(found, "word", "left").select(
        "word", F.when(better, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(better, -F.col("best.col1")).alias("form_n"),
    ), "forms")
    roots = last_forms(known.where("form IS NOT NULL"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
