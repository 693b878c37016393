"""Credentials in texts, by pattern and by entropy.

Three kinds of secrets have a form of their own: values assigned to a name such as
``password``, access keys, and long hexadecimal strings. Others are only random.
For these, every long run of characters without a space is a candidate. A window
slides over it; as one character enters and one leaves, only their two counts
change in the window's Shannon entropy. A candidate is a secret where the entropy
reaches the limit of its character class, unless the allow-list knows its form.

Everything is a Spark expression over one row, so texts are neither shuffled nor
sent to Python. Positions count code points, ends are exclusive.

Defined cases: NULL and empty texts have no secrets; random strings that touch a
secret found by its form are not reported twice; repeated rows give the same
result; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LEAST = 8
# A maximal run is found whole, so the least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Character classes of candidates and the least entropy of a window, in bits.
CLASSES = ((r"^[0-9A-Fa-f-]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.7), (r"", 3.9))
# A part of a path that looks like a name: words in one case or in camel case, then
# digits. Groups give nothing back, so long words cost no more than short ones.
_NAME = r"(?>(?:[A-Z]?[a-z]{2,}+)++|[A-Z]?[a-z]|[A-Z]++)?[0-9]*+"
# Forms that are long but no secret: no digit or no letter, UUIDs, paths of names,
# words joined by dashes or underscores. One character or short group repeated
# needs no form: its entropy is below every limit.
ALLOWED = (
    r"^[^0-9]+$", r"^[^A-Za-z]+$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    rf"^/?({_NAME}/){{2,}}{_NAME}([_-]{_NAME})*$", r"^([A-Za-z]+|[0-9]+)([_-]([A-Za-z]+|[0-9]+))+$",
)
_UNIT = 2**20


def spans(text: Column, pattern: str, kind: str) -> Column:
    """``array<struct<start, end, kind, found>>`` of the matches of a pattern.

    The pieces between the matches and the matches alternate, so their lengths
    give the places. Nothing is split where the pattern does not occur."""
    pieces, matches = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.expr("CAST(array() AS array<struct<start:int,end:int,kind:string,found:string>>)")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["piece"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["match"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(pieces, 1, F.size(matches)).alias("piece"), matches.alias("match"))
    found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def peak_entropy(word: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits, of ``window`` characters in a row.

    For counts c of the characters in a window of n, the entropy is
    log2 n - (sum of c log2 c) / n. The sum is kept in whole numbers; a character
    that enters or leaves changes one of its terms."""
    table = F.array(*(F.lit(round(c * math.log2(c) * _UNIT) if c else 0) for c in range(window + 2)))

    def count(chars: Column, char: Column) -> Column:
        return F.length(chars) - F.length(F.replace(chars, char, F.lit("")))

    def step(state: Column, char: Column) -> Column:
        full = F.length(state["chars"]) == window
        first = F.substring(state["chars"], 1, 1)
        leaving = count(state["chars"], first)
        less = F.when(full, table[leaving] - table[leaving - 1]).otherwise(0)
        rest = F.when(full, F.substring(state["chars"], 2, window)).otherwise(state["chars"])
        entering = count(rest, char)
        total = state["sum"] - less + table[entering + 1] - table[entering]
        chars = F.concat(rest, char)
        least = F.when(F.length(chars) == window, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(chars.alias("chars"), total.cast("long").alias("sum"), least.cast("long").alias("least"))

    start = F.struct(F.lit("").alias("chars"), F.lit(0).cast("long").alias("sum"), F.lit(2**62).cast("long").alias("least"))
    return F.aggregate(F.split(word, ""), start, step, lambda s: F.lit(math.log2(window)) - s["least"] / (_UNIT * window))


def _random(span: Column) -> Column:
    """Whether a candidate is random enough and of no allowed form."""
    word, limit = span["found"], F.lit(CLASSES[-1][1])
    for form, bits in reversed(CLASSES[:-1]):
        limit = F.when(word.rlike(form), F.lit(bits)).otherwise(limit)
    allowed = F.lit(False)
    for form in ALLOWED:
        allowed = allowed | word.rlike(form)
    return F.when(allowed, False).otherwise(peak_entropy(word) >= limit)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, assign, access, hex, random)``, one row per document with an
    array of spans for each kind."""
    text = F.coalesce(docs["text"], F.lit(""))

    def long_enough(span: Column) -> Column:
        return F.length(F.regexp_extract(span["found"], ASSIGN, 2)) >= ASSIGN_LEAST

    found = docs.select(
        "doc_id",
        F.filter(spans(text, ASSIGN, "assign"), long_enough).alias("assign"),
        spans(text, ACCESS, "access").alias("access"),
        spans(text, HEX, "hex").alias("hex"),
        spans(text, CANDIDATE, "random").alias("random"),
    )
    known = F.concat("assign", "access", "hex")
    new = F.filter("random", lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return found.withColumn("random", F.filter(new, _random))


def places(found: Column) -> Column:
    """``kind:start:end`` of spans, by start and, at one start, in the given order
    of kinds, joined by commas."""
    order = F.create_map(*(F.lit(x) for i, kind in enumerate(("assign", "access", "hex", "random")) for x in (kind, i)))
    keyed = F.transform(found, lambda s: F.struct(s["start"].alias("start"), order[s["kind"]].alias("n"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.array_join(F.transform(F.sort_array(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
