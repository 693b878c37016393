"""Spelling variants against a direct comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from matchstats.llm import spelling

STEMS = ["kabinette", "kabinetta", "strandhaus", "écoliers", "ÉCOLIERS", "moonlight", "moonlights", "moonnlight", "lightmoon"]


def _texts() -> list[str | None]:
    """Words with slips, their anagrams, and odd texts."""
    draw = random.Random(5)
    words = []
    for stem in STEMS:
        for _ in range(40):
            at, letter = draw.randrange(len(stem)), draw.choice("aeénst")
            slip = draw.choice([stem[:at] + stem[at + 1 :], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1 :]])
            words += [stem] * draw.randrange(12) + [slip] * 2 + ["".join(draw.sample(stem, len(stem)))] * 2
    draw.shuffle(words)
    texts = [", ".join(words[a : a + 50]) for a in range(0, len(words), 50)]
    return [*texts, None, "", " 12 ", "short words", "a" * 50_000, "a" * 50_000]


def _near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def _expected(texts: list[str | None]) -> dict[str, tuple]:
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(small) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    forms = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    return {w: (w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_variants_match_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    found = {r["word"]: tuple(r) for r in spelling.spelling_variants(docs).collect()}
    expected = _expected(texts)
    assert found == expected
    assert sum(r[1] is not None for r in expected.values()) > 50


def test_forms_are_followed_to_the_last(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(9)] + [("x", "y")], "word string, form string")
    assert {r["word"]: r["root"] for r in spelling.last_forms(chain).collect()} == {**{f"w{i}": "w9" for i in range(9)}, "x": "y"}


def test_no_texts_have_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
