"""The corpus operations on small rows made up for the tests: copies, odd values
and an empty table, each against a direct computation."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from matchstats.llm import (
    exact_dedup, html_text, jobs, language, links, mixing, near_dedup, packing, secrets, substring_dedup, vector_dedup, warc,
)
from matchstats.llm.common import keep
from matchstats.llm.shingles import hash_words

COLUMNS = "doc_id long, text string, lang string, source string, size long, part string"
WORDS = [a + b for a in "ka lo mi nu pe ri so tu va wy".split() for b in "ran des til mok fur".split()]
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(50)) for _ in range(words))


def _docs(spark, texts, source="s"):
    rows = [(i, t, None, source, 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def texts():
    base = _prose(1)
    edited = base.replace(base.split()[60], "changed", 1)
    return [base, edited, _prose(2), base.replace(" ", "\n\t ", 3), None, "", " ", _prose(3), _prose(3), "one two", "long " * 30000]


def test_golomb_code_round_trip():
    draw = np.random.default_rng(1)
    for size, top in ((0, 1), (1, 2**63), (1000, 2**63), (500, 600)):
        values = np.unique(draw.integers(0, top, size).astype(np.uint64))
        assert (exact_dedup.decode(*exact_dedup.encode(values), len(values)) == values).all()


def test_exact_duplicates(spark, texts):
    found = {r["doc_id"]: r for r in exact_dedup.duplicate_classes(_docs(spark, texts)).collect()}
    assert {i: (r["keep_id"], r["group_size"]) for i, r in found.items()} == {
        0: (0, 2), 1: (1, 1), 2: (2, 1), 3: (0, 2), 4: (4, 2), 5: (4, 2), 6: (6, 1), 7: (7, 2), 8: (7, 2), 9: (9, 1), 10: (10, 1)}
    assert found[4]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    assert exact_dedup.duplicate_classes(_docs(spark, [])).count() == 0


def test_near_duplicates(spark, texts):
    found = near_dedup.near_duplicate_groups(_docs(spark, texts)).collect()
    assert {r["doc_id"]: r["group_id"] for r in found} == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10}
    assert near_dedup.near_duplicate_groups(_docs(spark, [])).count() == 0


@pytest.mark.parametrize("few_pairs", [True, False])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch, few_pairs):
    monkeypatch.setattr(near_dedup, "RAREST", 8)  # so that a small corpus has rare words too
    if not few_pairs:  # one round of hubs, then only pairs whose shared runs allow a link
        monkeypatch.setattr(links, "PAIRS_PER_NODE", 0)
        monkeypatch.setattr(links, "HUB_ROUNDS", 1)
    draw = random.Random(5)
    texts = []
    for _ in range(12):
        first = [f"w{int(draw.paretovariate(0.6)) % 5000}" for _ in range(draw.choice([4, 60, 150]))]
        for _ in range(8):
            texts.append(" ".join(w if draw.random() > 0.012 else f"w{draw.randrange(5000)}" for w in first))
    total, words = len(texts), [t.split() for t in texts]
    seen = Counter(w for text in words for w in set(text))

    def weights(text):
        runs = Counter(tuple(text[i : i + 5]) for i in range(max(1, len(text) - 4)))
        return {run: n * sum(1 + math.log(total / seen[w]) for w in run) / len(run) for run, n in runs.items()}

    sets, group = [weights(text) for text in words], list(range(total))
    for a, b in itertools.combinations(range(total), 2):
        low = sum(min(v, sets[b].get(run, 0)) for run, v in sets[a].items())
        if low >= 0.8 * (sum(sets[a].values()) + sum(sets[b].values()) - low) and group[a] != group[b]:
            least, other = sorted((group[a], group[b]))
            group = [least if g == other else g for g in group]
    found = {r["doc_id"]: r["group_id"] for r in near_dedup.near_duplicate_groups(_docs(spark, texts)).collect()}
    assert 12 < len(set(group)) < total
    assert found == dict(enumerate(group))


def test_nodes_with_too_many_runs_of_their_own_leave(spark):
    sets = {1: range(10), 2: range(1, 11), 3: [*range(7), 20, 21, 22], 4: [30], 5: []}
    rows = [(node, run, 2.0) for node, runs in sets.items() for run in runs]
    able = links.shared_weights(spark.createDataFrame(rows, "node long, run long, weight float"), 0.8)
    assert {tuple(r) for r in able.collect()} == {(1, 20.0, 18.0), (2, 20.0, 18.0)}


def test_hashed_words_follow_the_words():
    texts = ["Ab cd  ab", None, "", " x", "x y\tz\n", "ab", "Ünder\xa0x ÜNDER"]
    words, offsets = hash_words(pa.array(["before", *texts]).slice(1))
    plain = [[w for w in re.split(r"[\x20\x09-\x0D]+", (t or "").lower()) if w] for t in texts]
    assert np.diff(offsets).tolist() == [len(t) for t in plain]
    flat = [w for t in plain for w in t]
    assert len(set(zip(flat, words.tolist()))) == len(set(flat)) == len(set(words.tolist()))


def test_samples_agree_as_often_as_the_weighted_sets():
    runs = np.sort(np.random.default_rng(2).integers(0, 2**63, 300).astype(np.uint64))
    one, two = (runs[:260], np.ones(260)), (runs[40:], np.linspace(1, 3, 260))
    drawn = near_dedup.samples(*(np.concatenate(x) for x in zip(one, two)), np.array([0, 260, 520]), 1000)
    assert abs((drawn[0] == drawn[1]).mean() - near_dedup.similarity(one, two)) < 0.06


def test_repeated_passages(spark):
    passage, common = _prose(9, 60), "a short common line"
    docs = _docs(spark, [f"{_prose(i, 30)}\n{common}\n{passage if i < 2 else _prose(50 + i, 60)}" for i in range(4)] + [None, ""])
    found = substring_dedup.repeated_passages(docs)
    assert sorted((r["doc_id"], r["para"], r["removed"]) for r in found.collect() if r["n_words"] == 60) == [(0, 2, False), (1, 2, True)]
    assert {r["doc_id"] for r in found.collect()} == {0, 1}
    kept = {r["doc_id"]: r["text"] for r in substring_dedup.remove_repeats(docs, found).collect()}
    assert passage in kept[0] and passage not in kept[1] and kept[4] is None


def test_passages_inside_longer_lines_are_found_whole(spark):
    passage = _prose(9, 59)
    broken = passage.replace(" ", "\n", 30).replace("\n", " ", 29)
    texts = [f"{_prose(1, 40)} {passage} {_prose(2, 40)}", f"{_prose(3, 50)} {passage} {_prose(4, 30)}", f"{_prose(5, 20)} {broken} {_prose(6, 70)}",
             f"{_prose(7, 60)} {' '.join(passage.split()[:49])} {_prose(8, 60)}"]
    docs = _docs(spark, texts)
    found = substring_dedup.repeated_passages(docs)
    rows = sorted((r["doc_id"], r["para"], r["start"], r["n_words"], r["first_doc_id"], r["removed"]) for r in found.collect())
    assert rows == [(0, 0, 40, 59, 0, False), (1, 0, 50, 59, 0, True), (2, 0, 20, 30, 0, True), (2, 1, 0, 29, 0, True)]
    assert len({r["passage_id"] for r in found.collect()}) == 1
    kept = [r["text"] for r in substring_dedup.remove_repeats(docs, found).orderBy("doc_id").collect()]
    assert kept == [texts[0], f"{_prose(3, 50)} {_prose(4, 30)}", f"{_prose(5, 20)}\n {_prose(6, 70)}", texts[3]]


def test_near_duplicate_vectors_match_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((6, 16))
    points = [list(map(float, centres[i % 6] + 0.03 * draw.standard_normal(16))) for i in range(60)]
    rows = [(i, v, i % 2) for i, v in enumerate(points)] + [
        (60, points[0], 0), (61, None, 0), (62, [0.0] * 16, 0), (63, [float("nan")] * 16, 0), (64, points[0], None), (65, [1.0, None], 1)]
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    units = {i: np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) for i, v, _ in rows[:61]}
    for i, _, label in rows[:61]:
        near = [j for j, _, other in rows[:61] if j != i and other == label and units[i] @ units[j] >= 0.98]
        assert found[i]["n_links"] == len(near)
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(61, 66))
    assert found[60]["component_id"] == 0


def test_a_group_of_near_copies_in_several_lists_keeps_its_links(spark, monkeypatch):
    # Components of uneven spread, and one third of the vectors around one of them.
    monkeypatch.setattr(vector_dedup, "LIST_SIZE", 60)
    draw, width = np.random.default_rng(4), 384
    spread = 1 / np.sqrt(np.arange(1, width + 1))
    points = draw.standard_normal((1500, width)) * spread
    points[:500] = points[0] + 0.11 * draw.standard_normal((500, width)) * spread
    points = points.astype(np.float32)
    rows = [(i, v, 0) for i, v in enumerate(points.tolist())]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    units = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    links = (units @ units.T >= 0.98).sum(1) - 1
    assert links.sum() > 10_000
    assert [r["n_links"] for r in sorted(found, key=lambda r: r["vec_id"])] == links.tolist()


def test_mixing_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (1 + i % 90)), None, source, 0, "") for i, source in enumerate(["a", "b", "c", None, "a"] * 200)]
    rows += [(5000, None, None, "a", 0, ""), (5001, "", None, "empty", 0, "")]
    docs = spark.createDataFrame(rows, COLUMNS)
    found = mixing.mix(docs).collect()
    taken, target = {}, {}
    for r in found:
        source = rows[r["doc"]["doc_id"]][3] if r["doc"]["doc_id"] < 5000 else "a"
        taken[source] = taken.get(source, 0) + r["taken"]
        target.setdefault(source, r["target"])
        assert r["taken"] == r["size"] * len(r["positions"]) <= 3 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 1 for s in ("a", "b", "c", None))
    ordered = mixing.training_order(docs)
    assert ordered.columns == docs.columns and ordered.count() == sum(len(r["positions"]) for r in found)
    assert mixing.mix(_docs(spark, [])).count() == 0


def test_mixed_words_are_counted_in_the_training_order(spark, tmp_path, monkeypatch):
    rows = [(i % 300, " ".join(["w"] * (1 + i % 90)), None, source, 0, "") for i, source in enumerate(["a", "b", None, "c"] * 100)]
    docs = spark.createDataFrame([*rows, rows[0], (None, None, None, "a", 0, "")], COLUMNS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    written = []
    monkeypatch.setattr(jobs, "keep", lambda df, name: written.append(keep(df, name)) or written[-1])
    found = jobs.mix_sources(spark, str(tmp_path)).collect()
    order = written[-1].select("position", "text").collect()
    assert [r["position"] for r in order] == sorted(p for r in found for p in r["positions"])
    assert sum(len((r["text"] or "").split()) for r in order) == sum(r["taken"] for r in found)
    assert all(r["taken"] == r["size"] * len(r["positions"]) for r in found)
    assert Counter(r["doc_id"] for r in found) == Counter(r["doc_id"] for r in docs.collect())


def test_language_of_held_out_texts(spark):
    draw = random.Random(4)
    make = {"aa": "kalomi nupe riso", "bb": "zoxy qarv wugh"}
    rows = [(i, " ".join("".join(draw.sample(make[lang].replace(" ", ""), 5)) for _ in range(30)), lang)
            for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(docs.where("doc_id < 40"))
    found = language.identify(docs, *model).collect()
    assert all(r["lang_pred"] == rows[r["doc_id"]][2] and 0 < r["score"] <= 1 for r in found)
    odd = language.identify(_docs(spark, [None, "", "12 !?"]), *model).collect()
    assert [(r["lang_pred"], r["score"]) for r in odd] == [("und", 0.0)] * 3


def test_documents_are_kept_where_no_language_is_known(spark):
    texts = ["ein Text", None, "12"]
    assert language.keep_identified(_docs(spark, texts), 0.03).count() == 3
    labelled = _docs(spark, texts).withColumn("lang", F.when(F.col("doc_id") == 0, "de"))
    assert [r["doc_id"] for r in language.keep_identified(labelled, 0.03).collect()] == [0]


def test_secrets_and_their_places(spark):
    # Invented credentials.
    texts = ["é password = 'abcdefgh1' AKIAABCDEFGHIJKL", "secret: short", "x " + "0123456789abcdef" * 2, None,
             "key q7Zr2Lw9Xb4Tn8Vd3Ks6Pm1 end", "id 123e4567-e89b-12d3-a456-426614174000", "aaaaaaaaaaaaaaaaaaaaaaaaa1"]
    rows = secrets.find_secrets(_docs(spark, texts))
    found = [r[0] for r in rows.select(secrets.places(secrets.F.concat("assign", "access", "hex", "random"))).collect()]
    assert found == ["assign:2:23,access:25:41", "", "hex:2:34", "", "random:4:27", "", ""]


def test_random_secrets_with_slashes_or_repeated_letters(spark):
    # Invented credentials and the usual example of a secret key.
    texts = ["aws_secret_access_key = wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY", "b3BlbnNzaC1rZXktdjEAAAAABG5vbmUAAAAEbm9uZQAAAAAAAAABAAABlwAAAAdzc2gtcn",
             "/usr/share/JavaTools8/lib64/native/linux_x", "see home/pages2024/archive/MainIndex/part17", "abcd1234" * 5]
    found = [r["random"] for r in secrets.find_secrets(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert [[(s["start"], s["end"]) for s in spans] for spans in found] == [[(24, 64)], [(0, 70)], [], [], []]


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", "WARC/1.1\r\n\r\n", None, "<p>é</p>", ""]
    pages = spark.createDataFrame([(i, f"http://h{i % 2}.org/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write(pages, f"{tmp_path}/archives")
    found = warc.read_captures(spark, f"{tmp_path}/archives").collect()
    assert [r["url_key"] for r in found] == sorted(r["url_key"] for r in found)
    assert {r["page_id"]: (r["payload_bytes"], r["record_type"], r["refers_to"]) for r in found} == {
        0: (9, "response", None), 1: (12, "response", None), 2: (0, "response", None), 3: (9, "revisit", 0), 4: (0, "revisit", 2)}


def test_loser_tree_merges_like_sorting():
    draw = random.Random(5)
    for count in (0, 1, 2, 5, 8):
        runs = [sorted((draw.randrange(50), i) for i in range(draw.randrange(20))) for _ in range(count)]
        assert list(warc.merge(runs)) == sorted(x for run in runs for x in run)


def test_main_text_of_held_out_pages():
    def page(i):
        return (f"<html><body><nav><ul><li>menu {i}</ul></nav><div class='ad'>buy {i}</div><article><h1>Title {i}</h1><p>{_prose(i, 20)}"
                f"<p>more &amp; more</article><script>x='</p>'</script><footer>foot</footer>")

    model = html_text.train([page(i) for i in range(60)], rounds=8)
    found = html_text.main_texts(model, [page(i) for i in range(100, 120)] + [None, "", "<"])
    assert found[:20] == [f"Title {i} {_prose(i, 20)} more & more" for i in range(100, 120)] and found[20:22] == ["", ""]


def test_boilerplate_inside_the_article_is_left_out():
    def page(i, extra=""):
        return (f"<html><body><nav><a>menu {i}</a></nav><article><h1>Title {i}</h1><p>{_prose(i, 20)}</p>{extra}<p>more</p></article>"
                f"<aside>see {i}</aside><footer><p>foot</p></footer>")

    model = html_text.train([page(i) for i in range(200)])
    kinds = ["aside", "form", "footer", "div class=ad", "div class=comments", "section class=sidebar"]
    for kind in kinds:
        end = f"</{kind.split()[0]}>"
        pages = [page(7, x) for x in (f"<{kind}>extra words{end}", f"<{kind}><p>extra words</p>{end}", f"<div><{kind}>extra words{end}</div>")]
        assert html_text.main_texts(model, pages) == [f"Title 7 {_prose(7, 20)} more"] * 3, kind


def test_capture_times_are_utc_in_any_session(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.org", "x")], "page_id long, url string, html string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        warc.write(pages, f"{tmp_path}/archives", F.timestamp_seconds(F.lit(0)))
        assert warc.read_captures(spark, f"{tmp_path}/archives").first()["captured"] == "1970-01-01T00:00:00Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_text_after_a_self_closed_drawing_is_kept():
    page = "<p>one</p><svg width='5'/><p>two</p><svg><text>no</text></svg><p>three</p><svg/>four"
    assert [text for _, text in html_text.blocks(page)] == ["one", "two", "three", "four"]


def test_packing_plan_uses_every_piece_once_and_few_sequences():
    # Full sequences cut at random, so the best packing is known.
    draw, counts, used = random.Random(6), {}, {}
    for _ in range(2000):
        cuts = [0, *sorted(draw.sample(range(1, 100), draw.randrange(1, 4))), 100]
        for a, b in zip(cuts, cuts[1:]):
            counts[b - a] = counts.get(b - a, 0) + 1
    made = packing.plan(counts, 100)
    for held, times in made:
        assert sum(held) <= 100
        for length in held:
            used[length] = used.get(length, 0) + times
    assert {k: v for k, v in used.items() if v} == counts
    assert 2000 <= sum(t for _, t in made) <= 2020


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_packed_documents_can_be_put_together_again(spark, texts):
    from tokenizers import Tokenizer

    pieces = packing.pieces(_docs(spark, texts), TOKENIZER, with_ids=True)
    rows = packing.pack(pieces).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    by_place = sorted(rows, key=lambda r: (r["sequence_id"], r["offset"]))
    for a, b in zip(by_place, by_place[1:]):
        assert b["offset"] == (a["offset"] + a["length"] if a["sequence_id"] == b["sequence_id"] else 0)
