"""Token ids in compressed files: exact round trips. All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from matchstats.llm import token_files
from matchstats.llm.tokens import Encoder

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")


@pytest.mark.parametrize("ids", [
    np.zeros(1, np.uint32),
    np.full(100_000, 7, np.uint32),
    np.arange(token_files.BLOCK, dtype=np.uint32),
    np.random.default_rng(1).zipf(1.3, 150_001).clip(0, 60_000).astype(np.uint32),
])
def test_code_round_trip(ids):
    symbols, shares = token_files.frequencies(ids)
    assert shares.sum() == 2**token_files.BITS and shares.min() > 0
    code, places, states = token_files.compress(ids, symbols, shares)
    assert (token_files.expand(code, places, states, symbols, shares, len(ids)) == ids).all()
    share = np.bincount(ids)[symbols] / len(ids)
    entropy = -(share * np.log2(share)).sum() * len(ids) / 8
    assert 4 * len(code) <= 1.02 * entropy + 16 * token_files.LANES


def test_a_damaged_part_is_an_error():
    ids = np.arange(5000, dtype=np.uint32) % 90
    part = bytearray(token_files.write_part(0, 0, pa.array([1, None], pa.int64()), ids, np.array([0, 10, 5000])))
    (at, head), = token_files._heads(bytes(part) + b"\n")
    documents, found, offsets = token_files.read_part(bytes(part), at, head)
    assert documents.to_pylist() == [1, None] and (found == ids).all() and offsets.tolist() == [0, 10, 5000]
    part[-9] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        token_files.read_part(bytes(part), at, head)


def _texts() -> list[str | None]:
    draw = random.Random(2)
    signs = " \t\n\r\v\f.,'!?aAbBéÉßİΣσ12½-_<|>́ ​北😀std0"
    odd = ["".join(draw.choice(signs) for _ in range(draw.randrange(30))) for _ in range(3000)]
    return [*odd, None, "", "  ", "it's. it's, 0 0", "word. " * 60_000, "x" * 9000, "same", "same"]


@needs_tokenizer
def test_words_encode_like_whole_texts():
    encoder, texts = Encoder(TOKENIZER), _texts()
    for _ in range(2):  # new words, then remembered ones
        ids, offsets = encoder(pa.array(texts), 2)
        found = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
        assert found == [[*x.ids, 2] for x in encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@needs_tokenizer
def test_files_give_back_every_document_in_order(spark, tmp_path):
    texts = _texts()
    rows = [(i * 7919 % 10_007, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (20_000, "twice", 1), (20_000, "twice", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    token_files.write(docs, str(tmp_path / "ids"), TOKENIZER, end=2)
    found = token_files.read(spark, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer, at = Encoder(TOKENIZER).tokenizer, 0
    for (doc, text, _), row in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), found, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc, at, ids)
        at += len(ids)


@needs_tokenizer
def test_no_documents_give_no_parts(spark, tmp_path):
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "ids"), TOKENIZER, end=2)
    assert token_files.read(spark, str(tmp_path / "ids")).collect() == []
