"""Manifests and proofs against a tree built one node at a time. All rows are made up."""

from __future__ import annotations

import hashlib

import pytest

from matchstats.llm import merkle

DOCS = "doc_id long, source string, lang string, n_chars int, text string, received string, root string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and for each leaf what stands left and right of it on the way."""
    paths, own = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = range(0, len(leaves), 3)
        for a in runs:
            for k in range(a, min(a + 3, len(leaves))):
                for i in own[k]:
                    paths[i].append(("".join(leaves[a:k]), "".join(leaves[k + 1 : a + 3])))
        own = [sum(own[a : a + 3], []) for a in runs]
        leaves = [_hash("".join(leaves[a : a + 3])) for a in runs]
    return leaves[0], paths


def _leaf(*values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _expected(rows: list[tuple]) -> list[tuple]:
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _leaf(*row[:5]), _leaf(*row[:4], row[5]), row[0]))
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    built = {n: _tree([x[2] for x in sorted(trees[n], key=lambda x: x[:3])]) for n in names}
    root, upper = _tree([built[n][0] for n in names])
    found = []
    for name, above in zip(names, upper):
        for (_, _, leaf, node, doc), below in zip(sorted(trees[name], key=lambda x: x[:3]), built[name][1]):
            for left, right in below + above:
                node = _hash(left + node + right)
            proof = _hash("".join(left + right for left, right in below + above))
            found.append((doc, leaf, built[name][0], root, proof, node, node == root))
    return found


def _rows(sizes: dict[str | None, int]) -> list[tuple]:
    rows = []
    for name, size in sizes.items():
        for i in range(size):
            text = None if i % 7 == 3 else f"line {i}\nÄ" * (i % 3)
            rows.append((len(rows) * 13 % 1009, name, None if i % 5 else "de", i, text, text if i % 4 else "changed", "x"))
    return rows


@pytest.mark.parametrize("sizes", [
    {"big": 700, None: 4, "": 1, "é": 82, "z": 81, "=": 3},
    {f"host {i}": 1 + i % 3 for i in range(100)},
    {"one": 1},
])
def test_proofs_match_a_tree_built_by_hand(spark, sizes):
    rows = _rows(sizes)
    found = merkle.audit(spark.createDataFrame(rows, DOCS), "received").collect()
    assert sorted(map(tuple, found)) == sorted(_expected(rows))


def test_null_keys_and_repeated_rows_are_leaves(spark):
    rows = [(None, "s", None, None, None, None, None), (None, "s", None, None, "a", "a", None), *[(5, "s", "de", 1, "b", "b", None)] * 5]
    found = merkle.audit(spark.createDataFrame(rows, DOCS), "received").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, _expected(rows)))
    assert all(r["verified"] for r in found)


def test_no_rows_have_no_proofs(spark):
    assert merkle.audit(spark.createDataFrame([], DOCS), "received").collect() == []
