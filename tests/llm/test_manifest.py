"""The manifest against a tree hashed in plain Python. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from daybook.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, number int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    fields = [None if f is None else str(f) for f in (doc_id, source, lang, n_chars, text)]
    return sha(*("-" if f is None else f"{len(f.encode())}:{f}" for f in fields))


def climb(nodes):
    """The top of nodes (hash, leaf ids below), and the siblings each leaf meets."""
    met = {}
    while len(nodes) > 1:
        groups = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for group in groups:
            for at, (_, below) in enumerate(group):
                for i in below:
                    met.setdefault(i, []).append(([h for h, _ in group[:at]], [h for h, _ in group[at + 1 :]]))
        nodes = [(sha(*(h for h, _ in g)), [i for _, below in g for i in below]) for g in groups]
    return nodes[0], met


def expected(rows):
    languages = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    tops, met, found = [], {}, set()
    for language in languages:
        own = sorted(r for r in rows if r[2] == language)
        top, siblings = climb([(leaf(*r[:5]), [r[0]]) for r in own])
        tops.append(top)
        met |= siblings
    (root, _), upper = climb(tops)
    for r in rows:
        way = met.get(r[0], []) + upper.get(r[0], [])
        folded = leaf(r[0], r[1] and r[1].lower(), *r[2:5])
        for before, after in way:
            folded = sha(*before, folded, *after)
        subroot = next(h for h, below in tops if r[0] in below)
        proof = sha(*(h for before, after in way for h in before + after))
        found.add((r[0], leaf(*r[:5]), subroot, root, proof, folded, folded == root))
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9}, {None: 3, "a": 1, "é": 70, "b": 8}, {f"l{i}": 1 + i % 3 for i in range(20)}])
def test_proofs(spark, sizes):
    rows, texts = [], ["Changed", "same", "", None]
    for lang, size in sizes.items():
        for _ in range(size):
            i = len(rows) * 7 % 1009
            rows.append((i, texts[i % 4], lang, None if i % 5 else "s", i, "x", 1))
    found = manifest.verify_documents(spark.createDataFrame(rows, SCHEMA), F.lower("text"))
    assert {tuple(r) for r in found.collect()} == expected(rows)


def test_repeated_rows_and_empty_table(spark):
    rows = [(1, "A", "a", None, 1, None, None)] * 10 + [(None, None, None, None, None, None, None)] * 2
    found = manifest.verify_documents(spark.createDataFrame(rows, SCHEMA), F.lower("text"))
    assert sorted(r.verified for r in found.collect()) == [False] * 10 + [True] * 2
    assert manifest.verify_documents(spark.createDataFrame([], SCHEMA), F.col("text")).count() == 0
