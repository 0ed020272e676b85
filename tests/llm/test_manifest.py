"""Manifest digests and proofs against a tree built in one piece, on made-up rows."""

import hashlib
import zlib

import pytest

from occuspark.llm import merkle

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree string, place string"


def h(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    fields = [row[0], row[3], row[2], row[4], text]
    return h("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def lowered(text):
    return text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def climb(nodes, places):
    """Root of a level, and for each place its siblings up to the root as (before, after)."""
    proofs = {p: [] for p in places}
    at = {p: p for p in places}
    while len(nodes) > 1:
        for p in places:
            run = at[p] // 16 * 16
            proofs[p].append(("".join(nodes[run:at[p]]), "".join(nodes[at[p] + 1:run + 16])))
            at[p] //= 16
        nodes = [h("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, leaf(row, row[1]), row))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: sorted(sources[name], key=lambda r: r[:3]) for name in names}
    below = {name: climb([r[2] for r in trees[name]], range(len(trees[name]))) for name in names}
    root, above = climb([below[name][0] for name in names], range(len(names)))
    out = []
    for number, name in enumerate(names):
        for place, (_, _, node, row) in enumerate(trees[name]):
            proof = below[name][1][place] + above[number]
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0
            folded = leaf(row, lowered(row[1])) if changed else node
            for before, after in proof:
                folded = h(before + folded + after)
            out.append((row[0], node, below[name][0], root, h("".join(b + a for b, a in proof)), folded, folded == root))
    return sorted(out, key=str)


def report(spark, rows):
    found = merkle.tamper_report(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    return sorted(map(tuple, found.collect()), key=str)


def test_odd_rows(spark):
    rows = [(i, f"Text {i} É" if i % 4 else None, "fr" if i % 3 else None, f"s{i % 3}", i, "x", "y") for i in range(60)]
    rows += [(70, "ALONE", None, None, None, None, None), (71, "", "", "", 0, "", ""), (72, "Lone", "de", "é", -3, "", "")]
    rows += [rows[5], rows[5], (5, "other text of that id", "en", "s2", 1, None, None), (None, "no id", None, "s1", None, None, None),
             (2 ** 60 + 1, "a large id", None, "s1", 1, None, None)]
    found = report(spark, rows)
    assert found == expected(rows)
    assert {r[-1] for r in found} == {True, False}


@pytest.mark.parametrize("size", [1, 16, 17, 4096, 4113, 8193])
def test_tree_sizes(spark, size):
    rows = [(i, f"T{i}", "en", "only", i, None, None) for i in range(size)]
    assert report(spark, rows) == expected(rows)


def test_many_sources(spark):
    rows = [(i, f"T{i}", "en", f"site{i}", i, None, None) for i in range(300)]
    assert report(spark, rows) == expected(rows)


def test_no_rows(spark):
    assert report(spark, []) == []
