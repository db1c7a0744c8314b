"""The manifest's hashes and proofs against a plain computation of the same trees."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from skyledger.llm import manifest

SCHEMA = "doc_id long, lang string, text string, hash string, steps string"
ROWS = [(i, ["en", "de", None, "", "en"][i % 5], f"text {i}", "x", "y") for i in range(90)]
ROWS += [(200, "zu", "Alone", "x", "y"), (201, "en", None, "x", "y"), (202, "en", "", "x", "y"), (None, "en", "no key", None, None), (7, "de", "same key", "x", "y")]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*fields) -> str:
    return _sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _levels(hashes: list[str], arity: int) -> list[list[str]]:
    levels = [hashes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([_sha("".join(last[i : i + arity])) for i in range(0, len(last), arity)])
    return levels


def _expected(rows, arity: int) -> dict[str, tuple[str, str, str]]:
    """Root of the group, root and sibling hashes by leaf."""
    groups: dict = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, _leaf(*r[:3])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_levels([h for *_, h in sorted(groups[g])], arity) for g in names]
    top = _levels([t[-1][0] for t in trees], arity)
    out = {}
    for place, tree in enumerate(trees):
        for i, leaf in enumerate(tree[0]):
            proof = ""
            for levels, at in ((tree, i), (top, place)):
                for level in levels[:-1]:
                    run = at // arity * arity
                    proof += "".join(h for j, h in enumerate(level[run : run + arity], run) if j != at)
                    at //= arity
            out[leaf] = (tree[-1][0], top[-1][0], proof)
    return out


@pytest.mark.parametrize("arity", [2, 3, 8])
def test_hashes_and_proofs_match_plain_trees(spark, scratch, arity):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(7)
    manifest.write_manifest(df, scratch + "/m", "doc_id", "lang", ["doc_id", "lang", "text"], arity=arity)
    found = manifest.read_manifest(spark, scratch + "/m").withColumn("proof", manifest.proof(F.col("steps"))).collect()
    assert {r["leaf"]: (r["subroot"], r["root"], r["proof"]) for r in found} == _expected(ROWS, arity)
    assert len(found) == len(ROWS)


def test_changed_and_missing_rows_are_found(spark, scratch):
    manifest.write_manifest(spark.createDataFrame(ROWS, SCHEMA), scratch + "/m", "doc_id", "lang", ["doc_id", "lang", "text"])
    changed, missing = {3, 200}, {4}
    copy = [(*r[:2], "CHANGED" if r[0] in changed else r[2], *r[3:]) for r in reversed(ROWS) if r[0] not in missing]
    found = manifest.verify(spark.createDataFrame(copy + copy[:5], SCHEMA), scratch + "/m", "doc_id").collect()
    assert len(found) == len(ROWS)
    assert {r["id"] for r in found if not r["verified"]} == changed | missing
    assert {r["id"] for r in found if r["folded_root"] is None} == missing


def test_empty_table_has_an_empty_manifest(spark, scratch):
    df = spark.createDataFrame([], SCHEMA)
    manifest.write_manifest(df, scratch + "/m", "doc_id", "lang", ["doc_id", "text"])
    assert manifest.verify(df, scratch + "/m", "doc_id").count() == 0
