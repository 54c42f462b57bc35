"""Manifests against a plain build of the same trees."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from farebox.llm.manifest import fold_path, manifest, row_hash, siblings

COLUMNS = ["doc_id", "source", "text", "tree", "carried"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: dict) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row["doc_id"], row["text"])))


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and for every node its siblings up to it."""
    if len(nodes) == 1:
        return nodes[0], [""]
    runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
    root, above = climb([sha("".join(run)) for run in runs])
    return root, ["".join(run[:j] + run[j + 1:]) + above[i] for i, run in enumerate(runs) for j in range(len(run))]


def plain(rows: list[dict]) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row["source"], []).append(((row["doc_id"] is not None, row["doc_id"]), leaf_of(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for _, leaf in sorted(groups[g])]) for g in names}
    root, above = climb([trees[g][0] for g in names])
    return sorted((str(key[1]), leaf, trees[g][0], root, proof + above[i]) for i, g in enumerate(names)
                  for (key, leaf), proof in zip(sorted(groups[g]), trees[g][1]))


def check(spark, rows: list[dict]) -> None:
    table = spark.createDataFrame([tuple(r.get(c) for c in COLUMNS) for r in rows], "doc_id long, source string, text string, tree int, carried int")
    found = manifest(table, "source", "doc_id", row_hash("doc_id", "text"), changed=F.lower("text"))
    got = found.select("doc_id", "leaf", "group_root", "root", siblings(F.col("path")).alias("proof"), fold_path(F.col("leaf"), F.col("path")).alias("folded"),
                       fold_path(F.sha2("changed", 256), F.col("path")).alias("wrong")).collect()
    assert sorted((str(r["doc_id"]), r["leaf"], r["group_root"], r["root"], r["proof"]) for r in got) == plain(rows)
    assert all(r["folded"] == r["root"] and r["wrong"] != r["root"] for r in got)


def test_manifest_matches_a_plain_build(spark):
    sizes = {"a": 300, "b": 1, "Z": 16, "é": 17, None: 33, "": 2}
    rows = [{"doc_id": 7 * i % 1009, "source": s, "text": f"text {i} of {s}"} for s, n in sizes.items() for i in range(n)]
    rows += [{"source": f"s{i}", "doc_id": i, "text": None if i % 2 else ""} for i in range(20)]
    # A row without a key, and the same row three times.
    rows += [{"source": "a", "doc_id": None, "text": "no key"}] + [{"source": "b", "doc_id": 5, "text": "again"}] * 3
    check(spark, rows)


def test_one_row_is_its_own_root_and_no_rows_have_none(spark):
    check(spark, [{"doc_id": 1, "source": None, "text": "x" * 100_000}])
    empty = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest(empty, "source", "doc_id", row_hash("text")).count() == 0
