"""The Merkle tree of documents against one that is built node by node."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from storelens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, place int"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node above some nodes, and each one's siblings before and after it, run by run."""
    ways: list[list[tuple[str, str]]] = [[] for _ in nodes]
    held = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(a, min(a + 8, len(nodes))) for a in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for i in held[k]:
                    ways[i].append(("".join(nodes[run.start : k]), "".join(nodes[k + 1 : run.stop])))
        held = [[i for k in run for i in held[k]] for run in runs]
        nodes = [h(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], ways


def expected(rows: list[tuple]) -> list[tuple]:
    by_lang: dict[str | None, list[tuple]] = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append(row)
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    for lang in langs:
        by_lang[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    trees = [climb([leaf(r) for r in by_lang[lang]]) for lang in langs]
    root, tops = climb([t[0] for t in trees])
    out = []
    for lang, (subroot, ways), top in zip(langs, trees, tops, strict=True):
        for row, way in zip(by_lang[lang], ways, strict=True):
            lowered = row[4] and "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4])
            picked = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0
            folded = leaf((*row[:4], lowered if picked else row[4]))
            for before, after in way + top:
                folded = h(before, folded, after)
            out.append((row[0], leaf(row), subroot, root, h(*(a + b for a, b in way + top)), folded, folded == root))
    return sorted(out, key=str)


def document(i: int, lang: str | None) -> tuple:
    return (i, None if i % 7 == 0 else f"s{i % 3}", lang, None if i % 11 == 0 else i, None if i % 13 == 0 else f"Text Äß {i}" * (i % 4), "x", 1)


CASES = {
    "no documents": [],
    "one document": [document(3, "en")],
    "full and broken runs": [document(i, lang) for lang, n in (("en", 64), ("de", 65), ("é", 9), (None, 8), ("", 1), ("z", 513)) for i in range(n)],
    "more than one block": [document(i, "en" if i % 50 else "fr") for i in range(4300)],
    "repeated rows and missing ids": [document(1, "en")] * 3 + [(None, None, None, None, None, None, None)] * 2 + [(None, "a", None, 1, "B", "x", 2)],
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES.keys())
def test_proofs_equal_those_of_a_tree_built_node_by_node(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = manifest.verify_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect()), key=str) == (expected(rows) if rows else [])


def test_any_changed_text_is_noticed(spark):
    docs = spark.createDataFrame([document(i, "en") for i in range(1, 12)], SCHEMA)
    changed = F.when(F.col("doc_id") == 5, F.lit("other")).otherwise(F.col("text"))
    done = manifest.build_manifest(docs, changed).withColumn("same", manifest.fold("held_leaf", "steps") == F.col("root"))
    assert [r.doc_id for r in done.where("not same").collect()] == [5]
