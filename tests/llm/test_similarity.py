"""Joins of similar documents and vectors against brute force over small built rows."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from storelens.llm import ngram_join, vectors
from storelens.llm.shingles import distinct, shingles

WORDS = [f"w{i}" for i in range(400)]


def sentence(seed: int, n: int, changed: int = 0) -> str:
    """Random words; ``changed`` of them differ from the same seed's other sentences."""
    words = list(np.random.default_rng(seed).choice(WORDS, n))
    for k in range(changed):
        words[(k + 1) * n // (changed + 1)] = f"new{changed}"
    return " ".join(words)


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(ids: list[int], linked) -> dict[int, int]:
    root = dict(zip(ids, ids, strict=True))
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rows: list[str | None] = [None, "", " \t\n", "One", "one", "one two three", "One two THREE", "É", "é", sentence(1, 5000)]
    rows += [sentence(2, 120, changed) for changed in (0, 0, 1, 2, 3, 4, 5, 6, 9)]
    rows += [sentence(3, n) for n in (40, 44, 48, 56, 60)] + [sentence(s, 60) for s in range(4, 10)]
    rows += [sentence(1, 5000, 7).upper()]
    return dict(enumerate(rows, start=10))


def test_groups_equal_those_of_all_pairs(spark, texts):
    found = ngram_join.group_by_text(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    sets = {d: shingle_set(t) for d, t in texts.items()}

    def linked(a: int, b: int) -> bool:
        return bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])

    assert {r["doc_id"]: r["n_shingles"] for r in found} == {d: len(s) for d, s in sets.items()}
    assert {r["doc_id"]: r["component_id"] for r in found} == smallest_reachable([*texts], linked)


def pairs_to_compare(texts: list[str], frequent_from: int) -> set[tuple[int, int]]:
    """Pairs of texts that the index proposes, if no text has a group."""
    values, counts = np.unique(np.concatenate([shingles(t) for t in texts]), return_counts=True)
    ids = np.arange(len(texts))
    rows = pa.record_batch({"set_id": ids, "grp": ids, "text": texts})
    entries = pd.concat(b.to_pandas() for b in ngram_join.index_entries(values[counts >= frequent_from])(iter([rows])))
    found = pd.concat(ngram_join.candidates(iter([entries.sort_values(["shingle", "size"])])))
    found = found.groupby(["a", "b"]).agg({"met": "sum", "need": "min"})
    return {*found.index[found["met"] >= found["need"]]}


def test_a_long_common_passage_alone_makes_no_pairs():
    texts = [f"{sentence(50, 200)} {' '.join(f'own{i}x{k}' for k in range(34))}" for i in range(60)]
    assert pairs_to_compare(texts, 20) == set()


@pytest.mark.parametrize("frequent_from", [3, 20, 1000])
def test_no_similar_pair_is_missed(frequent_from):
    rng, texts = np.random.default_rng(6), []
    for i in range(150):
        kept = sentence(60 + i % 3, 150).split()[: rng.integers(130, 151)]
        shared = sentence(70 + i % 20, int(rng.integers(0, 16))).split()
        texts.append(" ".join([*shared, *kept, *(f"own{i}x{k}" for k in range(rng.integers(0, 12)))]))
    sets = [shingle_set(t) for t in texts]
    similar = {(a, b) for a in range(150) for b in range(a + 1, 150) if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])}
    assert len(similar) > 300 and similar <= pairs_to_compare(texts, frequent_from)


def test_bitmaps_rule_out_no_similar_pair_and_all_unrelated_ones():
    texts = [sentence(90 + i % 4, n, i) for i, n in enumerate([60, 64, 68, 120, 128, 130, 150, 500, 520] * 6)]
    sets, unrelated = [shingles(t) for t in texts], 0
    for i, s in enumerate(sets):
        for t in sets[:i]:
            differ, least = len(np.setxor1d(s, t)), ngram_join.least_difference(ngram_join.bitmap(s), ngram_join.bitmap(t))
            assert least <= differ
            if differ == len(s) + len(t) and 4 / 5 <= len(s) / len(t) <= 5 / 4:  # sizes alone rule out the rest
                unrelated += 1
                assert least * 9 > len(s) + len(t)
    assert unrelated > 100


@pytest.mark.parametrize("values", [[], [7], [3, 3, 3], [5, 2**64 - 1, 0, 5, 9, 0, 5]])
def test_distinct_values_are_sorted_and_counted(values):
    found, counts = distinct(np.array(values, np.uint64))
    assert dict(zip(found.tolist(), counts.tolist(), strict=True)) == {v: values.count(v) for v in values}
    assert found.tolist() == sorted({*values})


def test_one_document_of_each_group_stays(spark, texts):
    rows = [(d, t, d) for d, t in texts.items()] + [(11, "", 0), (None, texts[20], 1), (None, "alone here", 2), (20, texts[20], 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_id long")
    kept = ngram_join.drop_similar(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert {10, 11, 12, 13, 15, 17, 18, 20, None} <= {*ids} and not {14, 16, 21, 22} & {*ids}
    assert ids.count(20) == 1 and ids.count(None) == 1 and ids.count(11) == 2


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.group_by_text(none).count() == 0
    assert ngram_join.drop_similar(spark, none, "").count() == 0


def test_vector_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + rng.normal(size=16) * 0.09 * (i % 5)], i % 3 if i % 7 else 0) for i in range(240)]
    rows += [(300, rows[4][1], rows[4][2]), (301, [2 * x for x in rows[4][1]], rows[4][2]), (302, rows[4][1], None)]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [math.nan] + [1.0] * 15, 1), (403, [None] + [1.0] * 15, 1), (404, [1.0], 1), (405, [], 1)]
    found = vectors.link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()

    of = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows}

    def linked(a: int, b: int) -> bool:
        return of[a][1] is not None and of[a][1] == of[b][1] and of[a][0] @ of[b][0] >= 0.93

    links = {a: sum(linked(a, b) for b in of if a != b) for a in of}
    alone = {r[0]: 0 for r in odd}
    assert {r["vec_id"]: r["n_links"] for r in found} == links | alone
    assert {r["vec_id"]: r["component_id"] for r in found} == smallest_reachable([*of], linked) | {i: i for i in alone}
    assert max(links.values()) > 5
