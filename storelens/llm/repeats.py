"""Removes passages that already occur earlier in the corpus, byte by byte.

A sparse suffix array finds every string of LENGTH bytes that also starts earlier. Of all
suffixes, only those at anchors are sorted: the anchor of a window of LENGTH bytes is the
place in it where a GRAM-byte piece has the least hash, so equal windows have equal anchors.

The suffixes are dealt to buckets by range, with splitters that Spark samples from them, first
by the hash of their leading piece, then by their surroundings and place. So a passage that
fills many buckets is split like any other. Each bucket is sorted by multikey quicksort:

* An anchor whose surroundings equal those of the anchor before it is a repeat as a whole.
* Where the leading pieces agree and the surroundings differ, at the ends of a passage and
  across bucket boundaries, the single windows are dealt, sorted and compared the same way.

Earlier means a smaller doc_id, or an earlier start in the same document. Documents without an
id come last. Rows that share an id are told apart by a 64-bit hash of their texts, the
version; copies of such a row count as the same document, so each keeps what the document keeps.
Null and empty texts have no bytes. Pieces are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.shingles import PIECE, hashes_of_ranges, mix, range_sums
from storelens.llm.tables import read_columns, saved

LENGTH = 100
GRAM = 40
LAST = 2**63 - 1

#: What names a document.
KEY = ["doc", "version"]

#: A place is one number: the anchor's byte position, and how far before it the first and the
#: last of its windows start (6 bits each).
_LOW = np.uint64(PIECE - 1)


def place_of(position: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (position << 12) + ((position - first) << 6) + (position - last)


def windows_of(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of the first and the last window of each place."""
    position = place >> 12
    return position - ((place >> 6) & 63), position - (place & 63)


def pieces(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a long text that share LENGTH - 1 bytes, so that each window is in one."""
    for start in range(0, max(1, len(data) - LENGTH + 1), PIECE - LENGTH):
        yield start, data[start : start + PIECE - 1]


def anchors(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each piece of a text: the leading piece's hash, the hash of all bytes that the
    anchor's windows cover, the anchor's position, and its first and last window."""
    for start, piece in pieces(data):
        if len(piece) < LENGTH:
            continue
        sums = range_sums(piece)
        starts = np.arange(len(piece) - GRAM + 1)
        grams = mix(hashes_of_ranges(sums, starts, starts + GRAM))
        least, width, windows = (grams & ~_LOW) | starts.astype(np.uint64), 1, LENGTH - GRAM + 1
        while width * 2 <= windows:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < windows:
            least = np.minimum(least[: width - windows], least[windows - width :])
        at = (least & _LOW).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        last = np.concatenate((first[1:], [len(at)])) - 1
        at = at[first]
        offsets = ((at - first) * 64 + at - last + 1).astype(np.uint64)
        around = mix(hashes_of_ranges(sums, first, last + LENGTH) + mix(offsets))
        yield grams[at], around, at + start, first + start, last + start


def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchored suffixes of (doc, version, text)."""
    for batch in batches:
        for at in range(0, len(batch), 1000):
            found = []
            for doc, version, text in zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns), strict=True):
                for gram, around, position, first, last in anchors(np.frombuffer(text.encode(), np.uint8)):
                    key = (np.full(len(gram), k) for k in (doc, version))
                    found.append((gram.view(np.int64), around.view(np.int64), *key, place_of(position, first, last)))
            if found:
                columns = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pa.record_batch(dict(zip(["lead", "around", *KEY, "place"], columns, strict=True)))


def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of the given places of (doc, version, text, places)."""
    for batch in batches:
        for doc, version, text, places in zip(*(batch.column(i) for i in range(4)), strict=True):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            first, last = windows_of(places.values.to_numpy())
            n = last - first + 1
            starts = np.unique(np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()))
            for offset, piece in pieces(data):
                own = starts[(starts >= offset) & (starts < offset + PIECE - LENGTH)]
                if len(own):
                    hashes = mix(hashes_of_ranges(range_sums(piece), own - offset, own - offset + LENGTH))
                    key = {k: np.full(len(own), v.as_py()) for k, v in zip(KEY, (doc, version), strict=True)}
                    yield pa.record_batch({"lead": hashes.view(np.int64), **key, "place": place_of(own, own, own)})


def multikey_order(*keys: np.ndarray) -> np.ndarray:
    """Sorting order by several keys: quicksort by the first one, then only the rows that are
    still equal by the next."""
    order = np.argsort(keys[0])
    equal = np.flatnonzero(np.diff(keys[0][order]) == 0)
    run = np.cumsum(np.concatenate(([0], np.diff(keys[0][order]) != 0)))
    for key in keys[1:]:
        tied = np.union1d(equal, equal + 1)
        if len(tied) == 0:
            break
        rows, runs = order[tied], run[tied]
        by_key = np.argsort(key[rows])
        by_key = by_key[np.argsort(runs[by_key], kind="stable")]
        order[tied] = rows = rows[by_key]
        new = (np.diff(key[rows]) != 0) | (np.diff(runs) != 0)
        equal = tied[:-1][~new & (np.diff(tied) == 1)]
        run[tied] = np.cumsum(np.concatenate(([0], new)))
    return order


def sorted_bucket(batches: Iterator[pd.DataFrame], keys: list[str]) -> list[np.ndarray]:
    """The columns of a whole bucket, sorted; buckets are even because splitters are sampled."""
    parts = list(batches)
    columns = [np.concatenate([p[k].to_numpy() for p in parts]) if parts else np.zeros(0, np.int64) for k in keys]
    order = multikey_order(*columns)
    return [c[order] for c in columns]


def compare_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Anchors that repeat the one before them as a whole, and those to be looked at closely."""
    lead, around, doc, version, place = sorted_bucket(batches, ["lead", "around", *KEY, "place"])
    if len(lead):
        same_lead = np.concatenate(([False], lead[1:] == lead[:-1]))
        whole = same_lead & np.concatenate(([False], around[1:] == around[:-1]))
        run = np.cumsum(~same_lead) - 1
        differ = np.bincount(run, ~whole) > 1
        differ[[0, -1]] = True  # these may go on in the next bucket
        kept = whole | differ[run]
        yield pd.DataFrame({"doc": doc[kept], "version": version[kept], "place": place[kept], "whole": whole[kept]})


def compare_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows that repeat an earlier one. The first window of a bucket, and the first one of
    its last run, are marked as its edges: only other buckets can tell."""
    lead, doc, version, place = sorted_bucket(batches, ["lead", *KEY, "place"])
    if len(lead):
        repeat = np.concatenate(([False], lead[1:] == lead[:-1]))
        edge = np.zeros(len(lead), bool)
        edge[[0, np.searchsorted(lead, lead[-1])]] = True
        kept = repeat | edge
        columns = {"lead": lead, "doc": doc, "version": version, "place": place, "edge": edge}
        yield pd.DataFrame({k: v[kept] for k, v in columns.items()})


def one_of_each(texts: DataFrame) -> DataFrame:
    """``texts`` (doc, version and text) without copies of a row. They are few as a rule, so
    only rows that have copies are grouped with their texts."""
    copied = saved(texts.groupBy(KEY).agg(F.count("*").alias("n")).where("n > 1").select(KEY), "copied-rows")
    return texts.join(copied, KEY, "left_anti").unionByName(texts.join(copied, KEY, "left_semi").dropDuplicates(KEY))


def repeats(texts: DataFrame) -> DataFrame:
    """The places of all repeats by document: doc, version and places. ``texts`` has doc,
    version and text, and no row twice."""
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = [*KEY, "place"]
    dealt = texts.mapInArrow(suffixes, "lead long, around long, doc long, version long, place long")
    dealt = dealt.repartitionByRange(buckets, "lead", "around", *place)
    compared = dealt.mapInPandas(compare_suffixes, "doc long, version long, place long, whole boolean")
    compared = saved(compared, "repeated-anchors")

    unclear = compared.where("not whole").groupBy(KEY).agg(F.collect_list("place").alias("places"))
    single = texts.join(unclear, KEY).select(*KEY, "text", "places")
    single = single.mapInArrow(windows, "lead long, doc long, version long, place long")
    single = single.repartitionByRange(buckets, "lead", *place)
    found = single.mapInPandas(compare_windows, "lead long, doc long, version long, place long, edge boolean")
    found = saved(found, "repeated-windows")

    edges = found.where("edge")
    first = edges.groupBy("lead").agg(F.min(F.struct(place)).alias("first"))
    later = edges.join(first, "lead").where(F.struct(place) != F.col("first")).select(place)
    places = compared.where("whole").select(place).union(found.where("not edge").select(place))
    return places.union(later).groupBy(KEY).agg(F.collect_list("place").alias("places"))


def cut(text: Column | str, places: Column | str, characters: bool = False) -> Column:
    """What is left of a text without the windows of the given places: a struct of n_bytes,
    n_removed, n_spans (removed runs) and kept. What is kept is binary, or with ``characters``
    a string, without characters that lose some of their bytes."""

    @F.pandas_udf(f"n_bytes long, n_removed long, n_spans long, kept {'string' if characters else 'binary'}")
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, held in batches:
            rows = []
            for t, p in zip(texts, held, strict=True):
                data = (t or "").encode()
                if p is None or len(p) == 0:
                    rows.append((len(data), 0, 0, data))
                    continue
                first, last = windows_of(np.asarray(p, np.int64))
                change = np.bincount(first, minlength=len(data) + 1) - np.bincount(last + LENGTH, minlength=len(data) + 1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(gone[0]) + np.count_nonzero(gone[1:] & ~gone[:-1])
                kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                rows.append((len(data), len(data) - len(kept), spans, kept))
            found = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield found.assign(kept=[k.decode("utf-8", "ignore") for k in found["kept"]]) if characters else found

    return remove(text, places)


def cut_rows(docs: DataFrame, characters: bool = False) -> DataFrame:
    """Each row of ``docs`` (doc_id, text and others) as a struct ``row``, and a struct ``cut``
    with what is left of its text. So no column's name can clash."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc")
    keyed = docs.select(F.struct("*").alias("row"), doc, F.xxhash64("text").alias("version"))
    texts = keyed.where("row.text != ''").select(*KEY, F.col("row.text").alias("text"))
    joined = keyed.join(repeats(one_of_each(texts)), KEY, "left")
    return joined.select("row", cut("row.text", "places", characters).alias("cut"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` and a column ``cut`` with what is left of each text; a
    column of docs with that name is replaced."""
    return cut_rows(docs.drop("cut")).select("row.*", "cut")


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What every document loses to earlier ones: doc_id, n_bytes, n_removed, n_spans and the
    SHA-256 digest of the bytes that stay."""
    docs = read_columns(spark, tables, "documents", doc_id="long", text="string")
    found = without_repeats(docs).select("doc_id", "cut.*")
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without passages that occur earlier, all rows and columns kept. A text
    that is repeated whole becomes empty; ``n_chars``, if there is one, follows the text."""
    left, changed = cut_rows(docs, characters=True), F.col("cut.n_removed") > 0
    new = {"text": F.col("cut.kept"), "n_chars": F.char_length("cut.kept")}
    old = {c: F.col("row")[c] for c in docs.columns}
    return left.select(*((F.when(changed, new[c]).otherwise(old[c]).cast(t) if c in new else old[c]).alias(c) for c, t in docs.dtypes))
