"""Exact Jaccard join of documents over their sets of five-word shingles.

Sets that overlap enough share a shingle among their first ones in any common order, so only
those are indexed. Index lists and answers are kept short by the relations between sets:

* Equal sets count as one.
* Each set is first compared with a few leaders. They share one of its least hashes, and of all
  sets that do, most of their other least hashes are common: they stand in the middle of their
  copies. A set that is linked with its leader takes over the leader's answers: inside a group
  nothing more is compared. Very many sets have several leaders, and are compared with the first
  of all too.
* Lists of the index are read in blocks sorted by size and position. A block is skipped if its
  sets are too large, or the shingle stands at too different places in them, to reach the
  similarity; pairs within one group are skipped too.
* A twelfth more of each set is indexed than one common shingle needs, so pairs must meet in
  that many lists.
* Each set has a short bitmap. Two bitmaps differ in no more bits than the sets in shingles, so
  they rule out most pairs that aren't similar. Only the texts of the others are moved, and
  compared exactly.

Shingles that many documents share come last in the order, so that they are hardly indexed;
their number is bounded by the share of documents that they must occur in. Their lists are
long, and serve only pairs that have nothing but frequent shingles in common: those whose
shingles from this one on are enough for the similarity. For other pairs, the lists that they
met in and their frequent shingles together must be enough.

Texts that are null or without words have an empty set and are linked with nothing. Rows with
equal texts are linked, whatever their ids; rows with a null id take part, but name no group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from storelens.functions.columns import broadcast_small
from storelens.llm.graph import components
from storelens.llm.shingles import distinct, mix, shingles
from storelens.llm.tables import read_columns, saved

#: Similarity as a fraction: sets link from 4/5 on.
TOP, BOTTOM = 4, 5
#: Leaders that a set is compared with at most, and least hashes that show who should lead.
LEADERS, WITNESSES = 4, 16
#: A shingle in this share of documents is frequent.
FREQUENT = 1 / 1000
#: A leader's group is dealt to several leaders, of about this many sets each.
GROUP = 1000
BLOCK = 256
#: Pairs that a task holds before it passes them on, about.
HELD = 300_000
#: Pairs up to this number are few enough to hand their ids to every task.
FEW = 500_000


def spare(size):
    """Shingles of a set that are indexed beyond the first ones, at least one."""
    return np.maximum(1, size // 12)


SURVEY = "doc_id long, text_id long, set_id long, n_shingles long, least array<long>, shingle long, texts long"


def text_id(text: str) -> Column:
    """Tells apart rows of one doc_id."""
    return F.xxhash64(text)


def set_name(s: np.ndarray) -> int | None:
    """The id of a set, from all of its hashes; none for the empty set."""
    if len(s) == 0:
        return None
    return int(mix(s[:1] ^ np.bitwise_xor.reduce(mix(s)) + np.uint64(len(s))).view(np.int64)[0])


def frequent_in(frequent: np.ndarray, s: np.ndarray) -> np.ndarray:
    """Which of a set's hashes are frequent."""
    if len(frequent) == 0:
        return np.zeros(len(s), bool)
    return frequent[np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)] == s


def bitmap(s: np.ndarray) -> bytes:
    """One bit for each value that the last bits of a hash can have, about as many as the set has
    shingles: whether an odd number of them end so."""
    n = 1 << max(6, len(s).bit_length())
    return np.packbits(np.bincount((s & np.uint64(n - 1)).astype(np.int64), minlength=n) & 1 == 1).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """Shingles that are in only one of two sets, at least, by their bitmaps."""
    x, y = (np.frombuffer(v, np.uint8) for v in sorted((a, b), key=len))
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def described(text: str, frequent: np.ndarray) -> Column:
    """A struct of a text's ``set_id``, its set's ``size`` and ``bits``, and of ``common``, the
    number of its frequent shingles."""

    @F.arrow_udf("set_id long, size int, bits binary, common int")
    def names(texts: pa.Array) -> pa.Array:
        sets = [shingles(t.as_py()) for t in texts]
        common = [int(np.count_nonzero(frequent_in(frequent, s))) for s in sets]
        columns = {
            "set_id": pa.array(map(set_name, sets), pa.int64()),
            "size": pa.array(map(len, sets), pa.int32()),
            "bits": pa.array(map(bitmap, sets), pa.binary()),
            "common": pa.array(common, pa.int32()),
        }
        return pa.StructArray.from_arrays([*columns.values()], [*columns])

    return names.asNondeterministic()(text)  # else a filter on it would compute it twice


def least_hashes(s: np.ndarray) -> list[int]:
    """The least hash of each of WITNESSES equal shares of all hashes, if the set has any there."""
    first = np.full(WITNESSES, -1)
    first[(s % np.uint64(WITNESSES)).astype(np.int64)[::-1]] = np.arange(len(s))[::-1]  # the last one written stays
    return s[first[first >= 0]].view(np.int64).tolist()


def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document (doc_id, text_id, text) with its set's id, size and least hashes; then a
    row for each shingle that the task met in many texts, with their number."""
    held, size, texts = [], 0, 0
    known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    kinds = {"doc_id": pa.int64(), "text_id": pa.int64(), "set_id": pa.int64(), "n_shingles": pa.int64(), "least": pa.list_(pa.int64()), "shingle": pa.int64(), "texts": pa.int64()}

    def rows(**columns) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        return pa.record_batch({k: pa.array(columns[k], t) if k in columns else pa.nulls(n, t) for k, t in kinds.items()})

    def fold() -> tuple[np.ndarray, np.ndarray]:
        values, total = distinct(np.concatenate([known, *held]))  # each known one is in it once
        total[np.searchsorted(values, known)] += counts - 1
        many = total >= max(2, texts * FREQUENT / 2)
        return values[many], total[many]

    for batch in batches:
        names, sizes, least = [], [], []
        for text in batch.column("text"):
            s = shingles(text.as_py())
            names.append(set_name(s))
            sizes.append(len(s))
            least.append(least_hashes(s) if len(s) else None)
            held.append(s)
            texts, size = texts + 1, size + len(s)
            if size > 500_000:
                known, counts = fold()
                held, size = [], 0
        yield rows(doc_id=batch.column("doc_id"), text_id=batch.column("text_id"), set_id=names, n_shingles=sizes, least=least)
    known, counts = fold()
    yield rows(shingle=known.view(np.int64), texts=counts)


def frequent_shingles(surveyed: DataFrame) -> np.ndarray:
    """Sorted hashes of the shingles in at least the FREQUENT share of texts. An average text
    of n shingles allows n / FREQUENT of them, whatever the number of texts."""
    least = max(20, surveyed.where("shingle is null").count() * FREQUENT)
    counts = surveyed.where("shingle is not null").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    kept = counts.where(F.col("texts") >= least).select("shingle").toPandas()
    return np.sort(kept["shingle"].to_numpy(np.int64).view(np.uint64))


def index_entries(frequent: np.ndarray):
    """Mapper from (set_id, group, text) to an entry for each of a set's first shingles, with
    its place in the set, the set's size, and how many of its shingles are frequent."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part, found, sizes, last = batch.slice(start, 2000), [], [], []
                for text in part.column("text"):
                    s = shingles(text.as_py())
                    n = len(s) - -(-len(s) * TOP // BOTTOM) + int(spare(len(s)))
                    common = frequent_in(frequent, s)
                    last.append(np.count_nonzero(common))
                    found.append(np.concatenate([s[~common], s[common]])[:n])
                    sizes.append(len(s))
                lengths = [len(s) for s in found]
                yield pa.record_batch(
                    {
                        "shingle": np.concatenate(found).view(np.int64),
                        "size": np.repeat(np.array(sizes, np.int32), lengths),
                        "place": np.concatenate([np.arange(n, dtype=np.int32) for n in lengths]),
                        "frequent": np.repeat(np.array(last, np.int32), lengths),
                        "set_id": np.repeat(part.column("set_id").to_numpy(), lengths),
                        "grp": np.repeat(part.column("grp").to_numpy(), lengths),
                    }
                )

    return entries


def list_pairs(size: np.ndarray, place: np.ndarray, group: np.ndarray, frequent: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs in one index list, sorted by size, that may be similar enough and
    are of different groups. In the list of a frequent shingle, nothing before it is common."""
    rest = size - place  # common shingles are among those before and those from this one on
    place = np.zeros_like(place) if frequent else place
    starts = np.arange(0, len(size), BLOCK)
    least, largest = size[starts], size[np.minimum(starts + BLOCK, len(size)) - 1]
    before, after = (np.maximum.reduceat(v, starts) for v in (place, rest))
    for k, first in enumerate(starts):
        stop = np.searchsorted(least * TOP, largest[k] * BOTTOM, "right")  # later blocks' sets are too large
        most = np.minimum(before[k], before[k:stop]) + np.minimum(after[k], after[k:stop])
        x = slice(first, first + BLOCK)
        # In the other blocks the shingle stands at too different places, or too late.
        for m in k + np.flatnonzero(most * (TOP + BOTTOM) >= TOP * (least[k] + least[k:stop])):
            y = slice(starts[m], starts[m] + BLOCK)
            common = np.minimum(place[x][:, None], place[y]) + np.minimum(rest[x][:, None], rest[y])
            near = common * (TOP + BOTTOM) >= TOP * (size[x][:, None] + size[y])
            near &= group[x][:, None] != group[y]
            i, j = np.nonzero(np.triu(near, 1) if k == m else near)
            yield i + x.start, j + y.start


def candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of sets from index lists, sorted by shingle and size: the number of lists that
    they met in, and how many they need. A pair may come in several rows; the least need holds."""
    rest: pd.DataFrame | None = None

    def counted(found: list[np.ndarray]) -> pd.DataFrame:
        a, b, need = np.concatenate(found, axis=1)
        order = np.lexsort((need, b, a))
        a, b, need = a[order], b[order], need[order]
        new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (need[1:] != need[:-1])))
        first = np.flatnonzero(new[: len(a)])
        return pd.DataFrame({"a": a[first], "b": b[first], "need": need[first], "met": np.diff(first, append=len(a))})

    def pairs(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
        shingle, sets, group = (part[c].to_numpy() for c in ("shingle", "set_id", "grp"))
        size, place, last = (part[c].to_numpy(np.int64) for c in ("size", "place", "frequent"))
        found, held = [np.zeros((3, 0), np.int64)], 0
        edges = np.flatnonzero(np.diff(shingle)) + 1
        starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(shingle)]])
        changes = np.concatenate([[0], np.cumsum(group[1:] != group[:-1])])
        for a, b in zip(*((x[changes[ends - 1] > changes[starts]]) for x in (starts, ends)), strict=True):
            frequent = place[a] >= size[a] - last[a]
            for i, j in list_pairs(size[a:b], place[a:b], group[a:b], frequent):
                i, j = a + i, a + j
                enough = -(-(size[i] + size[j]) * TOP // (TOP + BOTTOM))
                need = np.minimum(spare(size[i]), enough - np.minimum(last[i], last[j]))  # the smaller set's
                need = np.ones_like(need) if frequent else np.maximum(1, need)
                found.append(np.stack([np.minimum(sets[i], sets[j]), np.maximum(sets[i], sets[j]), need]))
                held += len(i)
                if held > HELD:
                    yield counted(found)
                    found, held = [], 0
        if found:
            yield counted(found)

    for batch in batches:
        part = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = int(np.searchsorted(part["shingle"].to_numpy(), part["shingle"].iloc[-1]))
        rest = part.iloc[last:]
        if last:
            yield from pairs(part.iloc[:last])
    if rest is not None:
        yield from pairs(rest)


@F.pandas_udf(BooleanType())
def possible(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
    """Whether two sets can reach the similarity, by their bitmaps and the sum of their sizes."""
    differ = np.fromiter(map(least_difference, a, b), np.int64, len(a))
    return pd.Series(differ * (TOP + BOTTOM) <= sizes.to_numpy(np.int64) * (BOTTOM - TOP))


@F.pandas_udf(BooleanType())
def similar(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two texts' sets reach the similarity."""
    found, last = [], (None, None)
    for x, y in zip(a, b, strict=True):
        t = shingles(x)
        s = last[1] if last[0] == y else shingles(y)
        last = (y, s)
        common = len(t) + len(s) - len(distinct(np.concatenate([t, s]))[0])
        found.append(common * BOTTOM >= (len(t) + len(s) - common) * TOP and common > 0)
    return pd.Series(found, dtype="bool")


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids that are similar enough. ``sets`` has set_id, size, bits and text.
    If the pairs that their bitmaps leave are few, which is counted, only their texts are moved."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.struct("size", "bits").alias(f"of_{side}")), side)
    pairs = pairs.where(possible("of_a.bits", "of_b.bits", F.col("of_a.size") + F.col("of_b.size")))
    pairs = saved(pairs.select("a", "b"), "possible-links")
    if pairs.limit(FEW + 1).count() <= FEW:
        ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        sets = sets.join(F.broadcast(ids), "set_id", "left_semi")
    first = sets.select(F.col("set_id").alias("a"), F.col("text").alias("x"))
    second = sets.select(F.col("set_id").alias("b"), F.col("text").alias("y"))
    return pairs.join(first, "a").join(second, "b").where(similar("x", "y")).select("a", "b")


def leader_pairs(sketches: DataFrame, sets: DataFrame) -> DataFrame:
    """Each set with its leaders (a, b). Groups of more than GROUP sets have several leaders;
    these and all other sets are compared with the first one of all too."""
    keys = sketches.select("set_id", "n_shingles", F.explode("least").alias("key"))
    counts = saved(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-hashes")
    shared = keys.join(counts, "key").groupBy("set_id", "n_shingles").agg(
        F.sum(F.log2("n")).alias("seen"), F.slice(F.array_sort(F.collect_list(F.struct(F.pmod("key", F.lit(WITNESSES)), "key", "n"))), 1, LEADERS).alias("keys")
    )
    # Among copies with few changes all these hashes are often the same; frequent shingles decide.
    rank = F.struct("seen", "common").alias("rank")
    dealt = shared.join(sets.select("set_id", "common"), "set_id").select("set_id", "n_shingles", rank, F.explode("keys").alias("k")).select(
        "set_id", "n_shingles", "rank", "k.key", F.pmod(F.xxhash64("set_id"), F.ceil(F.col("k.n") / GROUP)).cast("int").alias("deal")
    )
    lead = F.max(F.struct("rank", "n_shingles", "set_id")).alias("lead")
    leaders = dealt.groupBy("key", "deal").agg(lead)
    top = leaders.groupBy("key").agg(F.max("lead").alias("top"))
    both = leaders.join(top, "key").select("key", "deal", F.explode(F.array_distinct(F.array("lead", "top"))).alias("lead"))
    size, other = F.col("n_shingles"), F.col("lead.n_shingles")
    close = (F.least(size, other) * BOTTOM >= F.greatest(size, other) * TOP) & (F.col("set_id") != F.col("lead.set_id"))
    pairs = dealt.join(both, ["key", "deal"]).where(close)
    return pairs.select(F.col("set_id").alias("a"), F.col("lead.set_id").alias("b")).distinct()


def group_by_text(docs: DataFrame) -> DataFrame:
    """Links documents of similar texts and follows the links.

    Takes doc_id and text; returns one row per input row: doc_id, text_id (a hash of the text),
    n_shingles, root (equal for all rows that links connect, null for empty sets) and
    component_id, the smallest doc_id that links reach from the row.
    """
    surveyed = saved(docs.select("doc_id", text_id("text").alias("text_id"), "text").mapInArrow(survey, SURVEY), "shingle-sets")
    rows = surveyed.where("shingle is null").drop("shingle", "texts")
    frequent = frequent_shingles(surveyed)
    named = docs.where("text is not null").select(described("text", frequent).alias("s"), "text").select("s.*", "text")
    sets = saved(named.where("set_id is not null").dropDuplicates(["set_id"]), "distinct-texts")

    sketches = rows.where("set_id is not null").dropDuplicates(["set_id"])
    links = saved(verified(leader_pairs(sketches, sets), sets), "leader-links")
    groups = saved(components(links), "leader-groups")
    # If the groups' members are few, texts needn't move to meet them.
    grouped = sets.join(broadcast_small(groups.withColumnRenamed("node", "set_id"), FEW), "set_id", "left")
    entries = grouped.select("set_id", F.coalesce("root", "set_id").alias("grp"), "text").mapInArrow(
        index_entries(frequent), "shingle long, size int, place int, frequent int, set_id long, grp long"
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = entries.repartition(parts, "shingle").sortWithinPartitions("shingle", "size")
    met = lists.mapInPandas(candidates, "a long, b long, need long, met long").groupBy("a", "b")
    more = met.agg(F.sum("met").alias("met"), F.min("need").alias("need")).where("met >= need")
    links = saved(verified(more.select("a", "b"), sets), "links")
    roots = components(groups.union(links))  # the groups are stars: their members are near already

    members = rows.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
    members = members.withColumn("root", F.coalesce("root", "set_id"))
    least = members.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return members.join(least, "root", "left").select(
        "doc_id", "text_id", "n_shingles", "root", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles and component_id."""
    docs = read_columns(spark, tables, "documents", doc_id="long", text="string")
    return group_by_text(docs).select("doc_id", "n_shingles", "component_id")


def drop_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of similar ones, that with the smallest doc_id, all columns
    kept. Documents without words are in no group and stay."""
    key = [F.col("doc_id").cast("long").alias("doc_id"), "text"]
    found = saved(group_by_text(docs.select(*key)).where("root is not null"), "groups")
    first = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_id")).alias("first"), F.count("*").alias("n"))
    others = found.join(first.where("n > 1"), "root").select(
        "doc_id", "text_id", (F.struct(F.col("doc_id").isNull(), "doc_id", "text_id") == F.col("first")).alias("stays")
    )
    # Copies of a whole row have the same id and text: they are told apart only at the end.
    state = others.groupBy("doc_id", "text_id").agg(F.max("stays").alias("stays"), F.count("*").alias("copies"))
    state = saved(state.where("not stays or copies > 1").withColumnsRenamed({"doc_id": "_id", "text_id": "_text"}), "others")
    same = docs["doc_id"].cast("long").eqNullSafe(state["_id"]) & (text_id("text") == state["_text"])
    alone = docs.join(state, same, "left_anti")
    copied = docs.join(state.where("stays"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return alone.unionByName(copied)
