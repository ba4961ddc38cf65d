"""A Merkle tree over the documents, and for each document the proof that it is in the tree.

A document's leaf is the SHA-256 digest of its fields. The leaves of a language are ranked by
doc_id, and runs of eight consecutive nodes become one node until one is left; the languages'
last nodes are joined to the root in the same way.

The ranks are written with digits of base 8. Spark groups one digit away after another, so that
four groupings nest up to 4,096 leaves into one row that also holds every digest between them.
Exploding that row again hands each leaf the digests that stand beside its way up: no leaf is
joined with another. The rows of all blocks are the nodes of a smaller tree, which is built and
unfolded in the same way, and each block gets its own way to the root from there.

Nulls: a null field is written as ``-``; a null doc_id comes first, a null lang is a language of
its own and comes first. Rows with the same doc_id are ordered by their digests; repeated rows
stay, each with its own place. Without documents the result is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import small_table_rank
from storelens.llm.tables import read_columns, saved
from storelens.operators.ranking import global_rank

#: Bits of a digit, and digits that are grouped into one row.
BITS, LEVELS = 3, 4
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value so that fields can be joined without mixing them up: its length, then itself."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(text: Column | str = "text") -> Column:
    """The digest of a document with the given text."""
    return digest(*(field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")), field(F.col(text) if isinstance(text, str) else text))


def nest(nodes: DataFrame) -> DataFrame:
    """One row per tree and block of 4,096 nodes (tree, size, place, digest, below): the block's
    place among the blocks, the digest of its last node and, nested, all that stands below."""
    dealt = nodes.withColumn("block", F.shiftright("place", BITS * LEVELS)).repartition("tree", "block")
    for level in range(LEVELS):
        run = F.array_sort(F.collect_list(F.struct("place", "digest", "below"))).alias("below")
        dealt = dealt.groupBy("tree", "size", "block", F.shiftright("place", BITS).alias("place")).agg(run)
        joined = F.sha2(F.array_join("below.digest", ""), 256)
        # A tree with one node left is done: its last node stays what it is.
        dealt = dealt.withColumn("digest", F.when(alone(level), F.col("below")[0]["digest"]).otherwise(joined))
    return dealt.select("tree", "size", "place", "digest", "below")


def alone(level: int) -> Column:
    """Whether a single node is left of a tree at this level."""
    return F.col("size") <= (1 << BITS * level)


def unfold(nested: DataFrame) -> DataFrame:
    """The nodes that were nested (tree, place, root, item), each with ``steps``: the digests
    before and after its own in every run on the way up, lowest run first."""
    rows = nested
    for level in reversed(range(LEVELS)):
        kept = ["tree", "size", "root", "steps"]
        rows = rows.select(*kept, F.col("below.digest").alias("run"), F.posexplode("below").alias("i", "node"))
        before = F.array_join(F.slice("run", F.lit(1), F.col("i")), "")
        after = F.array_join(F.slice("run", F.col("i") + 2, F.size("run")), "")
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        steps = F.when(alone(level), F.col("steps")).otherwise(F.concat(step, F.col("steps")))
        rows = rows.select("tree", "size", "root", steps.alias("steps"), "node.place", "node.below")
    return rows.select("tree", "place", "root", "steps", F.col("below").alias("item"))


def prove(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Builds one tree for each value of ``tree``.

    ``nodes`` holds tree, size (the number of its nodes), place (their rank from 0), digest and
    below (anything to get back as ``item``). Returns the trees' last nodes (tree, root) and
    every node with its way to there, as :func:`unfold` gives it.
    """
    nested = saved(nest(nodes), "manifest-blocks")
    block = 1 << BITS * LEVELS
    if nested.where(F.col("size") > block).isEmpty():
        roots = nested.select("tree", F.col("digest").alias("root"))
        start = F.array().cast("array<struct<before:string,after:string>>")
        return roots, unfold(nested.withColumns({"root": F.col("digest"), "steps": start}))
    size = F.shiftright(F.col("size") + block - 1, BITS * LEVELS)
    roots, above = prove(nested.select("tree", size.alias("size"), "place", "digest", F.lit(None).cast("int").alias("below")))
    return roots, unfold(nested.join(above.drop("item"), ["tree", "place"]))


def build_manifest(docs: DataFrame, held: Column | None = None) -> DataFrame:
    """The manifest of documents (doc_id, source, lang, n_chars, text): one row per document
    with doc_id, leaf, subroot (of its language), root, and ``steps``, the digests beside its
    way to the root. ``held`` is the text that a copy to be checked holds, the same by default;
    its leaf is returned as ``held_leaf``."""
    held = F.col("text") if held is None else held
    changed = F.when(held.eqNullSafe(F.col("text")), F.lit(None)).otherwise(leaf(held))
    leaves = saved(docs.select("lang", "doc_id", leaf().alias("leaf"), changed.alias("changed")), "manifest-leaves")
    # One row per language.
    first = small_table_rank([F.col("lang").asc_nulls_first()])
    languages = leaves.groupBy("lang").agg(F.count("*").alias("size")).withColumn("tree", first.cast("long") - 1)
    languages = saved(languages, "manifest-languages")
    ranked = global_rank(leaves, ["doc_id", "leaf"], ["lang"], "place").alias("d")
    nodes = ranked.join(languages.alias("l"), F.col("d.lang").eqNullSafe(F.col("l.lang"))).select(
        "tree", "size", (F.col("place") - 1).alias("place"), F.col("leaf").alias("digest"), F.struct("doc_id", "leaf", "changed").alias("below")
    )
    subroots, ways = prove(nodes)
    tops = subroots.select(
        F.lit(0).cast("long").alias("tree"), F.lit(languages.count()).alias("size"), F.col("tree").alias("place"),
        F.col("root").alias("digest"), F.lit(None).cast("int").alias("below"),
    )
    top = prove(tops)[1].select(F.col("place").alias("tree"), F.col("root").alias("top"), F.col("steps").alias("more"))
    return ways.join(top, "tree").select(
        "item.doc_id",
        "item.leaf",
        F.coalesce("item.changed", "item.leaf").alias("held_leaf"),
        F.col("root").alias("subroot"),
        F.col("top").alias("root"),
        F.concat("steps", "more").alias("steps"),
    )


def fold(start: Column | str, steps: Column | str) -> Column:
    """The root that follows from a leaf and the digests beside its way."""
    start = F.col(start) if isinstance(start, str) else start
    return F.aggregate(steps, start, lambda below, s: digest(s["before"], below, s["after"]))


def verify_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's proof, and how it judges a copy of the documents in which a third of the
    texts (those whose doc_id has a CRC-32 that 3 divides) lost their capital letters A-Z.

    Returns doc_id, leaf, subroot, root, proof_sha256 (the digest of all digests beside the way
    to the root), folded_root (what the copy's leaf leads to) and verified (whether that is the
    root).
    """
    docs = read_columns(spark, tables, "documents", doc_id="long", source="string", lang="string", n_chars="long", text="string")
    lowered = F.translate("text", UPPER, UPPER.lower())
    picked = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    done = build_manifest(docs, F.when(picked, lowered).otherwise(F.col("text")))
    beside = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    folded = done.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), fold("held_leaf", "steps").alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
