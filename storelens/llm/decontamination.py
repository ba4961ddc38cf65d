"""Finds benchmark items inside documents, with DataFrame functions only.

An item is found in a document that holds at least four fifths of its distinct five-word
shingles, wherever they stand. Items are short and documents long, so their similarity as sets
says little; the search goes by containment:

* Items are partitioned by size. An item keeps a MinHash sketch, the least of its shingle
  hashes: one more than items of its size partition may miss. A document that holds enough of
  the item holds at least one hash of the sketch, so none is lost.
* Documents look up only shingles whose hashes are small enough to be in any sketch.
* Each document and item that share a sketch hash are compared by exact containment.

Words are runs of letters and digits in lower case. An item of fewer than five words is one
shingle of all its words, and documents are also searched for shingles of such lengths; null and
empty texts, and those without words, have none and match nothing. Repeated
items are found each; documents without an id are reported with a null id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import read_columns, saved

CONTAINED = 0.8


WIDTH = 5


def words_of(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def runs(words: Column, n: int) -> Column:
    """Hashes of all runs of n words, repeats included."""
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(n))))


def item_hashes(text: str) -> Column:
    """Shingle hashes of an item: of five words, or of all its words if it has fewer."""

    def hashes(words: Column) -> Column:
        return F.coalesce(*(F.when(F.size(words) == n, runs(words, n)) for n in range(1, WIDTH)), runs(words, WIDTH))

    return F.flatten(F.transform(F.array(words_of(text)), hashes))


def document_hashes(text: str, short: Sequence[int]) -> Column:
    """Shingle hashes of a document: of five words, and of each length in ``short``."""
    # The words are computed once, as the only element of an array that is transformed.
    return F.flatten(F.transform(F.array(words_of(text)), lambda w: F.concat(*(runs(w, n) for n in (WIDTH, *short)))))


def sketches(items: DataFrame) -> DataFrame:
    """Sketch hashes of items: item_id, n_words (five at most), shingles (all, distinct) and
    least."""
    n_words = F.least(F.size(words_of("text")), F.lit(WIDTH)).alias("n_words")
    sets = items.select("item_id", n_words, F.array_sort(F.array_distinct(item_hashes("text"))).alias("shingles"))
    # Size partitions by powers of two; an item of the largest size in one may miss the most.
    largest = F.pow(2, F.ceil(F.log2(F.size("shingles"))))
    kept = F.floor(largest * (1 - CONTAINED) + 1e-9).cast("int") + 1
    return sets.where(F.size("shingles") > 0).withColumn("least", F.slice("shingles", 1, kept))


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of documents (doc_id, text) and items (item_id, text) that they contain: doc_id,
    text_id (a hash of the text, which tells rows of one id apart), item_id, n_shingles of the
    item, and containment."""
    items = saved(sketches(items.select("item_id", "text")), "items")
    index = saved(items.select("item_id", F.explode("least").alias("shingle")), "item-sketches")
    largest = index.agg(F.max("shingle")).first()[0]
    short = sorted(r.n_words for r in items.select("n_words").where(F.col("n_words") < WIDTH).distinct().collect())
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").where("text is not null")

    small = F.filter(document_hashes("text", short), lambda h: h <= F.lit(largest).cast("long"))
    looked_up = texts.select("doc_id", "text_id", F.explode(small).alias("shingle"))
    met = saved(looked_up.join(index, "shingle").select("text_id", "item_id").distinct(), "item-candidates")

    by_text = met.groupBy("text_id").agg(F.collect_set("item_id").alias("item_ids"))
    held = texts.join(by_text, "text_id").select("doc_id", "text_id", "item_ids", document_hashes("text", short).alias("held"))
    pairs = held.select("doc_id", "text_id", "held", F.explode("item_ids").alias("item_id")).join(items, "item_id")
    n = F.size("shingles")
    found = pairs.select(
        "doc_id",
        "text_id",
        "item_id",
        n.cast("long").alias("n_shingles"),
        (F.size(F.array_intersect("shingles", "held")) / n).alias("containment"),
    )
    return found.where(F.col("containment") >= CONTAINED)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item: doc_id, item_id, n_shingles
    and containment."""
    docs = read_columns(spark, tables, "documents", doc_id="long", text="string")
    items = read_columns(spark, tables, "benchmark", item_id="long", text="string")
    return find_items(docs, items).select("doc_id", "item_id", "n_shingles", "containment")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    items = read_columns(spark, tables, "benchmark", item_id="long", text="string")
    found = saved(find_items(docs, items).select("text_id").distinct(), "contaminated")
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_id"], "left_anti")
