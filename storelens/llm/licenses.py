"""Finds licence notices in documents, with DataFrame functions only.

A notice is recognised by words that stand at fixed distances from each other. The index holds,
for each notice, the place of each of its words. Which word is looked up first is decided by
the corpus: the one that the fewest documents hold. Where a document has that word, the places
of the others follow, and the notice counts only if its key phrase stands there word by word.
So common words are never looked up, and every place of every phrase is found.

Words are runs of letters, digits and characters outside ASCII, A-Z lower-cased, counted from
0. Null and empty texts have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import read_columns

#: Key phrases that name a licence wherever they stand, and the label that each gives.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Notices: the label that each gives, its wording, and the key phrase that it must hold.
NOTICES = [
    ("mit-notice", "released under the mit license", "mit license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "public license version 2"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4"),
    ("bsd", "redistribution and use in source and binary forms", "source and binary forms"),
]
#: Share of a notice's words that must stand at their places.
ALIKE = 0.6
VOCABULARY = sorted({w for text in (*PHRASES, *(n[1] for n in NOTICES)) for w in text.split()})


def words(text: Column | str) -> Column:
    """The words of a text as an array; an empty first element if separators come first."""
    split = F.split(F.coalesce(text, F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    return F.when(F.element_at(split, -1) == "", F.slice(split, 1, F.size(split) - 1)).otherwise(split)


def rarity(places: DataFrame) -> dict[str, int]:
    """The number of documents that hold each vocabulary word."""
    held = places.select(F.explode(F.array_distinct(F.transform("places", lambda p: p["word"]))).alias("word"))
    return {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def constant(words: list[tuple[int, str]]) -> Column:
    return F.array(*(F.struct(F.lit(i).alias("at"), F.lit(w).alias("word")) for i, w in words))


def pattern(label: str, text: str, key: str, documents: dict[str, int]) -> Column:
    """A notice or phrase: the words of its key phrase by their distance from the start, its
    rarest one first, and all of its words by their distance from the key phrase."""
    phrase = [*enumerate(key.split())]
    rarest = min(phrase, key=lambda p: (documents.get(p[1], 0), p[0]))
    before = len(text[: text.index(key)].split())
    return F.struct(
        F.lit(label).alias("label"),
        constant([rarest, *(p for p in phrase if p != rarest)]).alias("key"),
        constant([(i - before, w) for i, w in enumerate(text.split())]).alias("words"),
    )


def shifted(word: Column) -> Column:
    """Where a pattern would start for each place of one of its words."""
    return F.transform(F.filter("places", lambda p: p["word"] == word["word"]), lambda p: p["at"] - word["at"])


def starts(pattern: Column) -> Column:
    """Word numbers at which a key phrase starts: its rarest word is looked up, and what follows
    from its places is intersected with what follows from those of the others."""
    rarest = F.get(pattern["key"], F.lit(0))
    return F.aggregate(
        pattern["key"], shifted(rarest), lambda found, w: F.when(F.size(found) == 0, found).otherwise(F.array_intersect(found, shifted(w)))
    )


def most_frequent(values: Column) -> Column:
    """How often the most frequent of some numbers from 0 on occurs."""
    start = F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def count(s: Column, x: Column) -> Column:
        run = F.when(s["last"] == x, s["run"] + 1).otherwise(F.lit(1))
        return F.struct(x.alias("last"), run.alias("run"), F.greatest(s["best"], run).alias("best"))

    return F.aggregate(F.array_sort(values), start, count, lambda s: s["best"])


def likeness(pattern: Column) -> Column:
    """The largest share of a notice's words that stand at their places around its key phrase."""

    def share(found: Column) -> Column:
        standing = F.flatten(F.transform(pattern["words"], lambda w: F.array_intersect(found, shifted(w))))
        return F.when(F.size(found) == 0, F.lit(0.0)).otherwise(most_frequent(standing) / F.size(pattern["words"]))

    return F.get(F.transform(F.array(starts(pattern)), share), F.lit(0))


def scan(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of documents (doc_id, text), one row per row: n_words, the
    starts of each key phrase, and the likeness to each notice."""
    split = docs.select("doc_id", words("text").alias("w"))
    blank = (F.size("w") > 0) & (F.get("w", F.lit(0)) == "")
    # Only ASCII words can be vocabulary; some other letters turn into ASCII in lower case.
    known = lambda w: F.lower(w).isin(VOCABULARY) & (F.octet_length(w) == F.octet_length(F.lower(w)))
    found = F.filter(
        F.transform("w", lambda w, i: F.when(known(w), F.struct((i - blank.cast("int")).alias("at"), F.lower(w).alias("word")))),
        lambda p: p.isNotNull(),
    )
    places = split.select("doc_id", (F.size("w") - blank.cast("int")).cast("long").alias("n_words"), found.alias("places"))
    documents = rarity(places)
    phrases = F.array(*(pattern(label, text, text, documents) for text, label in PHRASES.items()))
    notices = F.array(*(pattern(*notice, documents) for notice in NOTICES))
    phrases = F.transform(phrases, lambda p: F.struct(p["label"].alias("label"), starts(p).alias("starts")))
    notices = F.transform(notices, lambda p: F.struct(p["label"].alias("label"), likeness(p).alias("likeness")))
    return places.select("doc_id", "n_words", phrases.alias("phrases"), notices.alias("notices"))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Licences of every document: doc_id, n_words, n_base (places of key phrases), first_word
    and last_word (where the first and last of them start), base_labels, labels (with those of
    notices) and score, the best likeness to a notice, at least 0.5 where a phrase stands."""
    found = scan(read_columns(spark, tables, "documents", doc_id="long", text="string"))
    every = F.flatten(F.transform("phrases", lambda p: p["starts"]))
    base = F.transform(F.filter("phrases", lambda p: F.size(p["starts"]) > 0), lambda p: p["label"])
    close = F.transform(F.filter("notices", lambda n: n["likeness"] >= ALIKE), lambda n: n["label"])
    best = F.array_max(F.transform("notices", lambda n: n["likeness"]))
    named = found.select("doc_id", "n_words", every.alias("at"), base.alias("base"), close.alias("close"), best.alias("best"))
    return named.select(
        "doc_id",
        "n_words",
        F.size("at").cast("long").alias("n_base"),
        F.array_min("at").cast("long").alias("first_word"),
        F.array_max("at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat("base", "close"))), ",").alias("labels"),
        F.when(F.size("at") > 0, F.greatest("best", F.lit(0.5))).otherwise(F.when(F.size("close") > 0, F.col("best")).otherwise(0.0)).alias("score"),
    )
