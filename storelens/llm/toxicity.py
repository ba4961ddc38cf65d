"""Toxicity scores that see through disguised spelling.

Insults are often written around filters: digits or symbols for letters, stretched letters,
or letters set apart. Each disguised word is read as the output of a noisy channel: every
written character has a few possible originals, and a Viterbi search picks the reading that a
character language model finds likeliest, which is counted over all documents. Restored words
are then scored together with the plain ones.

Labelled documents teach two kinds of markers: words whose documents are marked toxic, and
character n-grams whose different words occur in toxic documents only, which also catch forms
never seen before. Either is weighed against the chance that it is ordinary. Copies of one text
count as one document, or all of its rare words would seem to mark what was added to a copy. A
document scores as its strongest marker. Labelled documents are read up to a fixed number; every document is
scored over its whole text.

Null and empty texts have no words and score 0. Unlabelled rows and null labels don't teach.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.shingles import shingles
from storelens.llm.tables import read_columns, sample_labels

#: Labelled documents that a model learns from, at most.
TRAINING_ROWS = 20_000
#: Shares of words or n-grams that are expected to mark toxic text, and to be found in it at any
#: other rate.
MARKER_SHARE, MIXED_SHARE = 1e-4, 1e-6
#: Toxic uses of a marker for each clean one, about.
MARKER_PURITY = 200
TOXIC_FROM = 0.3

#: Letters that a digit or symbol may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
    "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "(": "c", "*": "aeiou",
}
#: Costs, in nats, of writing a lookalike, adding a separator or a digit, and keeping a double.
SUBSTITUTED, SEPARATED, INSERTED, DOUBLED = 1.0, 1.0, 15.0, 1.0
#: One character at a time with single separators between, four characters or more.
SPACED = re.compile(r"(?<!\S)\S(?:[ .\-_*]\S){3,}(?!\S)")
STRETCHED = re.compile(r"(.)\1\1")
RUNS = re.compile(r"(.)\1*", re.DOTALL)
EDGES = ".,;:!?\"'()[]{}*#%&_-|/\\<>=+~`^“”‘’«»…¿¡"
#: Longer tokens are no words: they are cut at punctuation, and then into pieces of this length
#: that overlap by half.
LONGEST_WORD = 40
LONG_RUN = re.compile(r"(.)\1{3,}", re.DOTALL)
BETWEEN_WORDS = re.compile(r"[^\w@$!|€+*(]+")
#: Latin letters in lower case, for which trigrams are counted; others count as word ends.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(c for c in map(chr, range(0xDF, 0x180)) if c.isalpha() and c == c.lower())
#: Lengths of n-grams that can mark toxic text, with a mark at the word's start and end.
SIZES = (4, 5, 6, 7)
CACHED = 100_000


def ngrams(word: str, sizes: tuple[int, ...] = SIZES) -> set[str]:
    """Character n-grams of a word with its start and end marked."""
    marked = f"^{word}$"
    return {marked[i : i + n] for n in sizes for i in range(len(marked) - n + 1)}


class CharacterModel:
    """Log-probability of a character after the two before it, from trigram counts."""

    def __init__(self, trigrams: dict[str, int]) -> None:
        self.counts = trigrams
        self.before = Counter()
        for g, n in trigrams.items():
            self.before[g[:2]] += n

    def __call__(self, context: str, character: str) -> float:
        return math.log((self.counts.get(context + character, 0) + 0.01) / (self.before[context] + 1))


def readings(token: str) -> list[list[tuple[str, float]]]:
    """For each run of one written character: what it may stand for, and the cost of it."""
    lattice = []
    for run in RUNS.finditer(token):
        c, n = run[1], len(run[0])
        if c.isalpha():
            lattice.append([(c * n, 0.0)] if n < 3 else [(c, 0.0), (c + c, DOUBLED)])
        else:
            options = [(x * k, SUBSTITUTED * k) for x in LOOKALIKES.get(c, "") for k in {1, min(n, 2)}]
            lattice.append([*options, ("", INSERTED if c.isdigit() else SEPARATED)])
    return lattice


def restore(token: str, model: Callable[[str, str], float]) -> str:
    """The likeliest original of a disguised token (Viterbi over the last two characters)."""
    best = {"^": (0.0, "")}
    for options in [*readings(token), [("$", 0.0)]]:
        reached: dict[str, tuple[float, str]] = {}
        for context, (score, text) in best.items():
            for letters, cost in options:
                after, total = context, score - cost
                for c in letters:
                    total += model(after[-2:], c) if len(after) > 1 else 0.0
                    after = (after + c)[-2:]
                if after not in reached or total > reached[after][0]:
                    reached[after] = (total, text + letters)
        best = reached
    return max(best.values())[1].removesuffix("$")


def pieces(token: str) -> Iterator[str]:
    """The token itself, or the parts of one that is longer than any word. Stretched letters are
    shortened first: they make no difference to what is read."""
    token = LONG_RUN.sub(r"\1\1\1", token) if len(token) > LONGEST_WORD else token
    parts = [token] if len(token) <= LONGEST_WORD else BETWEEN_WORDS.split(token)
    for part in parts:
        yield from (part[i : i + LONGEST_WORD] for i in range(0, max(1, len(part) - LONGEST_WORD // 2), LONGEST_WORD // 2))


def plain_words(token: str) -> list[str]:
    """The words in a written token without their punctuation."""
    return [core for part in pieces(token) if (core := part.strip(EDGES + "$@"))]


def disguised_words(token: str, model: Callable[[str, str], float]) -> list[str]:
    """What a token stands for if its spelling hides a word: letters mixed with digits or
    symbols, or letters stretched to three and more."""
    found = []
    for part in pieces(token):
        core = part.strip(EDGES)
        core = core.rstrip("$@") if core.endswith(("$$$", "@@@")) else core
        if any(map(str.isalpha, core)) and (not core.isalpha() or STRETCHED.search(core)):
            found.append(restore(core, model))
    return found


def parts_of(read: str) -> set[str]:
    """Every part of a reading that may be a word."""
    return {read[a:b] for a in range(len(read)) for b in range(a + 4, min(a + 20, len(read)) + 1)}


def spaced_words(text: str, model: Callable[[str, str], float]) -> set[str]:
    """Possible words in letters set apart, which may run over several words."""
    found = set()
    for run in SPACED.finditer(text):
        letters = run[0][::2]
        for i in range(0, len(letters), LONGEST_WORD // 2):
            found |= parts_of(restore(letters[i : i + LONGEST_WORD], model))
    return found


def text_group(texts: pd.Series) -> pd.Series:
    """A number that similar texts mostly share: the least hash of their five-word shingles."""
    return pd.Series([int(s[0].view(np.int64)) if len(s := shingles(t)) else 0 for t in texts], dtype="int64")


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often a word is in clean and in toxic documents, and one of its documents. Rows come
    sorted by ``doc``, the group of copies: a group counts once for each of its words, shared
    out by the labels of those copies that hold the word."""
    total: dict[str, list[float]] = {}
    group: tuple[Counter, Counter] = (Counter(), Counter())
    last = None

    def close() -> None:
        for w in group[0].keys() | group[1].keys():
            n = group[0][w] + group[1][w]
            sums = total.setdefault(w, [0.0, 0.0, last])
            sums[0] += group[0][w] / n
            sums[1] += group[1][w] / n
        group[0].clear()
        group[1].clear()

    for batch in batches:
        for text, toxic, doc in batch[["text", "toxic", "doc"]].itertuples(index=False, name=None):
            if doc != last:
                close()
                last = doc
            group[int(toxic)].update({w for t in set(text.lower().split()) for w in plain_words(t)})
    close()
    yield pd.DataFrame([(w, *sums) for w, sums in total.items()], columns=["word", "clean", "toxic", "doc"])


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often letters follow each other in a task's texts. A word's start is written ^, its
    end $."""
    table, n = np.zeros(0x181, np.int64), len(LETTERS) + 1
    table[[ord(c) for c in LETTERS]] = np.arange(1, n)
    counts = np.zeros(n**3, np.int64)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            for start in range(0, len(text), 1 << 20):
                part = f" {text[start : start + (1 << 20)].lower()} "
                c = table[np.minimum(np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32), 0x180)]
                grams = (c[:-2] * n + c[1:-1]) * n + c[2:]
                np.add.at(counts, grams[c[1:-1] > 0], 1)
    kept, letters = np.flatnonzero(counts), LETTERS
    names = [("^" + letters)[g // n**2] + letters[g // n % n - 1] + ("$" + letters)[g % n] for g in kept.tolist()]
    yield pa.record_batch({"gram": pa.array(names, pa.string()), "n": counts[kept]})


def corpus_trigrams(texts: DataFrame) -> dict[str, int]:
    """Letter trigrams of a table's whole texts. Their number is bounded by the alphabet."""
    counts = texts.select("text").where("text is not null").mapInArrow(count_trigrams, "gram string, n long")
    return {r["gram"]: r["n"] for r in counts.groupBy("gram").agg(F.sum("n").alias("n")).collect()}


def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """By n-gram: the number of its words that clean text has, and a row for each document
    that stands for words which only toxic text has."""
    clean = Counter()
    toxic: set[tuple[str, int]] = set()
    for batch in batches:
        for word, in_clean, doc in batch[["word", "clean", "doc"]].itertuples(index=False, name=None):
            if in_clean:
                clean.update(ngrams(word))
            else:
                toxic.update((g, doc) for g in ngrams(word))
    columns = ["gram", "doc", "clean"]
    yield pd.DataFrame([(g, None, n) for g, n in clean.items()], columns=columns).astype({"doc": "Int64"})
    yield pd.DataFrame([(g, d, 0) for g, d in toxic], columns=columns)


class ToxicityModel:
    """Markers of toxic text and the character model that restores disguised words."""

    def __init__(self, words: dict[str, float], grams: dict[str, float], trigrams: dict[str, int]) -> None:
        self.words, self.grams, self.trigrams = words, grams, trigrams

    def scorer(self) -> Callable[[str], float]:
        """A function that scores texts; it remembers the tokens that it has seen."""
        known: dict[str, float] = {}
        model, grams = CharacterModel(self.trigrams), self.grams
        sizes = tuple(sorted({len(g) for g in grams}))

        def strength(token: str) -> float:
            found = [*plain_words(token), *disguised_words(token, model)]
            marks = [self.words.get(w, 0.0) for w in found]
            marks += [grams[g] for w in found for g in ngrams(w, sizes) & grams.keys()]
            if len(token) > LONGEST_WORD:  # words may run together in what isn't cut
                marks += [self.words.get(w, 0.0) for f in found if len(f) > LONGEST_WORD // 2 for w in parts_of(f)]
            return max(marks, default=0.0)

        def score(text: str) -> float:
            if len(known) > CACHED:
                known.clear()
            text = text.lower()
            found = set(text.split())
            for t in found:
                if t not in known:
                    known[t] = strength(t)
            apart = (self.words.get(w, 0.0) for w in spaced_words(text, model))
            return max(max(map(known.__getitem__, found), default=0.0), max(apart, default=0.0))

        return score


def log_factorial(n: Column) -> Column:
    """By Gosper's formula, within 0.03 from 0 on."""
    return n * F.log(F.greatest(n, F.lit(1e-9))) - n + F.log((2 * n + 1 / 3) * math.pi) / 2


def log_likelihood(toxic: Column, clean: Column, purity: int) -> Column:
    """Log-probability of the counts if the share of toxic ones follows Beta(purity, 1)."""
    return math.log(purity) + log_factorial(toxic + purity - 1) + log_factorial(clean) - log_factorial(toxic + clean + purity)


def marks(base: float) -> Column:
    """Probability that something is a marker of toxic text, by Bayes' rule from its counts in
    toxic and clean text. Ordinary things are found in toxic text at the rate ``base``, but a few
    at any rate."""
    toxic, clean = F.col("toxic").cast("double"), F.col("clean").cast("double")
    marker = log_likelihood(toxic, clean, MARKER_PURITY) + math.log(MARKER_SHARE)
    mixed = log_likelihood(toxic, clean, 1) + math.log(MIXED_SHARE)
    ordinary = toxic * math.log(base) + clean * math.log(1 - base)
    return 1 / (1 + F.exp(ordinary - marker) + F.exp(mixed - marker))


def fit(labelled: DataFrame, texts: DataFrame | None = None) -> ToxicityModel:
    """Learns markers from all rows of a table with text and toxic (0 or 1), and how letters
    follow each other from ``texts`` (the same table by default). The markers that reach the
    driver are bounded by the labelled table's size: bound it with ``sample_labels``."""
    known = labelled.where("text is not null and toxic in (0, 1)")
    known = known.select("text", F.col("toxic").cast("int").alias("toxic"), F.pandas_udf(text_group, "long")("text").alias("doc"))
    known = known.repartition("doc").sortWithinPartitions("doc")
    words = known.mapInPandas(count_words, "word string, clean double, toxic double, doc long").groupBy("word")
    words = words.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"), F.min("doc").alias("doc")).persist()
    sums = words.select(F.sum("clean"), F.sum("toxic"), F.count_if(F.col("clean") == 0), F.count("*")).first()
    clean, toxic, only_toxic, all_words = (x or 0 for x in sums)
    marked = words.withColumn("marks", marks((toxic + 1) / (toxic + clean + 2))).where("marks >= 0.01")
    grams = words.mapInPandas(count_ngrams, "gram string, doc long, clean long")
    grams = grams.groupBy("gram", "doc").agg(F.sum("clean").alias("clean"))
    grams = grams.groupBy("gram").agg(F.sum("clean").alias("clean"), F.count("doc").alias("toxic"))
    grams = grams.withColumn("marks", marks((only_toxic + 1) / (all_words + 2))).where("marks >= 0.01")
    model = ToxicityModel(
        {r["word"]: r["marks"] for r in marked.collect()},
        {r["gram"]: r["marks"] for r in grams.collect()},
        corpus_trigrams(labelled if texts is None else texts),
    )
    words.unpersist()
    return model


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score of a text column from 0 to 1; 0 for null or empty texts."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for texts in batches:
            yield pd.Series([score(t) if t else 0.0 for t in texts], dtype="float64")

    return scores(text)


def held_out(doc_id: Column | str) -> Column:
    """A fixed quarter of all documents, by id, that the model never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def trained_model(spark: SparkSession, tables: str) -> ToxicityModel:
    """The model of the labelled documents outside the held-out quarter."""
    labels = read_columns(spark, tables, "labels", doc_id="long", toxic="int").where(~held_out("doc_id"))
    docs = read_columns(spark, tables, "documents", doc_id="long", text="string")
    return fit(docs.join(sample_labels(labels, "toxic", TRAINING_ROWS), "doc_id"), docs)


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Scores every document: doc_id, held_out, score and predicted (1 from 0.3 on), one row
    per row of ``documents``."""
    model = trained_model(spark, tables)
    docs = read_columns(spark, tables, "documents", doc_id="long", text="string")
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that aren't predicted toxic, all columns kept; null texts stay."""
    return docs.where(toxicity("text", trained_model(spark, tables)) < TOXIC_FROM)
