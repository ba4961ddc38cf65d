"""Quality scores from word-form n-grams: a linear classifier with naive Bayes scaling.

Low quality shows in how a text is written rather than in what it says, in any language: words
all in capitals, symbols after every word, repeated words and lines, tables of fragments. So
each word is reduced to its form, and a text to indicators of the forms' n-grams and of how
large a part of the text they make up.

Each indicator is scaled by its class log-count ratio, the weight that naive Bayes gives it, and
a linear hinge-loss model is fitted to the scaled indicators by dual coordinate descent. Labelled
documents are read up to a fixed number; every document is scored over its whole text.

Null and empty texts hold only the indicator of having no words. Rows without a label don't
teach; without both classes among them, every text scores the share of good ones.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.tables import read_columns, sample_labels

#: Labelled documents that a model learns from, at most.
TRAINING_ROWS = 20_000
GOOD_FROM = 0.3
#: Size of the table that indicators are hashed to, and smoothing of their counts.
SLOTS, SMOOTHING = 1 << 18, 1.0
#: Bound on a document's weight in the fit, and passes over the documents.
PENALTY, PASSES = 0.1, 12
CACHED = 300_000
FORM = re.compile(r"^(\W*)(.*?)(\W*)$", re.DOTALL)


def form(word: str) -> str:
    """Case, rough length and surrounding symbols of a word."""
    before, core, after = FORM.match(word).groups()
    case = "9" if core.isdigit() else "A" if core.isupper() else "a" if core.islower() else "Aa" if core.istitle() else "x"
    return f"{before[:2]}{case if core else ''}{min(len(core), 16) // 4}{after[:3]}"


class Indicators:
    """Turns texts into sorted slots of their indicators; remembers the forms it has seen."""

    def __init__(self) -> None:
        self.forms: dict[str, str] = {}
        self.slots: dict[object, int] = {}

    def slot(self, key: object) -> int:
        if (found := self.slots.get(key)) is None:
            if len(self.slots) > CACHED:
                self.slots.clear()
            found = self.slots[key] = zlib.crc32(repr(key).encode()) % SLOTS
        return found

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        if len(self.forms) > CACHED:
            self.forms.clear()
        for w in set(words):
            if w not in self.forms:
                self.forms[w] = form(w)
        forms = [*map(self.forms.__getitem__, words)]
        lines = (text or "").split("\n")
        n = max(1, len(words))
        shares = Counter(forms)
        shares["again"] = sum(map(eq, words, words[1:]))
        shares["distinct"] = len(set(words))
        shares["lines"] = n * len(set(lines)) // len(lines)
        held: set[object] = {("words", int(math.log2(n))), *zip(forms, forms[1:], strict=False)}
        for f, count in shares.items():
            held |= {(f, b) for b in (1, 2, 4, 8, 16, 32, 1 << 60) if count * b >= n}
            held |= {(f, "most", b) for b in (95, 90, 80, 70) if f in ("distinct", "lines") and count * 100 >= b * n}
        return np.unique([self.slot(h) for h in held])


def ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log-count ratio of each slot between good and bad documents."""
    counts = [SMOOTHING + np.bincount(np.concatenate([r for r, g in zip(rows, good, strict=True) if g == k]), minlength=SLOTS) for k in (True, False)]
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def fit_hinge(rows: list[np.ndarray], good: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) by dual coordinate
    descent: one document's multiplier at a time is set to its best value."""
    order, sign = np.random.default_rng(1), np.where(good, 1.0, -1.0)
    values = [scale[r] / max(1e-9, np.linalg.norm(scale[r])) for r in rows]
    weights, dual, ridge = np.zeros(len(scale)), np.zeros(len(rows)), 0.5 / PENALTY
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ values[i]) - 1 + ridge * dual[i]
            new = max(dual[i] - slope / (1 + ridge), 0.0)
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] * values[i]
                dual[i] = new
    return weights


def fit_logistic(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Newton's method)."""
    x, b = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * b)
    return float(b[0]), float(b[1])


class QualityModel:
    """Log-count ratios, weights and calibration."""

    def __init__(self, rows: list[np.ndarray], good: np.ndarray) -> None:
        self.base = (good.sum() + 1) / (len(good) + 2)
        self.scale = None
        if good.any() and not good.all():
            self.scale = ratios(rows, good)
            # Calibrated on margins from the half that the weights were not fitted to.
            half = np.arange(len(rows)) % 2 == 0
            margins = np.zeros(len(rows))
            for part in (half, ~half):
                if good[part].any() and not good[part].all():
                    kept = [r for r, k in zip(rows, part, strict=True) if k]
                    self.weights = fit_hinge(kept, good[part], self.scale)
                    margins[~part] = [self.margin(r) for r, k in zip(rows, part, strict=True) if not k]
            self.weights = fit_hinge(rows, good, self.scale)
            self.slope, self.offset = fit_logistic(margins, good)

    def margin(self, row: np.ndarray) -> float:
        values = self.scale[row]
        return float(self.weights[row] @ values / max(1e-9, np.linalg.norm(values)))

    def score(self, row: np.ndarray) -> float:
        if self.scale is None:
            return float(self.base)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.margin(row) + self.offset))))


def fit(labelled: DataFrame) -> QualityModel:
    """Learns from all rows of a table with text and quality (0 or 1). Their indicators are
    gathered for the fit: bound the table with ``sample_labels``."""

    def indicators(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = Indicators()
        for batch in batches:
            yield pd.DataFrame({"quality": batch["quality"], "slots": [of(t) for t in batch["text"]]})

    known = labelled.where("quality in (0, 1)").select("text", F.col("quality").cast("int").alias("quality"))
    rows = known.mapInPandas(indicators, "quality int, slots array<int>").toPandas()
    # The same rows in the same order, however Spark delivers them.
    rows = rows.assign(key=[zlib.crc32(np.asarray(s).tobytes()) for s in rows["slots"]]).sort_values(["key", "quality"])
    return QualityModel([np.asarray(s) for s in rows["slots"]], rows["quality"].to_numpy() == 1)


def quality(text: Column | str, model: QualityModel) -> Column:
    """Score of a text column from 0 to 1, higher for better texts."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = Indicators()
        for texts in batches:
            yield pd.Series([model.score(of(t)) for t in texts], dtype="float64")

    return scores(text)


def held_out(doc_id: Column | str) -> Column:
    """A fixed fifth of all documents, by id, that the model never learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Scores every document: doc_id, held_out, score and predicted (1 from 0.3 on), one row
    per row of ``documents``."""
    labels = read_columns(spark, tables, "labels", doc_id="long", quality="int").where(~held_out("doc_id"))
    docs = read_columns(spark, tables, "documents", doc_id="long", text="string")
    model = fit(docs.join(sample_labels(labels, "quality", TRAINING_ROWS), "doc_id"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
