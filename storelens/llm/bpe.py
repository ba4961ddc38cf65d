"""Byte-pair encoding and decoding of whole texts, one fragment at a time.

A merge can only join two neighbouring bytes if some vocabulary token holds them side by
side. Where a text has a byte pair that no token holds, a token boundary is certain, so the
text is cut there, every fragment is encoded alone and the ids are concatenated. The cuts must
also leave the tokenizer's own splitting rule the same pieces. So texts are cut before spaces
that follow a visible character, and what is still long after that, as text without spaces is,
between letters.

A batch of texts is cut as a whole: Arrow finds its distinct fragments, which repeat a lot, and
puts their ids together again. Only fragments that a worker doesn't remember are encoded.

Nulls: a null text gives null ids, null ids give a null text. An empty text has no ids.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storelens.llm.tables import read_columns, use_small_batches

VOCABULARY_FILE = "byte_bpe_50k.json"

#: Fragments of more characters than LONG are cut between letters too and not remembered; a
#: worker forgets its fragments at CACHED. Both bound memory; neither changes a result.
LONG = 1000
CACHED = 100_000


def byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one printable symbol: itself if it is
    printable in Latin-1, else the next free character from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token, by id; ids that are not in use are empty."""
    symbols = byte_of_symbol()
    added = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    table = [b""] * (max(vocabulary.values(), default=-1) + 1)
    for token, i in vocabulary.items():
        table[i] = added[i].encode() if i in added else bytes(symbols[c] for c in token)
    return table


def joined_pairs(table: list[bytes]) -> np.ndarray:
    """Whether some token holds one byte (row) directly before another (column)."""
    joined = np.zeros((256, 256), bool)
    data = np.frombuffer(b"".join(table), np.uint8)
    ends = np.cumsum([len(t) for t in table if t])
    inside = np.ones(max(len(data) - 1, 0), bool)
    inside[ends[:-1] - 1] = False
    joined[data[:-1][inside], data[1:][inside]] = True
    return joined


class Coder:
    """Encodes and decodes batches of texts with one tokenizer file."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        table = token_bytes(self.tokenizer)
        #: The bytes of every token, by id, and no bytes for a last id.
        self.tokens = pa.array([*table, b""], pa.binary())
        self.joined = joined_pairs(table)
        self.known: dict[str, bytes] = {}

    def ends_open(self, fragment: str) -> bool:
        """Whether no certain cut follows the fragment if a space comes next."""
        last = fragment[-1:]
        return last.isspace() or bool(last) and bool(self.joined[last.encode()[-1], 32])

    def between_letters(self, fragment: str) -> list[str]:
        """Cuts a long fragment between letters whose bytes no token holds side by side."""
        data = np.frombuffer(fragment.encode(), np.uint8)
        starts = (data & 0xC0) != 0x80
        free = np.flatnonzero(~self.joined[data[:-1], data[1:]] & starts[1:]) + 1
        places = (np.cumsum(starts) - 1)[free].tolist()
        cuts = [0, *(i for i in places if fragment[i - 1].isalpha() and fragment[i].isalpha()), len(fragment)]
        return [fragment[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]

    def _ids(self, fragments: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of fragments."""
        batch = self.tokenizer.encode_batch(fragments, add_special_tokens=False)
        return [np.array(e.ids, "<i4").tobytes() for e in batch]

    def look_up(self, fragments: list[str]) -> list[bytes]:
        """The ids of distinct fragments, remembering those that aren't long."""
        if len(self.known) > CACHED:
            self.known.clear()
        new = [f for f in fragments if f not in self.known]
        short = [f for f in new if len(f) <= LONG]
        self.known.update(zip(short, self._ids(short), strict=True))
        if len(short) == len(new):
            return list(map(self.known.__getitem__, fragments))
        rest = {f: b"".join(self._ids(self.between_letters(f))) for f in new if len(f) > LONG}
        return [rest[f] if f in rest else self.known[f] for f in fragments]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of every text."""
        split = pc.split_pattern(texts, " ")
        bounds = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(split), 0).to_numpy())))
        words = split.flatten().dictionary_encode()
        codes, distinct = words.indices.to_numpy(), words.dictionary.to_pylist()
        # A word keeps the space before it, unless it starts its text.
        first = np.zeros(len(codes), bool)
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        keys, marks = codes * 2 + first, np.zeros(2 * len(distinct), bool)
        marks[keys] = True
        used = np.flatnonzero(marks)
        fragments = [distinct[k >> 1] if k & 1 else f" {distinct[k >> 1]}" for k in used.tolist()]
        rows = (np.cumsum(marks) - 1)[keys]
        # Where a cut isn't certain, words are put together again.
        open_ends = np.fromiter(map(self.ends_open, fragments), bool, len(fragments))[rows]
        starts = np.flatnonzero(first | ~np.concatenate(([False], open_ends[:-1]))) if len(rows) else rows
        stops, rows = np.append(starts[1:], len(codes)), rows[starts]
        merged: dict[str, int] = {}
        for i in np.flatnonzero(stops - starts > 1).tolist():
            a, b = int(starts[i]), int(stops[i])
            text = " ".join(distinct[c] for c in codes[a:b].tolist())
            rows[i] = len(fragments) + merged.setdefault(text if first[a] else f" {text}", len(merged))
        ids = self.look_up(list(dict.fromkeys(fragments))) + self.look_up([*merged])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        held = pa.ListArray.from_arrays(offsets(sizes), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        ends = np.concatenate(([0], np.cumsum(sizes[rows])))[np.searchsorted(starts, bounds)]
        missing = texts.is_null() if texts.null_count else None
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), held.take(pa.array(rows)).flatten(), mask=missing)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The texts of lists of ids; bytes that aren't UTF-8 become U+FFFD."""
        flat = ids.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
        taken = self.tokens.take(pa.array(np.where((flat < 0) | (flat >= len(self.tokens)), len(self.tokens) - 1, flat)))
        lengths = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        places = np.concatenate(([0], np.cumsum(pc.binary_length(taken).to_numpy())))[np.concatenate(([0], np.cumsum(lengths)))]
        data = taken.buffers()[2] or pa.py_buffer(b"")
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.array(places, pa.int32()).buffers()[1], data])
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
        return pc.if_else(ids.is_valid(), texts, None)


def offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())


@lru_cache(maxsize=1)
def coder(path: str) -> Coder:
    """Kept by a Python worker for its next tasks."""
    return Coder(path)


def encode(text: Column | str, path: str) -> Column:
    """Token ids (array<int>) of a text column, equal to encoding each whole text with the
    tokenizer file at ``path`` without adding special tokens."""
    return F.arrow_udf(lambda texts: coder(path).encode(texts), "array<int>")(text)


def decode(ids: Column | str, path: str) -> Column:
    """The text of a column of token ids, special tokens included. Bytes that aren't UTF-8
    become U+FFFD; ids outside the vocabulary add nothing."""
    return F.arrow_udf(lambda lists: coder(path).decode(lists), "string")(ids)


def encode_and_decode(text: Column | str, path: str) -> Column:
    """A struct of a text's ``ids`` and the ``text`` that they decode to, made in one step so
    that each task keeps one Python worker."""

    @F.arrow_udf("ids array<int>, text string")
    def both(texts: pa.Array) -> pa.Array:
        ids = coder(path).encode(texts)
        return pa.StructArray.from_arrays([ids, coder(path).decode(ids)], ["ids", "text"])

    return both(text)


def default_vocabulary() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str, path: str | None = None) -> DataFrame:
    """The documents with their token ids (column ``ids``), their number (``n_tokens``), and as
    text what the ids decode to. A column of docs with one of these names is replaced."""
    path = path or default_vocabulary()
    use_small_batches(spark)
    coded = docs.drop("ids", "n_tokens").withColumn("text", encode_and_decode("text", path))
    return coded.withColumns({"ids": F.col("text.ids"), "text": F.col("text.text"), "n_tokens": F.size("text.ids").cast("long")})


def token_digests(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Encodes every document and decodes the ids again.

    Returns doc_id, n_tokens and SHA-256 digests of the comma-joined ids and of the decoded
    text, one row per row of ``documents``; a null text counts as empty. ``path`` is a
    tokenizer file.
    """
    path = path or default_vocabulary()
    docs = read_columns(spark, tables, "documents", doc_id="long", text="string")
    coded = docs.select("doc_id", encode_and_decode(F.coalesce("text", F.lit("")), path).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"),
        F.sha2("coded.text", 256).alias("decoded_sha256"),
    )
