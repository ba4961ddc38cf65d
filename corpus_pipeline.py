"""Turns raw documents into encoded training text.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the other tables, and returns what stays. Between stages the documents are written to the
shared folder and read again, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.llm import bpe, decontamination, ngram_join, repeats, toxicity
from storelens.llm.tables import saved

STAGES = [
    ("drop toxic documents", toxicity.drop_toxic),
    ("keep one of similar documents", ngram_join.drop_similar),
    ("cut repeated passages", repeats.drop_repeats),
    ("drop documents with benchmark items", decontamination.drop_contaminated),
    ("encode and decode", bpe.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table; returns the encoded documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
