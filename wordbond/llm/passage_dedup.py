"""Substring dedup over words: cut passages of 13 words that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.hashes import word_hashes
from wordbond.llm.repeats import covered, repeated_starts
from wordbond.session import WorkFolder
from wordbond.sources.tables import documents

LENGTH, GRAM = 13, 5


def cut_repeated_words(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Remove every word in a run of ``length`` words that also starts in a document with a smaller id.

    ``docs`` has doc_id and text; words are separated by ASCII white space.
    Runs are judged on the given texts, not on what is left of them, and matches
    extend as far as the repeat goes.  Returns doc_id, n_words, n_removed and
    kept (the kept words joined by single spaces).  A null text has no words.
    Rows without a doc_id are returned whole and count as no one's source; rows
    that repeat an id are one document and expected to repeat its text.
    """
    work = WorkFolder(docs.sparkSession, "passages")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    runs = repeated_starts(rows.where("doc_id is not null"), word_hashes, length, gram, work)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, found in zip(batch["text"], batch["runs"]):
                words = text.encode().split()
                gone = covered(found, len(words), length)
                kept = b" ".join(w for w, g in zip(words, gone) if not g) if gone.any() else b" ".join(words)
                out.append((len(words), int(gone.sum()), kept.decode()))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True),
                             pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])], axis=1)

    return rows.join(runs, "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_words long, n_removed long, kept string")


def cut_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document after cutting repeated passages, as counts and a digest."""
    return cut_repeated_words(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
