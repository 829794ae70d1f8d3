"""From raw documents to packed training sequences.

Quality rules, removal of repeated lines, removal of near copies, a mix of sources by
weight, and packing, each over all that the stage before it kept. ``run`` writes
every stage to the shared folder, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from borelog.llm.jobs import tokenizer_path
from borelog.llm.line_repeats import remove_repeated_lines
from borelog.llm.mixing import mixed_documents
from borelog.llm.near_copies import drop_near_copies
from borelog.llm.packing import pack_documents
from borelog.llm.quality import clean_documents
from borelog.llm.tables import read, stored


def _counted(docs: DataFrame) -> DataFrame:
    """``n_chars`` of the texts as they now are."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return _counted(clean_documents(docs))


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without line passages that occurred before; those with no text left go."""
    left = remove_repeated_lines(docs).drop("n_lines_removed")
    return _counted(left.where(F.trim("text", F.lit(" \t\r\n")) != ""))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return drop_near_copies(docs, words=5, percent=80)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, packed into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("quality rules", quality),
    ("repeated lines", repeated_lines),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
