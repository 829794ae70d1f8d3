"""The corpus operators as jobs ``job(spark, data_dir)`` over ``<table>.parquet`` files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from borelog.llm.alignment import align_tokenizers
from borelog.llm.licenses import find_licenses
from borelog.llm.line_repeats import remove_repeated_lines
from borelog.llm.mixing import mix_sources
from borelog.llm.near_copies import find_near_copies
from borelog.llm.packing import pack_documents
from borelog.llm.passages import remove_repeated_passages
from borelog.llm.quality import judge_quality
from borelog.llm.secrets import find_secrets
from borelog.llm.shards import even_tree, shard_documents, with_shard
from borelog.llm.tables import read
from borelog.llm.token_counts import count_tokens
from borelog.llm.vectors import link_vectors
from borelog.llm.whitening import whiten_vectors


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines of three-line passages that occurred before."""
    return remove_repeated_lines(read(spark, data_dir, "documents"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words left after removing 50-word passages that earlier documents hold."""
    return remove_repeated_passages(read(spark, data_dir, "documents"), window=50).drop("kept_text")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its quality measures and whether it is kept."""
    return judge_quality(read(spark, data_dir, "documents")).drop("clean_text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in documents, with their families."""
    return find_licenses(read(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the places of passwords, keys and tokens."""
    return find_secrets(read(spark, data_dir, "documents"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, its near copies at a cosine of 0.95 and the group that they form."""
    return link_vectors(read(spark, data_dir, "embeddings"), cosine=0.95)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words that a mix of all sources by weight takes from it."""
    return mix_sources(read(spark, data_dir, "documents")).drop("copies", "row")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of tokens and whether they exceed 1024."""
    return count_tokens(read(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), limit=1024)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents as pieces packed into sequences of 2048 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), capacity=2048)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the group of near copies it belongs to, by three-word shingles at 0.85."""
    return find_near_copies(read(spark, data_dir, "documents"), words=3, percent=85)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how the tokens of two tokenizers overlap."""
    return align_tokenizers(read(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt to 16 shards, and where they lie with one shard more."""
    tree = even_tree(regions=2, racks=2, shards=4)
    return shard_documents(read(spark, data_dir, "documents"), tree, with_shard(tree))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector, its 16 leading principal components in units of their deviation."""
    return whiten_vectors(read(spark, data_dir, "embeddings"), components=16)
