"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes the Spark session, the previous stage's output, and the input data directory.
All stages except the last preserve the input schema and do not modify row values. Null text is
treated as empty, null ids are passed through, and empty input produces empty output. See the
operator docstrings for tie-breaking and duplicate row handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimhistory.files import Folder
from dimhistory.llm import plans
from dimhistory.runtime import create_scratch_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a ranker on the quality labels and drop documents that score below its threshold."""
    quality_filter, _ = plans.fit_quality_filter(docs, sf_dir)
    return quality_filter.apply(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return plans.EXACT_DEDUP.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return plans.NEAR_DEDUP.drop_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. Each row appears zero to three times."""
    return plans.MIX.apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids for each row, with digests of the ids and of the decoded text."""
    return plans.with_token_digests(plans.load_tokenizer(spark).round_trip(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, writing each output to Parquet and reading it back.

    Outputs go to the shared scratch directory. Each is deleted once the next stage completes.
    """
    scratch_dir = Folder(spark, create_scratch_dir(spark, "pipeline"))
    docs = plans.read(spark, sf_dir, "documents")
    previous_stage = None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(scratch_dir / name)
        if previous_stage:
            scratch_dir.remove(previous_stage)
        docs = spark.read.parquet(scratch_dir / name)
        previous_stage = name
    return docs
