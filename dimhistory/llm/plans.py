"""Jobs that run each corpus operator over a full table with production settings.

Every job takes a SparkSession and the directory of the ``documents``, ``labels``, ``embeddings``
and ``pages`` tables, and returns a DataFrame. The vocabulary is loaded from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import math
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.columns import column
from dimhistory.llm import warc
from dimhistory.llm.bpe import BpeTokenizer
from dimhistory.llm.documents import text_or_empty
from dimhistory.llm.exact_dedup import ExactDedup
from dimhistory.llm.license_scan import LicenseScanner
from dimhistory.llm.mixing import SourceMix
from dimhistory.llm.quality import (
    QualityFilter,
    QualityRanker,
    best_quantile,
    pairs_from_labels,
)
from dimhistory.llm.search import top_inner_products
from dimhistory.llm.secret_scan import SECRET_PATTERNS, SecretScanner
from dimhistory.llm.simhash import SimHashDedup
from dimhistory.llm.token_counts import LengthHistogram
from dimhistory.llm.warc.writer import PAGE_ID_HEADER
from dimhistory.runtime import create_scratch_dir, stored

EXACT_DEDUP = ExactDedup(keep="largest")
NEAR_DEDUP = SimHashDedup(shingle_words=3, max_distance=2)
MIX = SourceMix(weights=(1, 2, 3), total_share=1.0, max_repeats=3.0)
QUALITY_CUTOFF = 0.3
VOCABULARY = "byte_bpe_50k.json"
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the largest id and the size of its exact-duplicate group."""
    digest = F.sha2(text_or_empty("text"), 256).alias("text_sha256")
    return EXACT_DEDUP.groups(read(spark, data_dir, "documents"), carried=[digest])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    quality_filter, strengths_df = fit_quality_filter(
        read(spark, data_dir, "documents"), data_dir
    )
    predicted = column("accepted").cast("int").alias("predicted")
    return quality_filter.scores(strengths_df).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by quantised inner product for each id divisible by 20."""

    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(64 * value))

    vectors_df = read(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return top_inner_products(vectors_df.where("vec_id % 20 = 0"), vectors_df, k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document sampling plan for a source-weighted mix the size of the corpus."""
    return MIX.plan(read(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenized_df = load_tokenizer(spark).round_trip(read(spark, data_dir, "documents"))
    return with_token_digests(tokenized_df).drop("token_ids")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, ``LICENSE_PHRASES`` match positions and top confidence."""
    scanned_df = LicenseScanner(phrases=LICENSE_PHRASES).scan(
        read(spark, data_dir, "documents")
    )
    all_detections = column("licenses")
    phrase_matches = F.filter(all_detections, lambda detection: detection["is_phrase"])

    def format_labels(detections: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(detections["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["first_word"]).alias("first_word"),
        F.array_max(phrase_matches["first_word"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(all_detections).alias("labels"),
        F.zeroifnull(F.array_max(all_detections["confidence"])).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = NEAR_DEDUP.groups(read(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token length's document count, quantile and retention at that context limit."""
    return LengthHistogram.of(
        load_tokenizer(spark).count(read(spark, data_dir, "documents"))
    ).table


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""
    scanned_df = SecretScanner().scan(read(spark, data_dir, "documents"))
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(column("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, resolving revisits to their original responses."""
    archive_dir = create_scratch_dir(spark, "archives")
    warc.write_archives(
        read(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=100
    )
    records_df = warc.read_archives(spark, archive_dir).select(
        "record_type",
        "record_id",
        "refers_to",
        column("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return warc.resolve_revisits(records_df, ["page_id", *payload_columns]).select(
        "page_id",
        *(
            F.coalesce(column("original", name), name).alias(name)
            for name in payload_columns
        ),
        "record_type",
        column("original", "page_id").alias("refers_to"),
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BpeTokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return BpeTokenizer(
        spark, Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    )


def with_token_digests(tokenized_df: DataFrame) -> DataFrame:
    """Replace the decoded text of a tokenizer round trip with a token count and digests."""
    joined_ids = F.array_join(column("token_ids").cast("array<string>"), ",")
    return tokenized_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def fit_quality_filter(
    docs: DataFrame, data_dir: str
) -> tuple[QualityFilter, DataFrame]:
    """Fit a filter for ``docs`` on the training labels, and return it with each row's strength."""
    labels_df = read(docs.sparkSession, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    labels_df = stored(
        labels_df.where(~_is_held_out()).join(docs.select("doc_id"), "doc_id", "semi")
    )
    ranker = QualityRanker.fit(docs, pairs_from_labels(labels_df))
    strengths_df = stored(ranker.strengths(docs))
    quantile = best_quantile(strengths_df, labels_df, QUALITY_CUTOFF)
    return (
        QualityFilter.at_quantile(ranker, strengths_df, quantile, QUALITY_CUTOFF),
        strengths_df,
    )


def _is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return (F.crc32(column("doc_id").cast("string")) % 5).eqNullSafe(0)
