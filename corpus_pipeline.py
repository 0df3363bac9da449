"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Every stage takes the Spark session, the output of the previous stage, and the input table directory. All stages
except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade.llm import decontamination, pieces, quality, secret_scan, simhash
from roadgrade.llm.queries import PIECE_MODEL_FILE
from roadgrade.llm.tokens import get_vocabulary_path
from roadgrade.sources.scratch import materialize_to_parquet
from roadgrade.sources.tables import read_table


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or match none of the corpus's language profiles."""
    return quality.drop_low_quality(docs, quality.fit_language_profiles(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the lowest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with an item in the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update `n_chars` where the text changes."""
    return secret_scan.redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's best SentencePiece segmentations, verified by round-trip decoding."""
    return pieces.encode_pieces(docs, get_vocabulary_path(PIECE_MODEL_FILE))


STAGES = [
    ("quality_rules", keep_prose),
    ("simhash_near_dedup", keep_one_copy),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
