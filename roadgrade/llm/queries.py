"""Report queries, one per corpus operator, over the full `documents`, `pages` and `benchmark` tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade.llm import license_templates, quality, secret_scan, text
from roadgrade.llm.decontamination import find_benchmark_passages
from roadgrade.llm.findings import document_key
from roadgrade.llm.licenses import find_licenses
from roadgrade.llm.main_text import extract_main_text
from roadgrade.llm.pieces import ENCODING_FIELDS, encode_pieces
from roadgrade.llm.simhash import find_near_duplicate_groups
from roadgrade.llm.token_records import write_token_records
from roadgrade.llm.tokens import get_vocabulary_path, with_token_counts
from roadgrade.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from roadgrade.sources.scratch import create_temp_path
from roadgrade.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
CONTEXT_TOKENS = 1024
PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, base phrase start positions and highest similarity as `score`."""
    docs = read_table(spark, data_dir, "documents")
    is_base = F.col("template") < len(license_templates.BASE_PHRASES)
    base_start = F.when(is_base, F.col("start").cast("long"))
    findings_df = (
        find_licenses(docs)
        .groupBy("key")
        .agg(
            F.count(base_start).alias("n_base"),
            F.min(base_start).alias("first_word"),
            F.max(base_start).alias("last_word"),
            _concat_distinct(F.when(is_base, F.col("label"))).alias("base_labels"),
            _concat_distinct(F.col("label")).alias("labels"),
            F.max("similarity").alias("score"),
        )
    )
    report_df = _join_to_documents(
        docs, findings_df, text.word_count("text").alias("n_words")
    )
    return report_df.fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per base rule, a hash of those spans, and the spans from all rules."""

    def concat_spans(condition: Column) -> Column:
        span = F.struct(
            "start", "rule", F.concat_ws(":", "kind", "start", "end").alias("name")
        )
        return F.array_join(
            F.sort_array(F.collect_list(F.when(condition, span)))["name"], ","
        )

    docs = read_table(spark, data_dir, "documents")
    counts = {
        f"n_{rule.kind}": F.count_if(F.col("kind") == rule.kind)
        for rule in secret_scan.BASE_RULES
    }
    findings_df = (
        secret_scan.find_secrets(docs)
        .groupBy("key")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            concat_spans(F.col("rule") < len(secret_scan.BASE_RULES)).alias("base"),
            concat_spans(F.lit(True)).alias("spans"),
        )
    )
    report_df = _join_to_documents(docs, findings_df).fillna(
        dict.fromkeys(counts, 0) | {"base": "", "spans": ""}
    )
    return report_df.select(
        "doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and `kept` flag, using language profiles fitted on the corpus."""
    docs = read_table(spark, data_dir, "documents")
    metrics_df = quality.with_quality_metrics(docs, quality.fit_language_profiles(docs))
    return metrics_df.select(
        "doc_id",
        *quality.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by `URL_RULES`, falling back to a model of the matched URLs."""
    classified_df = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "url_score", "block_probability"
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's four best SentencePiece segmentations and whether the best one round-trips."""
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"),
        get_vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir),
    )
    return encoded_df.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), *ENCODING_FIELDS
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def token_count_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    docs = read_table(spark, data_dir, "documents")
    token_counts_df = with_token_counts(
        docs, get_vocabulary_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    n_bytes = F.octet_length(text.text_or_empty("text")).cast("long").alias("n_bytes")
    return token_counts_df.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def token_record_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token records, read them back and return each record's offset, length and CRC-32."""
    docs = read_table(spark, data_dir, "documents")
    path = output_dir or create_temp_path(spark, "token-records")
    records_df = write_token_records(
        docs, path, get_vocabulary_path(BYTE_TOKENIZER, tokenizer_dir), END_ID
    ).read(packed=True)
    return records_df.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a count and hash of the matched items.

    Items with a null id contribute to `n_hit`, but are excluded from `n_items` and `items_sha256`.
    """
    docs = read_table(spark, data_dir, "documents")
    passages_df = find_benchmark_passages(
        docs, read_table(spark, data_dir, "benchmark")
    )
    positions = F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
    findings_df = passages_df.groupBy("key").agg(
        F.size(F.array_distinct(positions)).cast("long").alias("n_hit"),
        F.size(F.collect_set("item_id")).cast("long").alias("n_items"),
        _concat_distinct(F.col("item_id").cast("string")).alias("items"),
    )
    report_df = _join_to_documents(
        docs, findings_df, text.word_count("text").alias("n_words")
    )
    return report_df.fillna({"n_hit": 0, "n_items": 0, "items": ""}).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "sha2(items, 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def _concat_distinct(column: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(column)), ",")


def _join_to_documents(
    docs: DataFrame, findings_df: DataFrame, *extra_columns: Column
) -> DataFrame:
    return (
        docs.select(document_key().alias("key"), "doc_id", *extra_columns)
        .join(findings_df, "key", "left")
        .drop("key")
    )
