"""Reproducible shuffling, sampling, train/test splits and cross-validation folds for the archive."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade.accidents import (
    FOREST_ROW_CAP,
    KEY,
    LABEL,
    N_FOLDS,
    SAMPLE_SIZE,
    SPLIT_SEED,
    TEST_FRACTION,
)
from roadgrade.errors import require_columns
from roadgrade.operators import sampling
from roadgrade.operators.sampling import SPLIT_COLUMN, UNUSED
from roadgrade.plans.cleaning import clean_reports
from roadgrade.sources.scratch import resolve_output_dir, materialize_to_parquet
from roadgrade.sources.store import VersionedPath, publish
from roadgrade.sources.tables import read_table

log = logging.getLogger(__name__)

PREVIEW_SAMPLE_SIZE = 500


def shuffle_rows(
    spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED
) -> DataFrame:
    """Assign each report a 1-based position in a reproducible random order."""
    return sampling.shuffle(
        read_table(spark, data_dir, "accidents").select(KEY),
        KEY,
        seed,
        "shuffle_position",
    )


def sample_exact(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (PREVIEW_SAMPLE_SIZE, SAMPLE_SIZE),
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Draw nested uniform samples of exact `sizes`, each a prefix of the same random order."""
    sampled = sampling.shuffle(
        sampling.sample(_read_report_labels(spark, data_dir), KEY, max(sizes), seed),
        KEY,
        seed,
        "draw_no",
    )
    sample_size = F.explode(F.lit(sorted(set(sizes))).cast("array<bigint>")).alias(
        "sample_size"
    )
    return sampled.select(sample_size, "draw_no", KEY, LABEL).where(
        "draw_no <= sample_size"
    )


def random_split(
    spark: SparkSession,
    data_dir: str,
    test_size: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Split all reports into training and test sets of exact size, without stratification."""
    return sampling.split(_read_report_labels(spark, data_dir), KEY, seed, test_size)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_size: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Split the labelled reports into training and test sets stratified by severity, and report singleton classes."""
    labelled = _read_labelled_reports(spark, data_dir)
    path = f"{resolve_output_dir(spark, output_dir)}/single_row_classes"
    if n_singletons := publish(
        sampling.find_singleton_classes(labelled, LABEL), path
    ).count():
        log.warning(
            "%d classes have only one report and cannot be on both sides; see %s",
            n_singletons,
            path,
        )
    return sampling.split(labelled, KEY, seed, test_size, stratify_by=LABEL)


def cap_training_rows(
    spark: SparkSession,
    data_dir: str,
    cap: int = FOREST_ROW_CAP,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Split the labelled reports and flag `cap` random training rows for expensive tuning. Test rows are not capped."""
    splits = sampling.split(
        _read_labelled_reports(spark, data_dir),
        KEY,
        seed,
        TEST_FRACTION,
        stratify_by=LABEL,
    )
    return sampling.mark_training_sample(splits, KEY, cap, seed, "in_cap")


def assign_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign the labelled reports to stratified cross-validation folds, in key order and without shuffling."""
    return sampling.with_folds(
        _read_labelled_reports(spark, data_dir), KEY, LABEL, n_folds
    )


def sample_and_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = LABEL,
    sample_size: int | None = SAMPLE_SIZE,
    test_size: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
    stratify: bool = True,
) -> DataFrame:
    """Sample and split the cleaned reports for modelling, and return every cleaned report's split assignment.

    The sample is stored as `inputs` and `labels`, both keyed by report and partitioned by `split`.
    """
    reports = read_table(spark, data_dir, "accidents")
    require_columns(reports, [KEY, label])
    cleaned = materialize_to_parquet(clean_reports(reports))
    splits = sampling.sample_then_split(
        cleaned, KEY, seed, sample_size, test_size, label if stratify else None
    )
    sampled = splits.where(F.col(SPLIT_COLUMN) != UNUSED)
    with VersionedPath(
        spark, f"{resolve_output_dir(spark, output_dir)}/sample"
    ).new_version() as version_dir:
        sampled.drop(label).write.partitionBy(SPLIT_COLUMN).parquet(
            f"{version_dir}/inputs"
        )
        sampled.select(KEY, label, SPLIT_COLUMN).write.partitionBy(
            SPLIT_COLUMN
        ).parquet(f"{version_dir}/labels")
    return splits.select(KEY, label, SPLIT_COLUMN)


def _read_report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accidents").select(KEY, LABEL)


def _read_labelled_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_report_labels(spark, data_dir).where(F.isnotnull(LABEL))
