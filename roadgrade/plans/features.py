"""Feature engineering jobs that turn cleaned reports into numeric feature tables for the classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade import accidents
from roadgrade.accidents import (
    ONE_HOT_COLUMNS,
    KEY,
    LABEL,
    NUMERIC_COLUMNS,
    MESSAGE_KEY,
    ROAD_FLAG_COLUMNS,
)
from roadgrade.errors import require_columns
from roadgrade.functions.vectors import feature_names
from roadgrade.learning import TrainingSet
from roadgrade.operators import sampling
from roadgrade.operators.cleaning import nans_to_nulls, columns_except, existing_columns
from roadgrade.operators.encoding import (
    OneHotModel,
    flags_to_int,
    build_level_dictionary,
)
from roadgrade.operators.sampling import SPLIT_COLUMN, TEST, TRAIN
from roadgrade.operators.scaling import RangeScaler
from roadgrade.plans.cleaning import (
    clean_reports,
    learn_fill_values,
    unify_wind,
    with_duration,
)
from roadgrade.sources.scratch import (
    checkpoint,
    resolve_output_dir,
    materialize_to_parquet,
)
from roadgrade.sources.store import VersionedPath, publish
from roadgrade.sources.tables import read_table, create_small_df


def prepare_model_columns(cleaned: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add the duration, cast flags to 0/1, and drop timestamp and descriptive columns not in `keep`.

    Categorical columns are left for `fit_encoder`, and unknown columns pass through.
    """
    columns_to_drop = [
        name
        for name in (*accidents.TIME_COLUMNS, *accidents.DESCRIPTIVE_COLUMNS)
        if name not in keep
    ]
    return flags_to_int(with_duration(cleaned), ROAD_FLAG_COLUMNS).drop(
        *columns_to_drop
    )


def fit_encoder(rows: DataFrame, label: str = LABEL) -> OneHotModel:
    """Fit a one-hot encoder on the available categorical columns, excluding the label."""
    return OneHotModel.fit(
        rows,
        [name for name in existing_columns(rows, ONE_HOT_COLUMNS) if name != label],
    )


def materialize_model_rows(
    reports: DataFrame,
    label: str = LABEL,
    keep: Sequence[str] = (),
    fill_values: DataFrame | None = None,
) -> DataFrame:
    """Clean raw reports and materialize the `prepare_model_columns` output, so later steps do not rerun cleaning."""
    require_columns(reports, [label])
    return materialize_to_parquet(
        prepare_model_columns(clean_reports(reports, fill_values), [label, *keep])
    )


def build_feature_table(reports: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Clean and encode raw reports with any subset of the optional columns. Unknown columns become features."""
    rows = materialize_model_rows(reports, keep=keep)
    return fit_encoder(rows).transform(rows)


@dataclass(frozen=True)
class SplitConfig:
    """Train/test split settings: test fraction (row count rounded up), random seed, and whether to stratify."""

    test_share: float = accidents.TEST_FRACTION
    seed: int = accidents.SPLIT_SEED
    stratify: bool = True

    def apply(
        self, rows: DataFrame, key: str, label: str, within: Sequence[str] = ()
    ) -> DataFrame:
        """Add the `split` column. If `test_share` is 0, all rows are assigned to the training set."""
        if self.test_share == 0:
            return rows.withColumn(SPLIT_COLUMN, F.lit(TRAIN))
        return sampling.split(
            rows,
            key,
            self.seed,
            self.test_share,
            label if self.stratify else None,
            within,
        )


USUAL_SPLIT = SplitConfig()
NO_TEST_ROWS = SplitConfig(test_share=0)


@dataclass(frozen=True)
class Experiment:
    """Encoded rows with a `split` column, the encoder fitted on the training set, and the imputation fill values."""

    rows: DataFrame
    encoder: OneHotModel
    fill_values: DataFrame
    label: str = LABEL
    key: str = KEY

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        fill_values: DataFrame,
        label: str = LABEL,
        key: str = KEY,
        split: SplitConfig = USUAL_SPLIT,
    ) -> Experiment:
        """Split the `materialize_model_rows` output, fit the encoder on the training set, and encode both sets."""
        split_rows = split.apply(rows, key, label)
        encoder = fit_encoder(split_rows.where(F.col(SPLIT_COLUMN) == TRAIN), label)
        return cls(encoder.transform(split_rows), encoder, fill_values, label, key)

    @classmethod
    def on_archive(
        cls,
        spark: SparkSession,
        data_dir: str,
        label: str = LABEL,
        split: SplitConfig = USUAL_SPLIT,
    ) -> Experiment:
        """Build an experiment from all cleaned reports in the archive."""
        reports = read_table(spark, data_dir, "accidents")
        fill_values = checkpoint(learn_fill_values(reports))
        return cls.of(
            materialize_model_rows(reports, label, fill_values=fill_values),
            fill_values,
            label,
            split=split,
        )

    def stored(self, path: str) -> Experiment:
        """Publish the training and test tables to `path` and return an experiment that reads from them."""
        return replace(
            self,
            rows=_publish_features(
                self.rows, self.encoder, path, partition_by=[SPLIT_COLUMN]
            ),
        )

    @property
    def test(self) -> DataFrame:
        """The held-out rows."""
        return self.rows.where(F.col(SPLIT_COLUMN) == TEST)

    def training(self) -> TrainingSet:
        """Return the training rows as a `TrainingSet`."""
        return TrainingSet.of(
            self.rows.where(F.col(SPLIT_COLUMN) == TRAIN).drop(SPLIT_COLUMN),
            self.label,
            self.key,
        )


def engineer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the feature table for all cleaned reports, with its encoder and ordered feature names."""
    rows = materialize_model_rows(read_table(spark, data_dir, "accidents"))
    encoder = fit_encoder(rows)
    return _publish_features(
        encoder.transform(rows),
        encoder,
        f"{resolve_output_dir(spark, output_dir)}/features",
    )


def prepare_train_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: SplitConfig = USUAL_SPLIT,
) -> DataFrame:
    """Publish training and test feature tables, both using the encoder fitted on the training set."""
    experiment = Experiment.on_archive(spark, data_dir, split=split)
    features = experiment.stored(
        f"{resolve_output_dir(spark, output_dir)}/train_test"
    ).rows
    return features.select(
        KEY, SPLIT_COLUMN, *columns_except(features, KEY, SPLIT_COLUMN)
    )


def category_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the sorted levels of each categorical feature in the raw archive, for later encoding."""
    levels = build_level_dictionary(
        unify_wind(read_table(spark, data_dir, "accidents")), ONE_HOT_COLUMNS
    )
    path = f"{resolve_output_dir(spark, output_dir)}/category_levels"
    return publish(levels.withColumnRenamed("n_rows", "n_reports"), path)


def one_hot_new_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each feed message using the archive's category levels, and count its unseen values."""
    encoder = OneHotModel.fit(
        unify_wind(read_table(spark, data_dir, "accidents")), ONE_HOT_COLUMNS
    )
    messages = (
        read_table(spark, data_dir, "accident_feed")
        .select(MESSAGE_KEY, KEY, *ONE_HOT_COLUMNS)
        .distinct()
    )
    indicators = (
        encoder.indicators(name).alias(f"{name}_indicators") for name in ONE_HOT_COLUMNS
    )
    return unify_wind(messages).select(
        MESSAGE_KEY, KEY, *indicators, encoder.count_unseen().alias("n_unseen")
    )


def minmax_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a min-max scaler on the archive's numeric columns, publish its ranges, and scale the archive and feed."""
    reports = read_table(spark, data_dir, "accidents")
    scaler = RangeScaler.fit(reports, NUMERIC_COLUMNS)
    publish(
        scaler.to_table(spark), f"{resolve_output_dir(spark, output_dir)}/scaler_ranges"
    )
    messages = (
        read_table(spark, data_dir, "accident_feed")
        .select(MESSAGE_KEY, *NUMERIC_COLUMNS)
        .dropDuplicates([MESSAGE_KEY])
    )

    def align_schema(df: DataFrame, origin: str, key: str) -> DataFrame:
        return df.select(
            F.lit(origin).alias("origin"),
            F.col(key).cast("string").alias("row_key"),
            *NUMERIC_COLUMNS,
        )

    return scaler.transform(
        align_schema(reports, "archive", KEY).unionByName(
            align_schema(messages, "feed", MESSAGE_KEY)
        )
    )


def apply_saved_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale numeric columns and road flags using caller-supplied ranges. Columns without a range are not scaled."""
    columns = [*NUMERIC_COLUMNS, *ROAD_FLAG_COLUMNS]
    scaler = RangeScaler.from_table(
        read_table(spark, data_dir, "scaler_ranges"), columns
    )
    features = read_table(spark, data_dir, "accidents").select(
        KEY, *(F.col(name).cast("double") for name in columns)
    )
    return scaler.transform(nans_to_nulls(features))


def _publish_features(
    rows: DataFrame, encoder: OneHotModel, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Commit the rows, encoder and feature names as one version, so readers never see a mix of two runs."""
    spark = rows.sparkSession
    names = feature_names(rows, columns_except(rows, KEY, LABEL, SPLIT_COLUMN))
    with VersionedPath(spark, path).new_version() as version_dir:
        rows.write.partitionBy(*partition_by).parquet(f"{version_dir}/rows")
        encoder.write().session(spark).save(f"{version_dir}/encoding")
        create_small_df(
            spark, enumerate(names), "position int, feature string"
        ).write.parquet(f"{version_dir}/feature_names")
    return spark.read.schema(rows.schema).parquet(f"{version_dir}/rows")
