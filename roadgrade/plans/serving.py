"""Severity model serving: model selection, batch scoring of raw reports, and retraining with conditional promotion."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgrade import accidents
from roadgrade.accidents import KEY, LABEL, MESSAGE_KEY, SELECTION_METRIC
from roadgrade.learning import Classifier, GridSearch, Learner, TrainingSet
from roadgrade.learning.classifier import PROBABILITIES_COLUMN
from roadgrade.learning.concurrency import map_concurrently
from roadgrade.operators import metrics
from roadgrade.operators.cleaning import content_digest, is_complete
from roadgrade.operators.comparison import select_best
from roadgrade.operators.encoding import INDICATORS_COLUMN, OneHotModel
from roadgrade.operators.joins import lookup_join
from roadgrade.operators.metrics import PREDICTION_COLUMN
from roadgrade.operators.ranking import with_row_number
from roadgrade.operators.sampling import sample, ceil_fraction
from roadgrade.operators.stage import Stage
from roadgrade.plans.archive import get_latest_messages, apply_corrections
from roadgrade.plans.cleaning import clean_reports, impute_weather, learn_fill_values
from roadgrade.plans.features import (
    USUAL_SPLIT,
    Experiment,
    SplitConfig,
    fit_encoder,
    prepare_model_columns,
)
from roadgrade.plans.ingestion import (
    ingest_any_export,
    ingest_exports,
    merge_occurring_columns,
)
from roadgrade.sources.scratch import (
    checkpoint,
    resolve_output_dir,
    materialize_to_parquet,
)
from roadgrade.sources.store import VersionedPath, load_model, publish, publish_model
from roadgrade.sources.tables import read_table

log = logging.getLogger(__name__)

MODEL_FOLDER = "severity_model"
SCORED_COLUMNS = (LABEL, "scorable", PREDICTION_COLUMN)

# Ingestion function for each export layout.
LOADERS = {
    "standard": ingest_exports,
    "mixed": merge_occurring_columns,
    "inferred": ingest_any_export,
}


@dataclass(eq=False)
class SeverityModel(Stage):
    """Scoring pipeline for raw reports: imputation, one-hot encoding, and a classifier with its feature scaling.

    `transform` accepts a batch or streaming DataFrame and preserves all rows. A report is `scorable` if every required
    feature is present after weather imputation; other reports get a null prediction.
    """

    fill_values: DataFrame
    encoder: OneHotModel
    classifier: Classifier

    @classmethod
    def fit(cls, learner: Learner, reports: DataFrame) -> SeverityModel:
        """Fit the fill values, encoder and classifier on raw reports."""
        fill_values = checkpoint(learn_fill_values(reports))
        clean_df = clean_reports(
            reports, fill_values, dropping=accidents.DESCRIPTIVE_COLUMNS
        )
        return cls.fit_on_rows(
            learner,
            materialize_to_parquet(prepare_model_columns(clean_df)),
            fill_values,
        )

    @classmethod
    def fit_on_rows(
        cls, learner: Learner, rows: DataFrame, fill_values: DataFrame
    ) -> SeverityModel:
        """Fit the encoder and classifier on `prepare_model_columns` output for reports cleaned with `fill_values`."""
        encoder = fit_encoder(rows)
        return cls(
            fill_values,
            encoder,
            learner.fit(TrainingSet.of(encoder.transform(rows), LABEL, KEY)),
        )

    def prepare(self, reports: DataFrame) -> DataFrame:
        """Impute and encode raw reports for the classifier, and add the `scorable` flag."""
        required_columns = [
            *self.encoder.levels,
            *(
                name
                for name in self.classifier.needed_columns
                if name != INDICATORS_COLUMN
            ),
        ]
        features_df = prepare_model_columns(
            impute_weather(reports, self.fill_values), keep=required_columns
        )
        return self.encoder.transform(
            features_df.withColumn("scorable", is_complete(required_columns))
        )

    def _transform(self, reports: DataFrame) -> DataFrame:
        scored_df = self.classifier.transform(self.prepare(reports))
        return scored_df.withColumns(
            {
                name: F.when(F.col("scorable"), F.col(name))
                for name in (PROBABILITIES_COLUMN, PREDICTION_COLUMN)
            }
        )


def saved_model(
    spark: SparkSession, data_dir: str, path: str, learner: Learner = accidents.TREE
) -> SeverityModel:
    """Load the model at `path`, first fitting one on the archive if none exists."""
    if not VersionedPath(spark, path).versions():
        publish_model(
            spark,
            SeverityModel.fit(learner, read_table(spark, data_dir, "accidents")),
            path,
        )
    return load_model(spark, path)


def best_model_from_exports(
    spark: SparkSession,
    export_dir: str,
    model_path: str | None = None,
    output_dir: str | None = None,
    sample_size: int | None = None,
    forest_row_cap: int | None = None,
    layout: str = "standard",
    split: SplitConfig = USUAL_SPLIT,
) -> DataFrame:
    """Ingest and clean CSV exports, train four classifiers, and save the one with the highest weighted precision.

    `sample_size` limits the number of cleaned reports used; `forest_row_cap` limits the random forest's training rows.
    `layout` is `standard` for one report per line in the 47-column schema, `mixed` for files with differing subsets
    and orderings of those columns, or `inferred` for any schema. The last two support multiline quoted fields.
    """
    if layout not in LOADERS:
        raise ValueError(f"layout must be one of {', '.join(LOADERS)}")
    output_path = resolve_output_dir(spark, output_dir)
    reports = LOADERS[layout](spark, export_dir, output_path)
    model_path = model_path or f"{output_path}/{MODEL_FOLDER}"
    row_caps = {"random_forest": forest_row_cap}
    return choose_best_model(
        reports,
        model_path,
        output_path,
        sample_size,
        row_caps,
        accidents.CONTENDERS,
        split,
    )


def choose_best_model(
    reports: DataFrame,
    model_path: str,
    output_path: str,
    sample_size: int | None = None,
    row_caps: Mapping[str, int | None] | None = None,
    candidates: Mapping[str, Learner] = accidents.CONTENDERS,
    split: SplitConfig = USUAL_SPLIT,
) -> DataFrame:
    """Fit all `candidates` on one split of raw reports, publish their metrics, and save the best to `model_path`.

    The model is selected by weighted precision on the test set, so its test score is optimistically biased.
    `sample_size` limits the number of cleaned reports used; `row_caps` limits the training rows per candidate.
    """
    spark = reports.sparkSession
    fill_values = checkpoint(learn_fill_values(reports))
    # Exports may have duplicate or missing keys. Cleaned rows are distinct, so use a content hash as a surrogate key.
    clean_df = clean_reports(reports.drop(KEY), fill_values)
    keyed_df = clean_df.withColumn(
        KEY, F.hex(content_digest(clean_df, clean_df.columns))
    )
    features_df = materialize_to_parquet(prepare_model_columns(keyed_df))
    if sample_size is not None:
        features_df = materialize_to_parquet(
            sample(features_df, KEY, sample_size, split.seed)
        )
    experiment = Experiment.of(features_df, fill_values, split=split)
    training_set = experiment.training()

    def fit_candidate(name: str) -> Classifier:
        learner = candidates[name]
        if isinstance(learner, GridSearch):
            learner = replace(learner, progress_path=f"{output_path}/fold_scores")
        return learner.fit(training_set.capped((row_caps or {}).get(name), split.seed))

    models = dict(
        zip(
            candidates,
            map_concurrently(
                spark, fit_candidate, candidates, training_set.learners_at_once
            ),
        )
    )
    scores = _score_on_holdout(
        models, {name: model.n_train for name, model in models.items()}, experiment.test
    )
    best_name = _select_best_model(scores, list(models))
    publish_model(
        spark,
        SeverityModel(fill_values, experiment.encoder, models[best_name]),
        model_path,
    )
    return publish(
        scores.withColumn("is_best", F.col("model_name") == best_name),
        f"{output_path}/metrics",
    )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Score the latest version of each report in the feed using only the saved model artifacts.

    If `model_path` is omitted, a decision tree is first fitted on the archive and saved, replacing any previous model.
    """
    output_path = resolve_output_dir(spark, output_dir)
    if model_path is None:
        model_path = f"{output_path}/{MODEL_FOLDER}"
        publish_model(
            spark,
            SeverityModel.fit(accidents.TREE, read_table(spark, data_dir, "accidents")),
            model_path,
        )
    scored_df = load_model(spark, model_path).transform(
        get_latest_messages(read_table(spark, data_dir, "accident_feed"))
    )
    return publish(
        scored_df.select(KEY, MESSAGE_KEY, *SCORED_COLUMNS),
        f"{output_path}/predictions",
    )


def retrain_and_replace_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Retrain on the archive with the feed merged in, and replace the saved model only if the new one is better.

    The models are compared by weighted precision on the most recent 20% of the reports added by the feed. If no model
    exists at `model_path`, a baseline fitted on the archive alone is saved there first.
    """
    model_path = model_path or f"{resolve_output_dir(spark, None)}/{MODEL_FOLDER}"
    current_model = saved_model(spark, data_dir, model_path, accidents.BAGGED_TREES)
    retrained_model, holdout_df = _retrain_with_latest_holdout(spark, data_dir)

    models = {"current": current_model, "retrained": retrained_model}
    scores = _score_on_holdout(
        models,
        {role: model.classifier.n_train for role, model in models.items()},
        holdout_df,
    )
    best_name = _select_best_model(scores, list(models))
    if best_name == "retrained":
        publish_model(spark, retrained_model, model_path)
    role = F.col("model_name")
    return scores.select(
        role.alias("model_role"),
        "n_train",
        "n_test",
        "accuracy",
        SELECTION_METRIC,
        (role == best_name).alias("is_saved"),
    )


def _retrain_with_latest_holdout(
    spark: SparkSession, data_dir: str
) -> tuple[SeverityModel, DataFrame]:
    """Return a model fitted on the merged archive and feed, and a holdout set of the most recent new clean reports."""
    archive_df = read_table(spark, data_dir, "accidents")
    latest_df = materialize_to_parquet(
        get_latest_messages(read_table(spark, data_dir, "accident_feed"))
    )
    merged_df = apply_corrections(archive_df, latest_df)
    fill_values = checkpoint(learn_fill_values(merged_df))
    # Holdout reports must keep the state column, which a saved model uses to look up its fill values.
    unused_columns = [
        name
        for name in accidents.DESCRIPTIVE_COLUMNS
        if name not in accidents.REQUIRED_COLUMNS
    ]
    clean_df = materialize_to_parquet(
        clean_reports(merged_df, fill_values, dropping=unused_columns)
    )

    added_df = lookup_join(
        clean_df,
        latest_df.select(KEY).join(archive_df, KEY, "left_anti"),
        [KEY],
        "left_semi",
    )
    ranked_df = with_row_number(added_df, [F.desc("start_time"), F.desc(KEY)], "_age")
    holdout_df = ranked_df.where(
        F.col("_age")
        <= ceil_fraction(F.lit(ranked_df.count()), accidents.TEST_FRACTION)
    )
    train_df = lookup_join(clean_df, holdout_df.select(KEY), [KEY], "left_anti")
    return (
        SeverityModel.fit_on_rows(
            accidents.BAGGED_TREES, prepare_model_columns(train_df), fill_values
        ),
        holdout_df,
    )


def _score_on_holdout(
    models: Mapping[str, Stage], n_train: Mapping[str, int], holdout_df: DataFrame
) -> DataFrame:
    scores = (
        metrics.evaluate(model.transform(holdout_df), LABEL).select(
            F.lit(name).alias("model_name"),
            F.lit(n_train[name]).cast("long").alias("n_train"),
            F.col("n_rows").alias("n_test"),
            *metrics.WEIGHTED_METRICS,
        )
        for name, model in models.items()
    )
    return checkpoint(reduce(DataFrame.unionByName, scores))


def _select_best_model(scores: DataFrame, tie_break_order: list[str]) -> str:
    best_row = select_best(
        scores, SELECTION_METRIC, tie_break_order, decimals=None
    ).first()
    log.info(
        "%s wins with a %s of %.4f",
        best_row.model_name,
        SELECTION_METRIC,
        best_row[SELECTION_METRIC],
    )
    return best_row.model_name
