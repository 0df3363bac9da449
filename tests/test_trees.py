from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadgrade.errors import InputError
from roadgrade.learning import (
    BaggedTrees,
    DecisionTree,
    RandomForest,
    TrainingSet,
)
from roadgrade.learning.grouped import fit_tree_per_group, predict_out_of_fold
from roadgrade.learning.nodes import PruningCriteria
from roadgrade.sources.store import load_model, publish_model
from tests.examples import FEATURES
from tests.support import rows


def test_pruned_deep_tree_matches_shallow_tree_predictions(training):
    deep_model = DecisionTree(max_depth=9).fit(training)
    shallow_model = DecisionTree(max_depth=3, min_samples_split=150).fit(training)
    expected = rows(shallow_model.transform(training.rows).select("id", "predicted"))
    predictions_df = deep_model.predictions_under(
        training.rows, [PruningCriteria(9), PruningCriteria(3, 150)], "cut"
    )
    assert rows(predictions_df.where("cut = 1").select("id", "predicted")) == expected
    assert rows(predictions_df.where("cut = 0").select("id", "predicted")) != expected


@pytest.mark.parametrize("max_features", [2, 0.5, "sqrt", "log2"])
def test_max_features_accepts_count_fraction_sqrt_and_log2(training, max_features):
    learner = DecisionTree(max_depth=3, max_features=max_features)
    assert learner._sampling(training) == {
        "numTrees": 1,
        "bootstrap": False,
        "featureSubsetStrategy": "2",
    }


def test_balanced_weights_equalize_class_totals(training):
    nodes = (
        DecisionTree(max_depth=1, max_features=3, class_weight="balanced")
        .fit(training)
        .nodes
    )
    assert list(nodes.class_totals[0]) == pytest.approx([300] * 3)


def test_prunes_splits_below_min_impurity_decrease(training):
    nodes = DecisionTree(max_depth=6, min_impurity_decrease=0.01).fit(training).nodes
    assert nodes.impurity_decrease[nodes.splits].min() >= 0.01


def test_bagging_averages_trees_fit_on_different_bootstrap_samples(training, frame):
    nodes = BaggedTrees(max_depth=3, n_estimators=4).fit(training).nodes
    sample_sizes = nodes.n_rows[nodes.roots]
    assert len(set(sample_sizes)) > 1
    assert list(sample_sizes) == pytest.approx([900] * 4, rel=0.15)
    feature_matrix = frame[FEATURES].to_numpy()
    tree_probabilities = [
        nodes.class_shares[nodes.leaves(feature_matrix, root)] for root in nodes.roots
    ]
    np.testing.assert_allclose(
        nodes.scorer()(feature_matrix), np.mean(tree_probabilities, axis=0)
    )


def test_random_forest_without_bootstrap_samples_only_features(training):
    nodes = (
        RandomForest(max_depth=2, n_estimators=20, bootstrap=False).fit(training).nodes
    )
    assert list(nodes.n_rows[nodes.roots]) == [900] * 20
    assert len(set(nodes.feature[nodes.roots])) > 1


def test_training_set_rejects_null_labels_and_string_features(training):
    with pytest.raises(InputError, match="have no grade"):
        TrainingSet.of(
            training.rows.withColumn("grade", F.expr("nullif(grade, 30)")),
            "grade",
            "id",
        )
    with pytest.raises(InputError, match="neither a number"):
        TrainingSet.of(training.rows.withColumn("note", F.lit("text")), "grade", "id")


def test_fit_rejects_model_exceeding_max_nodes(training, setting):
    setting("spark.roadgrade.maxNodes", "3")
    with pytest.raises(InputError, match="too many"):
        DecisionTree(max_depth=4).fit(training)


def test_seeded_fit_is_independent_of_partitioning(training):
    learner = BaggedTrees(max_depth=3, n_estimators=3)
    repartitioned = replace(training, rows=training.rows.repartition(7, "noise"))
    assert (
        learner.fit(training).nodes.to_table()
        == learner.fit(repartitioned).nodes.to_table()
    )


def test_max_depth_validation_and_hyperparameter_defaults():
    with pytest.raises(ValueError, match="from 0 to 30"):
        DecisionTree(max_depth=50)
    assert DecisionTree().settings()["max_depth"] == 30
    assert DecisionTree().max_bins == RandomForest().max_bins == 128


def test_training_partition_count_is_configurable(training, setting):
    setting("spark.roadgrade.trainingPartitions", "5")
    assert training.arranged().rows.rdd.getNumPartitions() == 5


def test_grouped_model_scores_each_group_with_its_own_tree(spark, training, tmp_path):
    zoned_df = training.rows.selectExpr(
        "*",
        "CASE WHEN id < 9 THEN 'a/tiny' WHEN id < 600 THEN '' ELSE 'new' END AS zone",
    )
    training_set = TrainingSet.of(
        zoned_df.where("zone != 'new'"), "grade", "id", FEATURES
    )
    learner = DecisionTree(max_depth=3, min_samples_split=45)
    publish_model(
        spark, fit_tree_per_group(learner, training_set, "zone"), str(tmp_path)
    )
    model = load_model(spark, str(tmp_path))
    for zone in ("a/tiny", ""):
        zone_subset = training_set.where(F.col("zone") == zone)
        expected = rows(
            learner.fit(zone_subset)
            .transform(zone_subset.rows)
            .select("id", "predicted")
        )
        assert (
            rows(model.transform(zone_subset.rows).select("id", "predicted"))
            == expected
        )
        assert (
            rows(
                model.model_of(zone)
                .transform(zone_subset.rows)
                .select("id", "predicted")
            )
            == expected
        )
    assert rows(
        model.transform(zoned_df).where("predicted IS NULL").select("zone").distinct()
    ) == [("new",)]


def test_out_of_fold_predictions_have_no_data_leakage(training):
    # Each fold has a unique class, so a correct prediction would mean the held-out fold leaked into training.
    fold_labeled_df = training.rows.withColumn("fold", F.col("id") % 3).withColumn(
        "grade", F.col("fold")
    )
    scored_df = predict_out_of_fold(
        DecisionTree(max_depth=2),
        TrainingSet.of(fold_labeled_df, "grade", "id"),
        "fold",
        3,
    )
    assert scored_df.where("predicted != grade").count() == 900
