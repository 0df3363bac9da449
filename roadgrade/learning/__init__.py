"""Training, tuning and inspecting classifiers on any labelled numeric table. All fitting is delegated to MLlib."""

from roadgrade.learning.classifier import Classifier, Learner
from roadgrade.learning.training_set import TrainingSet
from roadgrade.learning.trees import BaggedTrees, DecisionTree, RandomForest

__all__ = [
    "BaggedTrees",
    "Classifier",
    "DecisionTree",
    "Learner",
    "RandomForest",
    "TrainingSet",
]
