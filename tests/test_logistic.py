import numpy as np
import pytest
from roadgrade.plans.training import logistic_on_vectors
from roadgrade.sources.store import Table
from tests.examples import FEATURES
from tests.support import query


class ReferenceLogisticSolver:
    """L2-regularised multinomial logistic regression on min-max scaled features, solved by Newton's method."""

    def __init__(self, features, labels, row_weights=1.0):
        feature_range = np.ptp(features, axis=0)
        scaled = (features - features.min(axis=0)) / np.where(
            feature_range == 0, 1, feature_range
        )
        self.x = np.column_stack([scaled, np.ones(len(scaled))])
        self.y = np.asarray(labels)[:, None] == np.unique(labels)
        self.row_weights = np.broadcast_to(row_weights, len(scaled))
        self.penalised = np.append(np.ones(features.shape[1]), 0)

    def probabilities(self, weights):
        exp_logits = np.exp(self.x @ weights.T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def objective(self, weights):
        loss = -np.log(self.probabilities(weights)[self.y]) @ self.row_weights
        return loss + (weights**2 * self.penalised).sum() / 2

    def solve(self):
        n_classes = self.y.shape[1]
        weights = np.zeros((n_classes, self.x.shape[1]))
        for _ in range(25):
            p = self.probabilities(weights)
            gradient = (
                p - self.y
            ).T * self.row_weights @ self.x + weights * self.penalised
            blocks = [
                [
                    self.x.T
                    * (self.row_weights * p[:, a] * ((a == b) - p[:, b]))
                    @ self.x
                    for b in range(n_classes)
                ]
                for a in range(n_classes)
            ]
            hessian = np.block(blocks) + np.diag(
                np.tile(self.penalised, n_classes) + 1e-6
            )
            weights -= 0.7 * np.linalg.solve(hessian, gradient.ravel()).reshape(
                weights.shape
            )
        return weights


def test_logistic_on_vectors_matches_reference_solver_and_skips_invalid_vectors(
    spark, small_dir, awkward_dir
):
    embeddings = query("FROM embeddings ORDER BY vec_id", small_dir).to_pandas()
    solver = ReferenceLogisticSolver(
        np.stack(embeddings.embedding).astype(float), embeddings.label
    )
    scored = logistic_on_vectors(spark, awkward_dir).toPandas().sort_values("vec_id")
    np.testing.assert_allclose(
        scored.label_probability,
        solver.probabilities(solver.solve())[solver.y],
        atol=1e-3,
    )
