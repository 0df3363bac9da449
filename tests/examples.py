"""A small synthetic classification dataset with three classes, noisy labels and two informative features out of four."""

import numpy as np
import pandas as pd

FEATURES = ["strong", "weak", "noise", "constant"]


def make_labelled_frame(n_rows=900, seed=0):
    rng = np.random.default_rng(seed)
    strong, weak, noise = rng.normal(size=(3, n_rows))
    signal = 2 * strong + weak + rng.normal(size=n_rows)
    return pd.DataFrame(
        {
            "id": np.arange(n_rows),
            "strong": 1000 + 50 * strong,
            "weak": weak,
            "noise": noise,
            "constant": 7.0,
            "grade": np.array([-5, 10, 30])[np.digitize(signal, [-2.5, 1.5])],
        }
    )
