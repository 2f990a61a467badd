import numpy as np

from taktline.llm.boosting import (
    BoostingConfig,
    fit_calibrated,
    fit_isotonic,
    fit_trees,
    sigmoid,
)


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > -0.2)).astype(int)
    trees = fit_trees(features[:2000], labels[:2000], BoostingConfig())
    assert ((trees.margins(features[2000:]) > 0) == labels[2000:]).mean() > 0.95


def test_isotonic_fit_matches_minimax_formula():
    labels = np.random.default_rng(2).random(40) < np.linspace(0, 1, 40)
    means = [
        [labels[start:end].mean() for end in range(start + 1, 41)]
        for start in range(40)
    ]
    expected = [
        max(min(means[start][index - start :]) for start in range(index + 1))
        for index in range(40)
    ]
    assert np.allclose(fit_isotonic(np.arange(40.0), labels)(np.arange(40.0)), expected)


def test_tied_margins_get_same_probability():
    calibrator = fit_isotonic(np.array([0.0, 0, 0, 0, 1]), np.array([0, 1, 0, 0, 1]))
    assert calibrator(np.array([-9, 0, 9])).tolist() == [0.25, 0.25, 1]


def test_calibrated_probabilities_match_true_probabilities_on_held_out_data():
    rng = np.random.default_rng(3)
    train_features, test_features = rng.normal(size=(2, 20_000, 3))
    labels = (rng.random(20_000) < sigmoid(2 * train_features[:, 0])).astype(int)
    model, _ = fit_calibrated(
        train_features, labels, np.arange(20_000) % 4, BoostingConfig(trees=20)
    )
    predicted = model.probabilities(test_features)
    expected = sigmoid(2 * test_features[:, 0])
    for bin_start in (0, 0.25, 0.5, 0.75):
        in_bin = (predicted >= bin_start) & (predicted < bin_start + 0.25)
        assert abs(predicted[in_bin].mean() - expected[in_bin].mean()) < 0.03
