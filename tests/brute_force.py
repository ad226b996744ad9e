"""Slow, simple single-machine reference models for validating the Spark implementations."""

import numpy as np


def balanced(labels: np.ndarray) -> np.ndarray:
    """Return sample weights that give every class the same total weight."""
    return len(labels) / (len(np.unique(labels)) * np.bincount(labels)[labels])


def _best_split(
    x_train: np.ndarray, weighted_one_hot: np.ndarray
) -> tuple[int, float] | None:
    best, lowest_cost = None, np.inf
    for feature, values in enumerate(x_train.T):
        order = np.argsort(values)
        sorted_values = values[order]
        candidates = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
        left = weighted_one_hot[order].cumsum(axis=0)[candidates]
        right = weighted_one_hot.sum(axis=0) - left
        costs = -sum((side**2).sum(axis=1) / side.sum(axis=1) for side in (left, right))
        if len(candidates) and costs.min() < lowest_cost:
            split_index = candidates[costs.argmin()]
            lowest_cost = costs.min()
            best = feature, sorted_values[split_index : split_index + 2].mean()
    return best


def predict_greedy_tree(
    x_train: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    x_test: np.ndarray,
    max_depth: int = 5,
) -> np.ndarray:
    """Predict ``x_test`` with a Gini tree that tries every threshold and needs 50 rows to split."""
    weighted_one_hot = np.eye(labels.max() + 1)[labels] * weights[:, None]
    can_split = max_depth and len(labels) >= 50 and labels.min() < labels.max()
    split = _best_split(x_train, weighted_one_hot) if can_split else None
    predictions = np.full(len(x_test), weighted_one_hot.sum(axis=0).argmax())
    if split:
        feature, threshold = split
        for is_left in (True, False):
            train_mask = (x_train[:, feature] <= threshold) == is_left
            test_mask = (x_test[:, feature] <= threshold) == is_left
            predictions[test_mask] = predict_greedy_tree(
                x_train[train_mask],
                labels[train_mask],
                weights[train_mask],
                x_test[test_mask],
                max_depth - 1,
            )
    return predictions


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def logistic_probabilities(
    x_train: np.ndarray, labels: np.ndarray, weights: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Predict class probabilities with a weakly L2-regularized multinomial logistic regression."""
    x_train, x_test = (np.column_stack([x, np.ones(len(x))]) for x in (x_train, x_test))
    classes = range(labels.max() + 1)
    coefficients = np.zeros((len(classes), x_train.shape[1]))
    penalty = 1e-3
    for _ in range(15):
        probs = _softmax(x_train @ coefficients.T)
        errors = (probs - np.eye(len(classes))[labels]) * weights[:, None]
        gradient = errors.T @ x_train + penalty * coefficients
        weighted_probs = probs * weights[:, None]
        hessian_blocks = [
            [
                x_train.T * (weighted_probs[:, a] * ((a == b) - probs[:, b])) @ x_train
                for b in classes
            ]
            for a in classes
        ]
        hessian = np.block(hessian_blocks) + penalty * np.eye(gradient.size)
        coefficients -= np.linalg.solve(hessian, gradient.ravel()).reshape(
            gradient.shape
        )
    return _softmax(x_test @ coefficients.T)


def naive_bayes_scores(
    x_train: np.ndarray, labels: np.ndarray, x_test: np.ndarray
) -> np.ndarray:
    """Return each test row's naive Bayes log scores for the four outcomes."""
    scores = np.full((len(x_test), 4), -np.inf)
    for outcome in np.unique(labels):
        class_rows = x_train[labels == outcome]
        matches = (x_test[:, None, :] == class_rows[None, :, :]).sum(axis=1)
        likelihoods = (matches + 1) / (len(class_rows) + x_train.max(axis=0) + 1)
        scores[:, outcome] = np.log(len(class_rows) / len(labels)) + np.log(
            likelihoods
        ).sum(axis=1)
    return scores
