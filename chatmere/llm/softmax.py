"""Multinomial logistic regression over sparse binary features, for bounded training samples."""

import numpy as np

BATCH_SIZE = 256
LEARNING_RATE = 0.5


def compute_logits(
    weights: np.ndarray, example_ids: np.ndarray, features: np.ndarray, n_examples: int
) -> np.ndarray:
    """Return the logits of `n_examples` examples, where example `example_ids[i]` has feature `features[i]`."""
    return np.column_stack(
        [
            np.bincount(example_ids, class_weights[features], n_examples)
            for class_weights in weights.T
        ]
    )


def softmax_probabilities(logits: np.ndarray) -> np.ndarray:
    """Return the softmax of each row."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_softmax(
    examples: list[np.ndarray],
    targets: np.ndarray,
    n_features: int,
    *,
    steps: int,
    penalty: float
) -> np.ndarray:
    """Fit a feature-by-class weight matrix with Adagrad. Examples list feature ids; targets may be soft labels."""
    weights, squared_grad_sum = np.zeros((2, n_features, targets.shape[1]))
    rng = np.random.default_rng(0)
    for _ in range(steps if examples else 0):
        batch = rng.integers(len(examples), size=BATCH_SIZE)
        example_ids = np.repeat(
            np.arange(len(batch)), [len(examples[idx]) for idx in batch]
        )
        active, features = np.unique(
            np.concatenate([examples[idx] for idx in batch]), return_inverse=True
        )
        errors = (
            softmax_probabilities(
                compute_logits(weights[active], example_ids, features, len(batch))
            )
            - targets[batch]
        )
        gradient = (
            compute_logits(errors, features, example_ids, len(active)) / len(batch)
            + penalty * weights[active]
        )
        squared_grad_sum[active] += gradient**2
        weights[active] -= (
            LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[active] + 1e-6)
        )
    return weights
