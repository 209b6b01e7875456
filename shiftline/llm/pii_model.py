"""Boosted-tree classifier for candidate PII spans, with probabilities calibrated per kind."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np

from shiftline.llm.boosting import BoostedTrees, fit_trees, sigmoid
from shiftline.llm.pii_examples import Example, generate_synthetic_examples
from shiftline.llm.pii_features import span_features
from shiftline.llm.pii_patterns import KINDS, Span, candidate_spans

MAX_EXAMPLES = 9000


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with a slope and intercept per kind to calibrate margins into probabilities."""

    trees: BoostedTrees
    calibration: np.ndarray

    def chances(self, candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
        """Return the probability that each (text, span) is an exact match for PII of its kind."""
        slope, intercept = self.calibration[_kinds(candidates)].T
        return sigmoid(
            slope * self.trees.margins(_extract_features(candidates)) + intercept
        )


def fit_pii_model(
    examples: Iterable[Example], max_examples: int = MAX_EXAMPLES
) -> PiiModel:
    """Fit a model on the first ``max_examples`` (text, ground-truth spans) pairs.

    Two thirds of the texts are used to train the trees. The rest are held out for Platt scaling.
    """
    labelled = [
        ((text, span), span in true_spans, i % 3 == 0)
        for i, (text, true_spans) in enumerate(islice(examples, max_examples))
        for span in candidate_spans(text)
    ]
    if not labelled:
        raise ValueError("the examples hold no candidates to learn from")
    candidates, labels, held_out = zip(*labelled)
    features, labels, held_out = (
        _extract_features(candidates),
        np.array(labels),
        np.array(held_out),
    )
    trees = fit_trees(
        features[~held_out], labels[~held_out], depth=6, learning_rate=0.3
    )
    margins, labels = trees.margins(features[held_out]), labels[held_out]
    kind_masks = _kinds(candidates)[held_out] == np.arange(len(KINDS))[:, None]
    return PiiModel(
        trees,
        np.array([_calibrate(margins[mask], labels[mask]) for mask in kind_masks]),
    )


@cache
def default_pii_model() -> PiiModel:
    """Return a deterministic, corpus-independent model trained on common PII formats."""
    return fit_pii_model(generate_synthetic_examples(MAX_EXAMPLES))


def _extract_features(candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
    return np.array([span_features(*candidate) for candidate in candidates], np.float32)


def _kinds(candidates: Sequence[tuple[str, Span]]) -> np.ndarray:
    return np.array([KINDS.index(span.kind) for _, span in candidates])


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression of ``labels`` on ``margins``, regularized towards the identity."""
    design = np.column_stack([margins, np.ones_like(margins)])
    prior_weights = np.array([1.0, 0.0])
    weights = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (labels - probs) - (weights - prior_weights)
        hessian = (design.T * probs * (1 - probs)) @ design + np.eye(2)
        weights += np.linalg.solve(hessian, gradient)
    return weights
