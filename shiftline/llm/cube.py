"""The cube method, after Deville and Tillé, "Efficient balanced sampling" (2004).

Inclusion probabilities follow a zero-drift random walk in the null space of two constraints: total
size and unit count. Each step ends when a probability reaches 0 or 1. The flight phase leaves a
few units undecided, and only the landing phase, which rounds them, changes the totals.
"""

import numpy as np

LANDING_UNITS = 12

_PROBABILITY_TOLERANCE = 1e-9
_SMALL_UNIT_COUNT = 96
_STEPS_FOR_LARGEST = 12


def undecided_indices(probs: np.ndarray) -> np.ndarray:
    """Return the indices of the probabilities strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray, balance: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Drive all but a few probabilities to 0 or 1, preserving expectations and ``probs @ balance``.

    ``balance`` has one (size, count) row per unit. The largest units are decided first, while many
    others can still compensate for them, so that only small units remain for the landing phase.
    """
    probs = probs.copy()
    while len(undecided := undecided_indices(probs)) > LANDING_UNITS:
        for _ in range(_STEPS_FOR_LARGEST):
            if len(undecided) > LANDING_UNITS:
                direction = _largest_unit_direction(
                    probs[undecided], balance[undecided]
                )
                probs[undecided] = _random_walk_step(
                    probs[None, undecided], direction[None], rng
                )[0]
                undecided = undecided[undecided_indices(probs[undecided])]
        if len(undecided) > _SMALL_UNIT_COUNT:
            triples = rng.permutation(undecided)[: len(undecided) // 3 * 3].reshape(
                -1, 3
            )
            probs[triples] = _random_walk_step(
                probs[triples], _null_vectors(balance[triples]), rng
            )
    return probs


def run_landing_phase(probs: np.ndarray, balance: np.ndarray) -> np.ndarray:
    """Round undecided probabilities to minimize the size error, with a count error below two."""
    probs, undecided = probs.copy(), undecided_indices(probs)
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    deltas = roundings - probs[undecided]
    best = np.lexsort(
        (np.abs(deltas @ balance[undecided, 0]), np.abs(deltas.sum(axis=1)) >= 2)
    )[0]
    probs[undecided] = roundings[best]
    return probs


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row of probabilities along or against its direction to a face of the unit cube."""
    magnitude = np.abs(directions)
    forward, backward = (
        np.divide(
            slack, magnitude, out=np.full(magnitude.shape, np.inf), where=magnitude > 0
        ).min(axis=1)
        for slack in (
            np.abs((directions > 0) - probs),
            np.abs((directions < 0) - probs),
        )
    )
    step = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + step[:, None] * directions
    return np.where(
        np.abs(updated - updated.round()) < _PROBABILITY_TOLERANCE,
        updated.round(),
        updated,
    )


def _largest_unit_direction(probs: np.ndarray, balance: np.ndarray) -> np.ndarray:
    """Return a direction that moves the largest unit; the others compensate, weighted by slack."""
    largest = balance[:, 0].argmax()
    slack = np.minimum(probs, 1 - probs)
    basis = np.linalg.qr(slack[:, None] * balance)[0]
    direction = -basis @ basis[largest]
    direction[largest] += 1
    if direction[largest] > 1e-6:
        return slack * direction
    # The constraints fix the largest unit, so move the three smallest instead.
    direction = np.zeros(len(probs))
    smallest = np.argsort(balance[:, 0])[:3]
    direction[smallest] = _null_vectors(balance[None, smallest])[0]
    return direction


def _null_vectors(triples: np.ndarray) -> np.ndarray:
    """Return a direction that preserves both totals for each triple of (size, count) rows."""
    sizes, counts = triples[..., 0], triples[..., 1]
    directions = np.cross(sizes, counts)
    collinear = ~directions.any(axis=1)
    directions[collinear, 0], directions[collinear, 1] = (
        counts[collinear, 1],
        -counts[collinear, 0],
    )
    return directions
