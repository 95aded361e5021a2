"""The cube method of balanced sampling (Deville and Tillé, 2004), for two balancing variables.

Each unit has an inclusion probability, a word count and a document count. The flight phase randomly
moves probabilities to 0 or 1, preserving their expected values and the probability-weighted total
of both counts. The landing phase rounds the few remaining fractional probabilities.
"""

import numpy as np

LANDING_UNITS = 10
"""Maximum undecided units left for the landing phase, which enumerates all their roundings."""

_TOLERANCE = 1e-9


def is_undecided(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray, counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide all but at most ``LANDING_UNITS`` units, preserving ``probs @ counts``.

    Any three units have a null-space direction that preserves both totals. Disjoint triples step
    along their directions in parallel, forwards or backwards until a probability reaches 0 or 1,
    so each iteration resolves about a third of the undecided units.
    """
    probs = probs.copy()
    undecided = np.flatnonzero(is_undecided(probs))
    while len(undecided) > LANDING_UNITS:
        n_triples = min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        triples = undecided[: 3 * n_triples].reshape(n_triples, 3)
        current = probs[triples]
        direction = _null_directions(counts[triples])
        forward = _max_step_size(current, direction)
        backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(n_triples) * (forward + backward) < backward, forward, -backward
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
        )
        undecided = undecided[is_undecided(probs[undecided])]
    return probs


def run_landing_phase(
    probs: np.ndarray, counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the probabilities left undecided by the flight phase to 0 or 1.

    Minimize the word count error while keeping the document count error below the largest undecided
    unit's document count. Break ties randomly, weighted by likelihood.
    """
    undecided = np.flatnonzero(is_undecided(probs))
    fractions = probs[undecided]
    weights = counts[undecided]
    roundings = np.arange(2 ** len(fractions))[:, None] >> np.arange(len(fractions)) & 1
    word_error, doc_error = abs((roundings - fractions) @ weights).round(6).T
    log_likelihood = np.log(np.where(roundings, fractions, 1 - fractions)).sum(axis=1)
    gumbel_scores = log_likelihood + rng.gumbel(size=len(roundings))
    best = np.lexsort(
        (-gumbel_scores, word_error, doc_error >= weights[:, 1].max(initial=1))
    )[0]
    rounded_probs = probs.copy()
    rounded_probs[undecided] = roundings[best]
    return rounded_probs


def _null_directions(counts: np.ndarray) -> np.ndarray:
    """Return a direction for each triple that preserves both totals.

    Use the cross product of the word and document counts or, if they are parallel, transfer
    probability between the first two units.
    """
    words, docs = counts[:, :, 0], counts[:, :, 1]
    cross_product = np.cross(words, docs)
    fallback = np.column_stack([docs[:, 1], -docs[:, 0], np.zeros(len(docs))])
    return np.where(cross_product.any(axis=1, keepdims=True), cross_product, fallback)


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step for each triple that keeps its probabilities within [0, 1]."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / abs(direction)).min(axis=1)
