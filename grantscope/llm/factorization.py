"""A sparse factorization machine (Rendle, 2010) for sets of hashed terms.

The log-odds of a set are a bias, plus a weight for each term, plus the inner product of the factor
vectors of each pair of terms. The pairwise interactions are computed in linear time, as half the
difference between the square of the factors' sum and the sum of their squares.

A long text contains tens of thousands of pairs, of which only one may matter. If every term had
factors, noise from spurious pairs would mask that signal. Feature selection therefore tests all
terms first, individually and in pairs, and uninformative terms keep zero factors. An interaction
then has its full effect regardless of text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_PRIOR_EXAMPLES = 4
_DECISIVE_LOG_RATIO = 3
_MIN_RELEVANCE, _CLEAR_RELEVANCE = 0.05, 0.25


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a factorization machine.

    Attributes:
        rank: The dimension of the factor vectors. A rank of 0 gives a linear model.
        steps: The number of gradient steps in each of the three phases of ``fit``.
        batch_size: The number of examples per step.
        rate: The AdaGrad learning rate for the weights.
        factor_rate: The AdaGrad learning rate for the factors.
        sparsity: The L1 penalty on the weights, which keeps most of them at 0. It scales with the
            square root of the number of examples, as spurious correlations do.
        shrinkage: The L2 penalty on the factors.
        min_evidence: The minimum z-score for a term or a pair to get factors. The default exceeds
            what is expected by chance among millions of pairs.
        seed: The random seed for factor initialisation and batch sampling.
    """

    rank: int = 4
    steps: int = 150
    batch_size: int = 256
    rate: float = 2.0
    factor_rate: float = 0.5
    sparsity: float = 0.003
    shrinkage: float = 0.1
    min_evidence: float = 5.5
    seed: int = 0


class TermSets(NamedTuple):
    """Term sets in sparse COO format: term indices in ``rows``, set indices in ``owners``."""

    rows: np.ndarray
    owners: np.ndarray
    count: int

    @classmethod
    def of(cls, sets: Sequence[np.ndarray]) -> TermSets:
        """Build an instance from one array of term indices per set."""
        owners = np.repeat(np.arange(len(sets)), [len(rows) for rows in sets])
        return cls(np.concatenate(sets), owners, len(sets))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per term occurrence, within each set."""
        return np.bincount(self.owners, values, self.count)

    def per_term(self, values: np.ndarray, n_terms: int) -> np.ndarray:
        """For each term, sum the per-set ``values`` over the sets that contain it."""
        return np.bincount(self.rows, values[self.owners], n_terms)


class FactorizationMachine(NamedTuple):
    """A model of sorted hashed ``terms``, their ``weights`` and rank-by-term ``factors``.

    Out-of-vocabulary terms have zero weights and factors.
    """

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def blank(cls, terms: np.ndarray, rank: int) -> FactorizationMachine:
        """Create a model with all parameters set to 0."""
        return cls(
            terms, np.zeros(1), np.zeros(len(terms)), np.zeros((rank, len(terms)))
        )

    def rows_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the distinct vocabulary indices of ``terms``, ignoring unknown terms."""
        if not len(self.terms):
            return np.empty(0, np.intp)
        terms = np.sort(terms)
        rows = np.searchsorted(self.terms, terms, side="right") - 1
        rows = rows[self.terms[rows] == terms]
        return rows[np.diff(rows, prepend=-1) > 0]

    def log_odds(self, sets: TermSets) -> np.ndarray:
        """Return the log-odds of the positive class for each set."""
        logits = self.bias + sets.total(self.weights[sets.rows])
        for factor in self.factors:
            values = factor[sets.rows]
            logits += (sets.total(values) ** 2 - sets.total(values**2)) / 2
        return logits

    def probabilities(self, sets: TermSets) -> np.ndarray:
        """Return the probability of the positive class for each set."""
        return _sigmoid(self.log_odds(sets))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_balanced_weights(labels: np.ndarray) -> np.ndarray:
    """Return sample weights that balance the two classes."""
    return 0.5 / np.where(labels, labels.mean(), 1 - labels.mean())


def _compute_term_statistics(
    sets: TermSets, labels: np.ndarray, n_terms: int
) -> tuple[np.ndarray, ...]:
    """Return each term's relevance and the absolute z-score of its positive rate.

    Relevance, from 0 to 1, is how far the term alone shifts the log-odds (Wang and Manning, 2012).
    """
    base_rate = labels.mean()
    positives = sets.per_term(labels, n_terms)
    negatives = sets.per_term(1 - labels, n_terms)
    ratio = (positives / base_rate + _PRIOR_EXAMPLES) / (
        negatives / (1 - base_rate) + _PRIOR_EXAMPLES
    )
    expected = base_rate * (positives + negatives)
    return (
        np.clip(np.abs(np.log(ratio)) / _DECISIVE_LOG_RATIO, _MIN_RELEVANCE, 1),
        np.abs(positives - expected) / np.sqrt(expected * (1 - base_rate)),
    )


def _restrict_to_terms(sets: list[np.ndarray], mask: np.ndarray) -> list[np.ndarray]:
    """Filter each set to the terms in ``mask`` and reindex them for the reduced vocabulary."""
    new_indices = np.cumsum(mask) - 1
    return [new_indices[rows[mask[rows]]] for rows in sets]


def _find_interacting_terms(
    sets: list[np.ndarray], residuals: np.ndarray, n_terms: int, min_z: float
) -> np.ndarray:
    """Return a mask of terms in any pair that explains some of a linear model's ``residuals``.

    Among the examples that contain a term, the residuals are tested for covariance with every other
    term. The variance of that statistic is floored at 1, so terms whose absolute residuals sum to
    less than ``min_z`` cannot be in a significant pair and are skipped.
    """
    is_candidate = TermSets.of(sets).per_term(np.abs(residuals), n_terms) >= min_z
    sets, n_candidates = _restrict_to_terms(sets, is_candidate), np.count_nonzero(
        is_candidate
    )
    all_sets = TermSets.of(sets)
    is_interacting = np.zeros(n_candidates, bool)
    ends = np.cumsum(np.bincount(all_sets.rows, minlength=n_candidates))
    for term, set_ids in enumerate(
        np.split(all_sets.owners[np.argsort(all_sets.rows)], ends)[:-1]
    ):
        subset = TermSets.of([sets[set_id] for set_id in set_ids])
        centred = residuals[set_ids] - residuals[set_ids].mean()
        frequency = np.bincount(subset.rows, minlength=n_candidates) / len(set_ids)
        squares = subset.per_term(centred**2, n_candidates)
        variance = (1 - frequency) ** 2 * squares + frequency**2 * (
            centred @ centred - squares
        )
        is_significant = subset.per_term(
            centred, n_candidates
        ) ** 2 >= min_z**2 * np.maximum(variance, 1)
        is_interacting |= is_significant
        is_interacting[term] |= is_significant.any()
    is_candidate[is_candidate.copy()] = is_interacting
    return is_candidate


class _AdaGrad:
    """An AdaGrad optimiser that updates ``values`` in place with per-parameter step sizes."""

    def __init__(self, values: np.ndarray, learning_rate: float | np.ndarray) -> None:
        self.values = values
        self.rate = learning_rate
        self.history = np.ones_like(values)

    def descend(
        self, gradient: np.ndarray, l1_penalty: float | np.ndarray = 0.0
    ) -> None:
        """Take a gradient descent step, then apply L1 soft thresholding."""
        self.history += gradient**2
        step = self.rate / np.sqrt(self.history)
        self.values -= step * gradient
        self.values -= np.clip(self.values, -step * l1_penalty, step * l1_penalty)


def _train(
    model: FactorizationMachine,
    sets: list[np.ndarray],
    labels: np.ndarray,
    base_logits: np.ndarray,
    relevance: np.ndarray,
    training: TrainingConfig,
) -> None:
    """Train the model in place to minimise logistic loss, with ``base_logits`` as a fixed offset.

    More relevant terms get a higher learning rate and a lower penalty.
    """
    rng = np.random.default_rng(training.seed)
    n_terms = len(model.terms)
    batch_size = min(training.batch_size, len(sets))
    sample_weights = _compute_balanced_weights(labels)
    batch_fraction = batch_size / len(sets)
    penalties = training.sparsity * np.sqrt(len(sets)) * batch_fraction / relevance**2
    model.factors[:] = rng.normal(0, 0.05, model.factors.shape)
    bias = _AdaGrad(model.bias, training.rate)
    weights = _AdaGrad(model.weights, training.rate * relevance**2)
    factors = [
        _AdaGrad(factor, training.factor_rate * relevance**2)
        for factor in model.factors
    ]
    for _ in range(training.steps):
        batch_indices = rng.choice(len(sets), batch_size, replace=False)
        batch = TermSets.of([sets[i] for i in batch_indices])
        predicted = _sigmoid(base_logits[batch_indices] + model.log_odds(batch))
        residuals = (predicted - labels[batch_indices]) * sample_weights[batch_indices]
        bias.descend(residuals.sum())
        weights.descend(batch.per_term(residuals, n_terms), penalties)
        for factor in factors:
            term_values = factor.values[batch.rows]
            other_sums = batch.total(term_values)[batch.owners] - term_values
            grad = np.bincount(
                batch.rows, residuals[batch.owners] * other_sums, n_terms
            )
            factor.descend(
                grad + training.shrinkage * batch_fraction * factor.values, penalties
            )


def fit(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit a factorization machine to term sets and binary labels, with balanced class weights.

    1. Fit weights for the terms that are clearly predictive on their own.
    2. Fit factors for those terms and for terms whose interactions explain the residuals.
    3. With the interactions frozen, refit the weights for every term, however rare. If this ran
       first, the model would overfit to the rare words around a toxic pair and miss the pair.
    """
    terms = np.unique(np.concatenate([np.empty(0, np.int32), *examples]))
    if not len(terms) or labels.min() == labels.max():
        base_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 2)
        return FactorizationMachine.blank(terms[:0], rank=0)._replace(
            bias=np.log([base_odds])
        )
    linear = FactorizationMachine.blank(terms, rank=0)
    sets = [linear.rows_of(example) for example in examples]
    relevance, z_scores = _compute_term_statistics(
        TermSets.of(sets), labels, len(terms)
    )

    selected = (z_scores >= training.min_evidence) & (relevance >= _CLEAR_RELEVANCE)
    baseline = FactorizationMachine.blank(terms[selected], rank=0)
    filtered_sets = _restrict_to_terms(sets, selected)
    _train(
        baseline,
        filtered_sets,
        labels,
        np.zeros(len(sets)),
        relevance[selected],
        training,
    )
    logits = baseline.log_odds(TermSets.of(filtered_sets))

    residuals = (_sigmoid(logits) - labels) * _compute_balanced_weights(labels)
    is_interacting = _find_interacting_terms(
        sets, residuals, len(terms), training.min_evidence
    )
    selected[is_interacting], relevance[is_interacting] = True, 1
    pairwise = FactorizationMachine.blank(terms[selected], training.rank)
    filtered_sets = _restrict_to_terms(sets, selected)
    _train(pairwise, filtered_sets, labels, logits, relevance[selected], training)
    pairwise.weights[pairwise.rows_of(baseline.terms)] += baseline.weights
    pairwise.weights[~is_interacting[selected]] = 0
    linear.bias[:] = baseline.bias + pairwise.bias

    _train(
        linear,
        sets,
        labels,
        pairwise.log_odds(TermSets.of(filtered_sets)),
        relevance,
        training,
    )
    linear.weights[selected] += pairwise.weights
    in_vocab = selected | (linear.weights != 0)
    factors = np.zeros((training.rank, np.count_nonzero(in_vocab)))
    factors[:, selected[in_vocab]] = pairwise.factors
    return FactorizationMachine(
        terms[in_vocab], linear.bias, linear.weights[in_vocab], factors
    )
