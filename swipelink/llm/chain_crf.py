"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences.

Sequences are concatenated along the rows of one matrix. With binary labels each message is a scalar, the log odds of
label 1. Self-transitions score 0, so only the 0 -> 1 and 1 -> 0 transitions have weights.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

import numpy as np

from swipelink.llm.texts import iter_timestep_indices
from swipelink.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with emission ``weights`` for label 1 and transition scores ``rise`` (0 -> 1) and ``fall`` (1 -> 0)."""

    weights: np.ndarray
    rise: float = 0.0
    fall: float = 0.0

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its whole sequence."""
        emissions, forward, backward = self._messages(features, lengths)
        return _sigmoid(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log likelihood and its gradient, ordered as ``weights``, ``rise``, ``fall``."""
        emissions, forward, backward = self._messages(features, lengths)
        last_idx = np.cumsum(lengths) - 1
        transition_idx = np.delete(np.arange(len(emissions)), last_idx)
        alpha = forward[transition_idx]
        beta = backward[transition_idx + 1]
        log_scale = np.logaddexp(0, alpha + self.fall)
        pair_log_norm = np.logaddexp(log_scale, np.logaddexp(self.rise, alpha) + beta)
        expected = np.exp(
            [self.rise + beta - pair_log_norm, alpha + self.fall - pair_log_norm]
        ).sum(axis=1)
        label_diffs = labels[transition_idx + 1] - labels[transition_idx]
        observed = np.array([np.sum(label_diffs > 0), np.sum(label_diffs < 0)])

        log_partition = log_scale.sum() + np.logaddexp(0, forward[last_idx]).sum()
        residuals = _sigmoid(forward + backward - emissions) - labels
        nll = log_partition - emissions @ labels - observed @ [self.rise, self.fall]
        return nll, np.concatenate([residuals @ features, expected - observed])

    def _messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return emission scores and forward and backward messages as log odds. Both messages include the emission."""
        emissions = features @ self.weights
        forward = emissions.copy()
        backward = emissions.copy()
        for idx in islice(iter_timestep_indices(lengths), 1, None):
            log_odds = forward[idx - 1]
            forward[idx] += np.logaddexp(self.rise, log_odds) - np.logaddexp(
                0, log_odds + self.fall
            )
        for idx in islice(iter_timestep_indices(lengths, backwards=True), 1, None):
            log_odds = backward[idx + 1]
            backward[idx] += np.logaddexp(self.fall, log_odds) - np.logaddexp(
                0, log_odds + self.rise
            )
        return emissions, forward, backward


def fit_chain_crf(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, penalty: float
) -> ChainCrf:
    """Fit a CRF by maximum likelihood, with an L2 ``penalty`` on all weights."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        nll, gradient = ChainCrf(params[:-2], *params[-2:]).loss(
            features, lengths, labels
        )
        return nll + penalty / 2 * params @ params, gradient + penalty * params

    best_params = _minimise(objective, np.zeros(features.shape[1] + 2))
    return ChainCrf(best_params[:-2], *best_params[-2:])


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strongly convex function of a few dozen variables using BFGS with backtracking line search."""
    loss, gradient = objective(params)
    identity = np.eye(len(params))
    inverse_hessian = identity
    recent_losses = deque([np.inf], maxlen=5)
    while recent_losses[0] - loss > 1e-4 * abs(loss) and np.abs(gradient).max() > 1e-6:
        recent_losses.append(loss)
        step = -inverse_hessian @ gradient
        step /= max(1.0, np.linalg.norm(step))
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 4
        gradient_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if (curvature := gradient_diff @ step) > 0:
            projection = identity - np.outer(step, gradient_diff) / curvature
            inverse_hessian = (
                projection @ inverse_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return params


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
