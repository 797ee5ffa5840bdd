"""Forward-backward for a linear-chain conditional random field with two tags, 0 and 1.

The probability of a tag sequence y for one text is proportional to

    exp(sum of emission[t] * y[t]  +  sum of transition[y[t - 1], y[t]])

(Lafferty, McCallum and Pereira, "Conditional random fields", ICML 2001). With two tags, a message
is a scalar, the odds of tag 1, and a step along the chain is a 2 x 2 matrix. All tokens in a block
of texts are processed in one associative scan, so the result is exact for texts of any length.
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.scans import exclusive_scan

_MAX_LOG_ODDS = 40


class ChainPosterior:
    """The tag posterior for a batch of texts. ``first`` marks each text's first token."""

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, first: np.ndarray
    ) -> None:
        self._own = np.exp(np.clip(emissions, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        self._transitions = np.exp(transitions)
        self._first = first
        last = np.roll(first, -1)
        self._forward = _forward_messages(self._own, self._transitions, last)
        self._backward = _forward_messages(
            self._own[::-1], self._transitions.T, first[::-1]
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token."""
        odds = self._forward * self._own * self._backward
        return odds / (1 + odds)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each tag transition, summed over all texts."""
        target_indices = np.flatnonzero(~self._first)
        ones = np.ones(len(target_indices))
        forward = np.stack([ones, (self._forward * self._own)[target_indices - 1]])
        backward = np.stack([ones, (self._own * self._backward)[target_indices]])
        normalizers = (forward * (self._transitions @ backward)).sum(axis=0)
        return self._transitions * ((forward / normalizers) @ backward.T)


def _forward_messages(
    emission_odds: np.ndarray, transitions: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Compute each token's incoming message as odds, resetting after each text's ``last`` token."""
    (t00, t01), (t10, t11) = transitions
    steps = np.stack(
        [
            np.full_like(emission_odds, t00),
            np.full_like(emission_odds, t01),
            emission_odds * t10,
            emission_odds * t11,
        ]
    )
    steps[:, last] = 1
    return exclusive_scan(steps, np.float64(1), _multiply_transitions, _propagate_odds)


def _multiply_transitions(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    (a, b, c, d), (e, f, g, h) = first, second
    product = np.stack([a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h])
    product *= 1 / product.sum(axis=0)
    return product


def _propagate_odds(steps: np.ndarray, odds: np.ndarray) -> np.ndarray:
    t00, t01, t10, t11 = steps
    return (t01 + odds * t11) / (t00 + odds * t10)
