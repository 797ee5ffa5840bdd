"""Evaluate a recurrence as a prefix scan, using a logarithmic number of array operations."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Operation = Callable[[np.ndarray, np.ndarray], np.ndarray]


def exclusive_scan(
    transitions: np.ndarray,
    initial_state: np.generic,
    compose: Operation,
    apply: Operation,
) -> np.ndarray:
    """Return the state before each transition, applying them in order from ``initial_state``.

    The last axis of ``transitions`` holds state transition functions. ``compose(first, second)``
    composes them and ``apply(transitions, states)`` evaluates them. Composition is associative, so
    the scan combines adjacent pairs, recurses on the half-length array, and fills in the
    intermediate states (Blelloch, "Prefix sums and their applications", 1990).
    """
    length = transitions.shape[-1]
    states = np.full(length, initial_state)
    if length > 1:
        evens = transitions[..., : length - 1 : 2]
        odds = transitions[..., 1::2]
        even_states = exclusive_scan(
            compose(evens, odds), initial_state, compose, apply
        )
        states[: length - 1 : 2] = even_states
        states[1::2] = apply(evens, even_states)
        if length % 2:
            states[-1:] = apply(odds[..., -1:], states[-2:-1])
    return states
