r"""Split texts into pre-tokens for byte-level BPE without using a regular expression.

The pre-tokens match those of the standard split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A lookup table maps each code point to a character class, and each class defines a transition
function of a small finite automaton. Function composition is associative, so one prefix scan finds
the state before every character in a block. The state, class and next class then determine whether
a pre-token starts at that character.
"""

from __future__ import annotations

from enum import IntEnum
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.batches import (
    NUM_CODE_POINTS,
    to_byte_buffer,
    to_code_points,
    to_binary_array,
)
from tillroll.llm.scans import exclusive_scan

# The code points with Unicode's White_Space property.
_WHITE_SPACE = np.r_[
    0x09:0x0E,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


class CharClass(IntEnum):
    """Character classes. Letters used in contractions have dedicated classes."""

    END, SPACE, WHITE, OTHER, APOSTROPHE, NUMBER, LETTER, STMD, RV, E, L = range(11)


class State(IntEnum):
    """Automaton state for the current pre-token. ``FRESH`` means the pre-token is complete."""

    (
        FRESH,
        SPACE,
        WHITE,
        OTHER,
        NUMBER,
        WORD,
        APOSTROPHE,
        APOSTROPHE_RV,
        APOSTROPHE_L,
    ) = range(9)


def build_char_class_table() -> np.ndarray:
    """Map every code point to its class, using the installed Arrow version's Unicode tables."""
    code_points = np.r_[0:0xD800, 0xE000:NUM_CODE_POINTS].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    starts = np.flatnonzero(data & 0xC0 != 0x80)
    characters = to_binary_array(data, np.append(starts, len(data))).cast(
        pa.large_string()
    )
    class_table = np.full(NUM_CODE_POINTS, CharClass.OTHER, np.uint8)
    class_table[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = (
        CharClass.NUMBER
    )
    class_table[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = (
        CharClass.LETTER
    )
    class_table[_WHITE_SPACE] = CharClass.WHITE
    overrides = {
        " ": CharClass.SPACE,
        "'": CharClass.APOSTROPHE,
        "stmd": CharClass.STMD,
        "rv": CharClass.RV,
        "e": CharClass.E,
        "l": CharClass.L,
    }
    for members, char_class in overrides.items():
        class_table[list(map(ord, members))] = char_class
    return class_table


class PreTokenizer:
    """Table-driven automaton. Transition functions have integer ids, starting with the classes."""

    def __init__(self, class_table: np.ndarray) -> None:
        base_transitions = [
            tuple(_next_state(state, char_class) for state in State)
            for char_class in CharClass
        ]
        transitions = list(base_transitions)
        for transition in transitions:
            composed = dict.fromkeys(
                _compose_transitions(transition, base) for base in base_transitions
            )
            transitions += [new for new in composed if new not in transitions]
        compositions = [
            [transitions.index(_compose_transitions(a, b)) for b in transitions]
            for a in transitions
        ]
        boundaries = [
            _begins_piece(*case) for case in product(State, CharClass, CharClass)
        ]
        self._kinds = class_table
        self._results = np.array(transitions, np.uint8)
        self._chains = np.array(compositions, np.uint8)
        self._cuts = np.array(boundaries).reshape(
            len(State) * len(CharClass), len(CharClass)
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens as slices of the input bytes, and each text's offset into them."""
        code_points, offsets = to_code_points(texts)
        classes = self._kinds.take(code_points)
        ends = offsets[1:] - 1
        classes[ends] = CharClass.END
        states = exclusive_scan(
            classes,
            np.uint8(State.FRESH),
            lambda first, second: _lookup_entries(self._chains, first, second),
            lambda transitions, states: _lookup_entries(
                self._results, transitions, states
            ),
        )
        is_start = _lookup_entries(
            self._cuts,
            states * np.uint8(len(CharClass)) + classes,
            np.roll(classes, -1),
        )

        data, text_starts = to_byte_buffer(texts)
        is_start_byte = data & 0xC0 != 0x80
        is_start_byte[is_start_byte.copy()] = np.delete(is_start, ends)
        starts = np.flatnonzero(is_start_byte)
        return to_binary_array(data, np.append(starts, len(data))), np.searchsorted(
            starts, text_starts
        )


def _next_state(state: State, char_class: CharClass) -> State:
    """Return the state after consuming one character."""
    match state, char_class:
        case (State.APOSTROPHE, CharClass.STMD) | (State.APOSTROPHE_RV, CharClass.E):
            return State.FRESH
        case (State.APOSTROPHE_L, CharClass.L) | (_, CharClass.END):
            return State.FRESH
        case State.APOSTROPHE, CharClass.RV:
            return State.APOSTROPHE_RV
        case State.APOSTROPHE, CharClass.L:
            return State.APOSTROPHE_L
        # An apostrophe after a space or punctuation joins that pre-token, not a contraction.
        case (State.SPACE | State.OTHER | State.APOSTROPHE, CharClass.APOSTROPHE):
            return State.OTHER
    return State.WORD if char_class >= CharClass.LETTER else State[char_class.name]


def _begins_piece(state: State, char_class: CharClass, next_class: CharClass) -> bool:
    whitespace_states = (State.SPACE, State.WHITE)
    next_state = _next_state(state, char_class)
    if next_state in whitespace_states:
        # Split off the last character of a whitespace run if non-whitespace follows.
        return state not in whitespace_states or next_class > CharClass.WHITE
    match state:
        case State.FRESH | State.WHITE:
            return True
        case State.SPACE:
            return False
        case State.APOSTROPHE:
            is_long_contraction = (char_class, next_class) in (
                (CharClass.RV, CharClass.E),
                (CharClass.L, CharClass.L),
            )
            return not (
                char_class == CharClass.STMD
                or is_long_contraction
                or next_state == State.OTHER
            )
        case State.APOSTROPHE_RV | State.APOSTROPHE_L:
            return char_class < CharClass.LETTER
    return next_state != state


def _compose_transitions(
    first: tuple[State, ...], second: tuple[State, ...]
) -> tuple[State, ...]:
    return tuple(second[state] for state in first)


def _lookup_entries(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return table.take(rows * np.uint16(table.shape[1]) + columns)
