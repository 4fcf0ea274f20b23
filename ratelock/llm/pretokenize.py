r"""Regex-free pre-tokenization for byte-level BPE.

Texts are split into the same pieces (pre-tokens) as with the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A lookup table gives each code point's class, and shifted copies of the class array implement the pattern's lookahead.
The rest is an eight-state automaton. Each symbol defines a state transition function, and function composition
is associative, so a parallel prefix scan finds the state at every position in a few vectorized passes.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratelock.llm.batches import byte_slices, sizes_to_offsets

# The code points with Unicode's White_Space property.
_WHITE_SPACE = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


class _Symbol(IntEnum):
    LETTER = 0
    NUMBER = 1
    OTHER = 2
    BLANK = 3
    LAST_SPACE = 4  # a space directly before a non-whitespace character
    LAST_BLANK = 5  # any other whitespace directly before a non-whitespace character
    SHORT_CONTRACTION = 6  # an apostrophe before s, t, m or d
    LONG_CONTRACTION = 7  # an apostrophe before re, ve or ll
    END = 8


class _State(IntEnum):
    LETTERS = 0
    NUMBERS = 1
    OTHERS = 2
    BLANKS = 3
    LEADING_SPACE = 4
    BETWEEN = 5
    ONE_MORE = 6
    TWO_MORE = 7


_RUN_STATES = {
    _Symbol.LETTER: _State.LETTERS,
    _Symbol.NUMBER: _State.NUMBERS,
    _Symbol.OTHER: _State.OTHERS,
}
_CONTRACTION_STATES = {
    _Symbol.SHORT_CONTRACTION: _State.ONE_MORE,
    _Symbol.LONG_CONTRACTION: _State.TWO_MORE,
}


def _step(state: _State, symbol: _Symbol) -> tuple[_State, bool]:
    """Return the next state and whether the symbol starts a new piece."""
    if symbol == _Symbol.LETTER and state in _CONTRACTION_STATES.values():
        return (_State.ONE_MORE if state == _State.TWO_MORE else _State.BETWEEN), False
    if symbol in _RUN_STATES:
        return _RUN_STATES[symbol], state not in (
            _RUN_STATES[symbol],
            _State.LEADING_SPACE,
        )
    if symbol in _CONTRACTION_STATES:
        continues_piece = state in (_State.OTHERS, _State.LEADING_SPACE)
        return (
            (_State.OTHERS, False)
            if continues_piece
            else (_CONTRACTION_STATES[symbol], True)
        )
    if symbol == _Symbol.BLANK:
        return _State.BLANKS, state != _State.BLANKS
    return (
        _State.LEADING_SPACE if symbol == _Symbol.LAST_SPACE else _State.BETWEEN
    ), True


class _Scanner:
    """Prefix scanner that assigns an id to every composed transition and precomputes their composition table."""

    def __init__(self) -> None:
        symbol_transitions = [
            tuple(_step(state, symbol)[0] for state in _State) for symbol in _Symbol
        ]
        transitions = list(dict.fromkeys(symbol_transitions))
        for transition in transitions:
            compositions = dict.fromkeys(
                tuple(step[state] for state in transition)
                for step in symbol_transitions
            )
            transitions += [
                composed for composed in compositions if composed not in transitions
            ]
        ids = {transition: i for i, transition in enumerate(transitions)}
        self._of_symbol = np.array(
            [ids[transition] for transition in symbol_transitions], np.uint16
        )
        self._composed = np.array(
            [
                ids[tuple(second[state] for state in first)]
                for first in transitions
                for second in transitions
            ],
            np.uint16,
        )
        self._is_open = np.array(
            [len(set(transition)) > 1 for transition in transitions]
        )
        self._begins = np.array(
            [
                _step(transition[0], symbol)[1]
                for transition in transitions
                for symbol in _Symbol
            ]
        )

    def piece_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask of the symbols that start a piece. Later passes skip compositions that are already constant."""
        scan = self._of_symbol.take(
            np.concatenate([[np.uint8(_Symbol.END)], symbols[:-1]])
        )
        pending = np.flatnonzero(self._is_open.take(scan))
        stride = 1
        while len(pending):
            composed = self._composed.take(
                scan.take(pending - stride) * len(self._is_open) + scan.take(pending)
            )
            scan[pending] = composed
            pending = pending[self._is_open.take(composed)]
            stride = 2 * stride
        return self._begins.take(scan * len(_Symbol) + symbols)


_SCANNER = _Scanner()


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


@cache
def _build_symbol_table() -> np.ndarray:
    """Build the lookup table from code point to symbol using Arrow's Unicode tables."""
    all_chars_utf8 = (
        np.arange(0x110000, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
        .encode()
    )
    data = np.frombuffer(all_chars_utf8, np.uint8)
    characters = byte_slices(data, _character_offsets(data)).cast(pa.large_string())
    classes = np.full(len(characters), _Symbol.OTHER, np.uint8)
    classes[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = (
        _Symbol.LETTER
    )
    classes[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = (
        _Symbol.NUMBER
    )
    classes[list(_WHITE_SPACE)] = _Symbol.BLANK
    return classes


def _classify_code_points(code_points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    symbols = _build_symbol_table().take(code_points)
    symbols[text_ends] = _Symbol.END
    last_blanks = np.flatnonzero(
        (symbols[:-1] == _Symbol.BLANK.value) & (symbols[1:] <= _Symbol.OTHER.value)
    )
    symbols[last_blanks] = np.where(
        code_points[last_blanks] == ord(" "), _Symbol.LAST_SPACE, _Symbol.LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    first, second = (
        code_points.take(apostrophes + lookahead, mode="clip") for lookahead in (1, 2)
    )
    symbols[apostrophes[np.isin(first, list(b"stmd"))]] = _Symbol.SHORT_CONTRACTION
    for expected_first, expected_second in (b"re", b"ve", b"ll"):
        symbols[
            apostrophes[(first == expected_first) & (second == expected_second)]
        ] = _Symbol.LONG_CONTRACTION
    return symbols


def split_pieces(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize one or more UTF-8 texts, returning a flat array of pieces and each text's offsets into it."""
    # Terminate each text with a NUL sentinel, identified by its position rather than its value.
    padded = b"\0".join([*texts, b""])
    character_offsets = _character_offsets(np.frombuffer(padded, np.uint8))
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    text_ends = np.searchsorted(
        character_offsets, text_offsets[1:] + np.arange(len(texts))
    )
    is_start = _SCANNER.piece_starts(
        _classify_code_points(
            np.frombuffer(padded.decode().encode("utf-32-le"), "<u4"), text_ends
        )
    )
    is_start[text_ends] = False

    starts = np.flatnonzero(is_start)
    piece_offsets = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    byte_starts = character_offsets[starts] - np.repeat(
        np.arange(len(texts)), np.diff(piece_offsets)
    )
    data = np.frombuffer(b"".join(texts), np.uint8)
    return byte_slices(data, np.append(byte_starts, len(data))), piece_offsets
