"""A character trigram model, fitted on good documents, that scores how plausible a text's spelling is.

The baseline is uniformly random letters. Only the letters a to z and word boundaries are modelled, so other scripts
do not affect the score.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratelock.llm.batches import (
    Batches,
    to_byte_strings,
    map_partitions,
    sizes_to_offsets,
)

# Symbol 0 is any word separator, 1 to 26 are the letters, and the last symbol is any non-ASCII byte.
_NON_ASCII_SYMBOL = 1 + len(string.ascii_lowercase)
_SHAPE = (_NON_ASCII_SYMBOL + 1,) * 3
_SYMBOLS = np.array(
    [string.ascii_lowercase.find(chr(b).lower()) + 1 for b in range(128)]
    + [_NON_ASCII_SYMBOL] * 128,
    np.uint16,
)

# Mixture weight of the uniform baseline. Allows for unseen spellings in good text, such as names and other languages.
_UNFAMILIAR = 0.5


def _extract_trigrams(texts: list[bytes]) -> np.ndarray:
    """Return the id of the trigram ending at each byte, after padding each text with two trailing spaces."""
    symbols = _SYMBOLS[np.frombuffer(b"  ".join([b"", *texts, b""]), np.uint8)]
    return (symbols[:-2] * _SHAPE[0] + symbols[1:-1]) * _SHAPE[0] + symbols[2:]


def trigram_weights(counts: np.ndarray) -> np.ndarray:
    """Compute the log likelihood ratio of each trigram's last symbol, smoothing rare contexts toward shorter ones."""
    ascii_counts = counts.reshape(_SHAPE)[
        :_NON_ASCII_SYMBOL, :_NON_ASCII_SYMBOL, :_NON_ASCII_SYMBOL
    ].astype(np.float64)
    ascii_counts[:, 0, 0] = 0
    probs = 1 / _NON_ASCII_SYMBOL
    for ngram_counts in (ascii_counts.sum(axis=0), ascii_counts):
        probs = (ngram_counts + _NON_ASCII_SYMBOL * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _NON_ASCII_SYMBOL
        )
    weights = np.pad(
        np.log(_UNFAMILIAR + (1 - _UNFAMILIAR) * probs * _NON_ASCII_SYMBOL), (0, 1)
    )
    weights[:, 0, 0] = 0
    return weights.ravel().round(3)


def fit_spelling(good_docs: DataFrame) -> tuple[float, ...]:
    """Fit `trigram_weights` on the `text` column. Returns an empty tuple for empty input."""

    def count_trigrams(batches: Batches) -> Iterator[dict]:
        counts = np.zeros(np.prod(_SHAPE), np.int64)
        for batch in batches:
            counts += np.bincount(
                _extract_trigrams(to_byte_strings(batch["text"])), minlength=len(counts)
            )
        yield {"trigram": np.flatnonzero(counts), "uses": counts[counts > 0]}

    totals = dict(
        map_partitions(good_docs, count_trigrams, "trigram int, uses long")
        .groupBy("trigram")
        .sum("uses")
        .collect()
    )
    counts = (
        np.bincount(list(totals), list(totals.values()), np.prod(_SHAPE))
        if totals
        else None
    )
    return () if counts is None else tuple(trigram_weights(counts).tolist())


def spelling_log_likelihood_ratio(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return each text's total log likelihood ratio of good spelling to random letters, or 0 if `weights` is empty."""
    if not len(weights):
        return np.zeros(len(texts))
    byte_strings = to_byte_strings(texts)
    starts = sizes_to_offsets([len(text) + 2 for text in byte_strings])[:-1]
    return np.add.reduceat(
        weights[_extract_trigrams(byte_strings)], starts, dtype=np.float64
    )
