"""Word-level suffix automaton for one reference shard, tracking the first occurrence of each substring."""

from __future__ import annotations

import io
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow.compute as pc
import zstandard

from ratelock.llm.batches import WordBuffer, offsets_to_parent_indices

_UNKNOWN_WORD, _SEPARATOR, _FIRST_WORD = range(3)


def _grow(
    symbols: list[int], passage_ids: list[int]
) -> tuple[list[dict], list[int], list[int], list[int]]:
    """Build the per-state tables: edges, suffix link, longest substring length and first passage containing it."""
    edges = [{}]
    link = [-1]
    length = [0]
    first_passage = [0]
    last = 0
    for symbol, passage_id in zip(symbols, passage_ids):
        state, last = last, len(edges)
        edges.append({})
        link.append(0)
        length.append(length[state] + 1)
        first_passage.append(passage_id)
        while state >= 0 and symbol not in edges[state]:
            edges[state][symbol] = last
            state = link[state]
        if state < 0:
            continue
        target = edges[state][symbol]
        if length[target] == length[state] + 1:
            link[last] = target
            continue
        clone = len(edges)
        edges.append(edges[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        first_passage.append(first_passage[target])
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol] = clone
            state = link[state]
        link[target] = link[last] = clone
    return edges, link, length, first_passage


def build_automaton(passages: list[bytes], doc_ids: np.ndarray) -> bytes:
    """Build and serialize a suffix automaton. The passages must be sorted by document id."""
    words = WordBuffer(passages)
    encoded = words.array().dictionary_encode()
    symbols = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.first[1:], _SEPARATOR
    )
    passage_ids = offsets_to_parent_indices(words.first + np.arange(len(words.first)))
    edges, link, length, first_passage = _grow(symbols.tolist(), passage_ids.tolist())
    buffer = io.BytesIO()
    np.savez(
        buffer,
        vocabulary=np.frombuffer(
            b"".join(encoded.dictionary.to_numpy(zero_copy_only=False)), np.uint8
        ),
        doc_ids=np.asarray(doc_ids, np.int64),
        states=np.array(
            [link, length, first_passage, [len(out_edges) for out_edges in edges]],
            np.int32,
        ),
        symbols=np.fromiter(chain.from_iterable(edges), np.int32),
        targets=np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int32),
    )
    return zstandard.compress(buffer.getvalue())


@dataclass
class SuffixAutomaton:
    """A deserialized automaton, ready for matching. Edges are keyed by `symbol * number of states + state`."""

    vocabulary: WordBuffer
    edges: dict[int, int]
    link: list[int]
    length: list[int]
    first_doc: list[int]

    @classmethod
    def unpack(cls, serialized: bytes) -> SuffixAutomaton:
        """Deserialize the output of `build_automaton`."""
        arrays = np.load(io.BytesIO(zstandard.decompress(serialized)))
        link, length, first_passage, out_degree = arrays["states"]
        keys = arrays["symbols"].astype(np.int64) * len(link) + np.repeat(
            np.arange(len(link)), out_degree
        )
        edges = dict(zip(keys.tolist(), arrays["targets"].tolist()))
        vocabulary = WordBuffer([arrays["vocabulary"].tobytes()])
        return cls(
            vocabulary,
            edges,
            link.tolist(),
            length.tolist(),
            arrays["doc_ids"][first_passage].tolist(),
        )

    def matching_statistics(self, words: WordBuffer, doc_ids: list[int]) -> np.ndarray:
        """Return the length of the longest match ending at each word, against documents with a smaller id."""
        word_ids = pc.add(
            pc.index_in(words.array(), self.vocabulary.array()), _FIRST_WORD
        )
        symbols = (
            word_ids.fill_null(_UNKNOWN_WORD).to_numpy().astype(np.int64)
            * len(self.link)
        ).tolist()
        get_target = self.edges.get
        link = self.link
        length = self.length
        first_doc = self.first_doc
        match_lengths = []
        for doc_id, start, stop in zip(
            doc_ids, words.first.tolist(), words.first[1:].tolist()
        ):
            state = match_length = 0
            for symbol in symbols[start:stop]:
                while True:
                    target = get_target(symbol + state)
                    if target is not None and first_doc[target] < doc_id:
                        state, match_length = target, match_length + 1
                        break
                    if not state:
                        break
                    state = link[state]
                    match_length = length[state]
                match_lengths.append(match_length)
        return np.array(match_lengths, np.int64)
