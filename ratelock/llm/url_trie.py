"""Trie of allow and block rules, keyed by host labels in reverse order and then by path segments."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote_to_bytes

_ROOT = 0

_ESCAPE = re.compile("%[0-9A-Fa-f]{2}")


def _normalize_escapes(path: str) -> str:
    """Decode unreserved characters, percent-encode spaces and non-ASCII characters, and uppercase all escapes."""
    return _ESCAPE.sub(
        lambda match: quote(unquote_to_bytes(match[0]), safe=""),
        quote(path, safe=string.punctuation),
    )


def normalize_path(path: str) -> str:
    """Return the canonical path per RFC 3986 (6.2): normalized escapes, no `.` or `..` segments, never empty."""
    segments = _normalize_escapes(path).split("/")[1:]
    resolved = []
    for position, segment in enumerate(segments, start=1):
        if segment == "..":
            del resolved[-1:]
        if segment not in (".", ".."):
            resolved.append(segment)
        elif position == len(segments):
            resolved.append("")
    return "/" + "/".join(resolved)


class Entry(NamedTuple):
    """A trie entry. Field order defines precedence: the longer rule wins, and block beats allow on a tie."""

    length: int
    blocks: bool
    rule: str


class UrlTrie:
    """Trie of (host, path, blocks) entries. Each matches its host and all subdomains, by path prefix.

    Nodes are integer ids and edges are stored in flat dicts, which avoids recursion on deep tries. An entry's path may
    end mid-segment, so its last component is stored as a prefix (stem) on the parent node instead of as an edge.
    """

    def __init__(self, entries: Iterable[tuple[str, str, bool]]) -> None:
        self._by_label: dict[tuple[int, str], int] = {}
        self._by_segment: dict[tuple[int, str], int] = {}
        self._entries: dict[tuple[int, str], Entry] = {}
        self._stem_sizes: dict[int, tuple[int, ...]] = {}
        for host, path, blocks in entries:
            *segments, stem = path.split("/")
            node = self._grow(
                self._by_label, _ROOT, reversed(host.split(".")) if host else ()
            )
            node = self._grow(self._by_segment, node, segments)
            entry = Entry(len(host) + len(path), blocks, host + path)
            self._entries[node, stem] = max(
                entry, self._entries.get((node, stem), entry)
            )
            if len(stem) not in (sizes := self._stem_sizes.get(node, ())):
                self._stem_sizes[node] = (*sizes, len(stem))

    def _grow(
        self, edges: dict[tuple[int, str], int], node: int, components: Iterable[str]
    ) -> int:
        for component in components:
            node = edges.setdefault(
                (node, component), 1 + len(self._by_label) + len(self._by_segment)
            )
        return node

    def _domains(self, host: str) -> Iterator[int]:
        """Yield the nodes for the host and its parent domains, starting at the root."""
        node = _ROOT
        yield node
        for label in reversed(host.split(".")):
            if (node := self._by_label.get((node, label))) is None:
                return
            yield node

    def longest_match(self, host: str, path: str) -> Entry | None:
        """Return the highest-precedence matching entry, or None if nothing matches."""
        segments, best = path.split("/"), None
        for node in self._domains(host):
            for segment in segments:
                for size in self._stem_sizes.get(node, ()):
                    entry = self._entries.get((node, segment[:size]))
                    if entry and (best is None or entry > best):
                        best = entry
                if (node := self._by_segment.get((node, segment))) is None:
                    break
        return best


class NormalizedPathTrie(UrlTrie):
    """Trie that matches on normalized paths. Entries keep their dot segments, since `/.` is a prefix of `/.git`."""

    def __init__(self, entries: Iterable[tuple[str, str, bool]]) -> None:
        super().__init__(
            (host, _normalize_escapes(path), blocks) for host, path, blocks in entries
        )

    def longest_match(self, host: str, path: str) -> Entry | None:
        """Normalize the path and return the highest-precedence matching entry, or None if nothing matches."""
        return super().longest_match(host, normalize_path(path))
