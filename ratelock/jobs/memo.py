"""Persisted job state describing the inputs that a job's stored results were last computed from."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from ratelock.mart.store import Mart
from ratelock.sources.files import exists, read_text, write_text


class JobStateCache:
    """JSON-backed state (`facts`) that lets the next run skip work. Losing it is safe and only forces a full run."""

    def __init__(self, mart: Mart, job: str) -> None:
        self._spark = mart.spark
        self._path = mart.path("memos", f"{job}.json")
        try:
            self.facts = (
                json.loads(read_text(self._spark, self._path))
                if exists(self._spark, self._path)
                else {}
            )
        except json.JSONDecodeError:
            self.facts = {}

    def note(self, **state) -> None:
        """Overwrite the stored state if it has changed."""
        if state != self.facts:
            write_text(self._spark, self._path, json.dumps(state), overwrite=True)
            self.facts = state

    @contextmanager
    def changing_to(self, **state) -> Iterator[None]:
        """Clear the state before a group of related writes, and save the new state only if they all succeed."""
        self.note()
        yield
        self.note(**state)
