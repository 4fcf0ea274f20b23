"""Proportionate-fair (Pfair) scheduling of blocks from finite, weighted sources.

In the ideal fluid schedule, each source is served in proportion to its weight. Exhausting a source ends a phase, and
its weight is redistributed among the rest. A block is released in the slot where the fluid schedule starts it, and is
due by the end of the slot where the fluid schedule finishes it. Scheduling released blocks earliest deadline first
(EDF) meets all deadlines. Each source therefore stays less than one block from its fluid allocation at every slot,
and no error accumulates across phases. All arithmetic is exact.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple


class SlotAssignment(NamedTuple):
    """A block assigned to a slot, with its release time, deadline, phase and its source's weight in that phase."""

    slot: int
    source: int
    block: int
    release: int
    deadline: int
    phase: int
    target_weight: float


class _Phase(NamedTuple):
    """A phase that ends at `level` blocks per share. `done` counts the blocks of previously exhausted sources."""

    level: Fraction
    done: int
    live_shares: int


class PfairScheduler:
    """Schedule sources given their integer weights (`shares`) and `block_counts`. Ties go to the first source."""

    def __init__(self, shares: Sequence[int], block_counts: Sequence[int]) -> None:
        self._shares = list(shares)
        self._blocks = list(block_counts)
        self._phases = []
        completed, active_shares = 0, sum(shares)
        by_level = sorted(
            (Fraction(count, share), count, share)
            for count, share in zip(block_counts, shares)
        )
        for level, exhausted_sources in groupby(by_level, lambda source: source[0]):
            self._phases.append(_Phase(level, completed, active_shares))
            for _, count, share in exhausted_sources:
                completed = completed + count
                active_shares = active_shares - share

    def owed(self, time: int) -> list[Fraction]:
        """Return each source's fluid allocation, in blocks, after `time` slots."""
        phase = self._phases[
            bisect_left(
                self._phases, time, key=lambda p: p.done + p.level * p.live_shares
            )
        ]
        level = Fraction(time - phase.done, phase.live_shares)
        return [
            min(share * level, count)
            for share, count in zip(self._shares, self._blocks)
        ]

    def _windows(
        self, source: int, first_block: int
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (release, deadline, source, block, end phase) for each block of `source`, starting at `first_block`."""
        share = self._shares[source]
        phase_idx = 0
        release = None
        for count in range(first_block, self._blocks[source] + 1):
            level, completed, active_shares = self._phases[phase_idx]
            if count * level.denominator > share * level.numerator:
                phase_idx = bisect_left(
                    self._phases,
                    Fraction(count, share),
                    phase_idx,
                    key=lambda phase: phase.level,
                )
                _, completed, active_shares = self._phases[phase_idx]
            slots, remainder = divmod(count * active_shares, share)
            if release is not None:
                yield release, completed + slots + bool(
                    remainder
                ), source, count - 1, phase_idx
            release = completed + slots

    def _lead_in(self, start: int) -> tuple[int, list[int]]:
        """Return a resume slot and per-source served counts that give the same state at `start` as a run from slot 0.

        Blocks due by `start` take priority and finish by then regardless of their order. No other block is scheduled
        until the fluid schedule has spent a full slot on blocks due later. Until then only the count matters.
        """
        due_counts = list(map(math.floor, self.owed(start)))

        def compute_excess_allocation(time: int) -> Fraction:
            return sum(
                max(allocation - count, 0)
                for allocation, count in zip(self.owed(time), due_counts)
            )

        resume_slot = (
            bisect_left(range(start + 1), 1, key=compute_excess_allocation) - 1
        )
        allocations = self.owed(resume_slot)
        served = list(map(math.floor, allocations))
        started = [
            source
            for source, count in enumerate(served)
            if count < min(allocations[source], due_counts[source])
        ]
        for source in started[: resume_slot - sum(served)]:
            served[source] += 1
        return resume_slot, served

    def turns(self, start: int, stop: int) -> Iterator[SlotAssignment]:
        """Yield the assignments for slots in [`start`, `stop`). Ranges can be computed independently."""
        resume_slot, served = self._lead_in(start)
        windows = [self._windows(source, count) for source, count in enumerate(served)]
        pending = sorted(
            filter(None, (next(source_windows, None) for source_windows in windows))
        )
        ready = []
        for slot in range(resume_slot, stop):
            while pending and pending[0][0] <= slot:
                release, *rest = heapq.heappop(pending)
                heapq.heappush(ready, (*rest, release))
            deadline, source, block, phase, release = heapq.heappop(ready)
            if slot >= start:
                weight = self._shares[source] / self._phases[phase].live_shares
                yield SlotAssignment(
                    slot, source, block, release, deadline, phase, weight
                )
            if next_window := next(windows[source], None):
                heapq.heappush(pending, next_window)

    def end_of_phases(self, n_phases: int | None) -> int:
        """Return the number of slots needed to complete the first `n_phases` phases, or all phases if None."""
        return max(
            (
                math.ceil(p.done + p.level * p.live_shares)
                for p in self._phases[:n_phases]
            ),
            default=0,
        )
