"""A table's write log: its numbered write folders and which of them are active.

*Appends* are numbered from 1, and a *merge* compacts a contiguous range of them. Revisions have
their own sequence: a *base* supersedes all data up to a given append, and a *drop* removes
partitions from all data up to a given append. Both series are grouped into *generations* of a few
dozen sequence numbers, so resolving the active writes takes only a few small directory listings,
however long the history is.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from ordermill.sources.folders import Folder

APPEND = "append"
MERGE = "merge"
BASE = "base"
DROP = "drop"
ADDITIONS, REVISIONS = "added", "revised"
GENERATION_SIZE = 64
SUCCESS_MARKER = "_SUCCESS"

_NAME = re.compile(rf"write=(\d+)-(\d+)-({APPEND}|{MERGE}|{BASE}|{DROP})-([\w-]*)")


class Write(NamedTuple):
    """A write folder covering appends up to sequence number ``last``.

    ``rank`` is the number of appends it contains or, for a revision, the revision number.
    """

    last: int
    rank: int
    kind: str
    label: str = ""

    @property
    def path(self) -> str:
        """The folder path, relative to the table root."""
        name = f"write={self.last:010d}-{self.rank:010d}-{self.kind}-{self.label}"
        if not _NAME.fullmatch(name):
            raise ValueError(
                f"A label has only letters, digits, '_' and '-': {self.label!r}"
            )
        is_revision = self.kind in (BASE, DROP)
        series, seq_num = (
            (REVISIONS, self.rank) if is_revision else (ADDITIONS, self.last)
        )
        return f"{_generation_name(series, seq_num // GENERATION_SIZE)}/{name}"


class WriteLog:
    """The log of writes in a table's folder. Only immutable state is cached."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._complete: set[Write] = set()
        self._generations: dict[str, list[int]] = {}

    def newest_first(self, series: str) -> Iterator[Write]:
        """Yield a series' writes, committed or not, newest first. Generations are listed lazily."""
        for generation in reversed(self._known_generations(series)):
            yield from self._listed(series, generation)

    def is_complete(self, write: Write) -> bool:
        """Return whether the write is committed, i.e. its folder has a success marker."""
        if write not in self._complete and self._folder.holds(
            f"{write.path}/{SUCCESS_MARKER}"
        ):
            self._complete.add(write)
        return write in self._complete

    def current(self) -> list[Write]:
        """Return the active writes, oldest first: the latest base and the writes after it."""
        revisions = []
        for write in filter(self.is_complete, self.newest_first(REVISIONS)):
            revisions.append(write)
            if write.kind == BASE:
                break
        base_end = revisions[-1].last if revisions and revisions[-1].kind == BASE else 0
        return [*reversed(revisions), *reversed(list(self._additions_after(base_end)))]

    def _additions_after(self, base_end: int) -> Iterator[Write]:
        """Yield the active appends and merges after ``base_end``, newest first.

        A merge that overlaps the base lost a race with it and is skipped.
        """
        generations = self._known_generations(ADDITIONS)
        cursor = (max(generations, default=0) + 1) * GENERATION_SIZE
        for generation in reversed(generations):
            if cursor <= base_end:
                return
            if generation * GENERATION_SIZE > cursor:
                continue
            for write in self._listed(ADDITIONS, generation):
                prev_end = write.last - write.rank
                if (
                    write.last <= cursor
                    and prev_end >= base_end
                    and self.is_complete(write)
                ):
                    yield write
                    cursor = prev_end

    def _known_generations(self, series: str) -> list[int]:
        cached = self._generations.get(series)
        if not cached or self._folder.holds(_generation_name(series, cached[-1] + 1)):
            names = self._folder.names()
            if any(name.startswith("write=") for name in names):
                raise ValueError(
                    f"{self._folder.path} has the layout of version 0.1; export it"
                )
            matches = (
                re.fullmatch(rf"generation={series}-(\d+)", name) for name in names
            )
            cached = self._generations[series] = sorted(
                int(match[1]) for match in matches if match
            )
        return cached

    def _listed(self, series: str, generation: int) -> list[Write]:
        matches = map(
            _NAME.fullmatch, self._folder.names(_generation_name(series, generation))
        )
        return sorted(
            (Write(int(m[1]), int(m[2]), m[3], m[4]) for m in matches if m),
            reverse=True,
        )


def _generation_name(series: str, generation: int) -> str:
    return f"generation={series}-{generation:08d}"
