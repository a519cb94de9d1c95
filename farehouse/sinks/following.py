"""Incremental sync of a derived table with its source, at a cost proportional to the changes.

The derived table records the source version with every write. Changes are detected by comparing the parts of two
versions, so no rows are scanned, and identical timestamps or row counts cannot mask a change.
"""

from collections.abc import Iterable
from typing import NamedTuple

from farehouse.sinks.layout import Part, Partition
from farehouse.sinks.table import Table

SOURCE_VERSION = "source_version"


class Backlog(NamedTuple):
    """The ``stale`` partitions to clear and source ``parts`` to load in order to catch up with ``version``."""

    version: str
    stale: frozenset[Partition]
    parts: tuple[Part, ...]

    @property
    def partitions(self) -> list[Partition]:
        """All affected partitions."""
        return sorted(self.stale | {part.partition for part in self.parts})


def get_backlog(
    source: Table, target: Table, also_stale: Iterable[Partition] = ()
) -> Backlog:
    """Return the ``source`` changes not yet applied to ``target``.

    A partition that only received appends is not stale; just its new parts are pending. If another job wrote
    to the target last, its source version is unknown and all its partitions are stale.
    """
    current = source.definition()
    synced_version = target.properties().get(SOURCE_VERSION)
    if current is None:
        raise FileNotFoundError(f"there is no table at {source.location}")
    previous = source.definition(synced_version) if synced_version else None
    if previous is None:
        return Backlog(
            current.version,
            frozenset(target.partitions() if target.exists() else ()),
            current.parts,
        )
    synced_parts = set(previous.parts)
    stale = frozenset(
        {part.partition for part in synced_parts - set(current.parts)}.union(also_stale)
    )
    pending_parts = tuple(
        part
        for part in current.parts
        if part not in synced_parts or part.partition in stale
    )
    return Backlog(current.version, stale, pending_parts)
