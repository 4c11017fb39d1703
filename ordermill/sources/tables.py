"""File-backed tables with atomic, idempotent writes.

Spark's save modes guarantee neither on plain files: a replayed ``append`` duplicates rows, and a
failed ``overwrite`` loses both the old and the new data. Each write therefore goes to a new
numbered folder, which is committed once Spark writes ``_SUCCESS`` to it. Files are never modified
or deleted; ``Table.obsolete_folders`` lists the folders that a retention policy may remove.

A table supports two concurrent writers: one that appends and one that rewrites or drops.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import chain, islice
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.schema import TableSpec
from ordermill.sources import writes
from ordermill.sources.folders import Folder
from ordermill.sources.writes import (
    ADDITIONS,
    APPEND,
    BASE,
    DROP,
    MERGE,
    REVISIONS,
    Write,
)

# Number of similarly sized writes per merge, so reads scan only a few folders of each size tier.
MERGE_FAN_IN = 16
# Maximum number of values in a pruning filter. Larger filters would prune little and are omitted.
MAX_PRUNING_VALUES = 2_000

_ORIGIN_MARKER = "_origin"
_DROPPED_MARKER = "_dropped"
_FILE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Gzip files are not splittable (one task reads each), so cap their size.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "100000"}


class _TableState(NamedTuple):
    """A table snapshot. ``dropped`` maps a partition to the last append that its drop covers."""

    origin: str | None
    writes: list[Write]
    dropped: dict[str, int]


class Table:
    """A Parquet or JSON table stored in a folder.

    Writes accept an optional ``label`` of the form ``<job>-<batch>`` as an idempotency key. A write
    is skipped if one of the last few dozen writes is committed and has the same label.
    """

    def __init__(self, spark: SparkSession, spec: TableSpec, path: str) -> None:
        self.spark = spark
        self.spec = spec
        self.folder = Folder(spark, path)
        self._log = writes.WriteLog(self.folder)
        self._schema = StructType.fromDDL(spec.ddl)
        self._stored_schema = StructType.fromDDL(spec.stored_ddl)

    def start_from(self, origin_path: str) -> None:
        """Initialise a new table as a copy-on-write clone of plain Parquet data."""
        if self.folder.names():
            raise ValueError(f"{self.folder.path} is already in use")
        self.folder.create_text(
            _ORIGIN_MARKER, Folder(self.spark, origin_path).absolute()
        )

    def exists(self) -> bool:
        """Return whether the table has an origin dataset or a committed write."""
        return bool(self._log.current()) or self.folder.holds(_ORIGIN_MARKER)

    def reads_origin(self) -> bool:
        """Return whether reads still use the origin dataset, which lacks the table's layout."""
        return self._state().origin is not None

    def last_append(self) -> int:
        """Return the sequence number of the latest committed append, or 0 if there is none."""
        return max((write.last for write in self._log.current()), default=0)

    def last_revision(self) -> Write | None:
        """Return the latest committed rewrite or drop, if any."""
        return next(
            filter(self._log.is_complete, self._log.newest_first(REVISIONS)), None
        )

    def labelled(self, label: str) -> Write | None:
        """Return the recently committed write with this label, if any."""
        logs = (
            self._log.newest_first(series) for series in (ADDITIONS, REVISIONS) if label
        )
        recent = chain.from_iterable(
            islice(log, 2 * writes.GENERATION_SIZE) for log in logs
        )
        return next(
            (w for w in recent if w.label == label and self._log.is_complete(w)), None
        )

    def read(
        self,
        matching: DataFrame | None = None,
        near: DataFrame | None = None,
        derived: bool = False,
    ) -> DataFrame:
        """Read a snapshot unaffected by later writes, optionally with the ``derived`` columns.

        ``near`` enables partition pruning and data skipping: data that cannot match any of its rows
        on all its columns is skipped. ``matching`` also filters the result to exact matches. For a
        keyed table, both must contain only key columns. Both are evaluated more than once, so
        cache them.
        """
        state = self._state()
        keys = near if matching is None else matching
        pruning_filter = (
            self._is_near(keys) if keys is not None and state.writes else F.lit(True)
        )

        def apply_filters(rows: DataFrame) -> DataFrame:
            pruned = rows.filter(pruning_filter)
            return (
                pruned
                if matching is None
                else _filter_by_keys(pruned, matching, "left_semi")
            )

        rows = self._rows(state, apply_filters)
        return rows if derived else rows.selectExpr(*self._schema.names)

    def read_write(self, label: str) -> DataFrame:
        """Read the rows stored by the write with this label."""
        write = self.labelled(label)
        if write is None:
            raise LookupError(
                f"{self.spec.name} has no complete write labelled {label!r}"
            )
        return self._scan([write], {}).selectExpr(*self._schema.names)

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append rows, first compacting earlier writes if they have reached the merge threshold."""
        if not self.labelled(label):
            self._merge_when_due()
            latest = next(self._log.newest_first(ADDITIONS), None)
            seq_num = 1 + max(latest.last if latest else 0, self.last_append())
            self._save(rows, Write(seq_num, 1, APPEND, label))

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Insert rows with new keys and replace existing rows with matching keys."""
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} has no key")
        self.append(rows, label)

    def replace(self, rows: DataFrame, label: str = "") -> None:
        """Overwrite the whole table with ``rows``."""
        if not self.labelled(label):
            self._save(rows, self._next_revision(self.last_append(), BASE, label))

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the current rows with ``transform(rows)``, preserving concurrent appends."""
        state = self._state()
        rows = transform(self._rows(state).selectExpr(*self._schema.names))
        self._save(rows, self._next_revision(_last_append(state), BASE))

    def drop_partitions(
        self, values: Sequence[str], first: Callable[[DataFrame], None]
    ) -> None:
        """Pass the partitions' current rows to the ``first`` callback, then drop them atomically.

        No data is rewritten. Concurrent and later appends are preserved, even in those partitions.
        """
        state, (partition_col,) = self._state(), self.spec.partition_by
        first(self._rows(state).filter(self._is_among(partition_col, values)))
        path = self._next_revision(_last_append(state), DROP).path
        self.folder.create_text(f"{path}/{_DROPPED_MARKER}", json.dumps(values))
        self.folder.create_text(f"{path}/{writes.SUCCESS_MARKER}", "")

    def compact(self) -> None:
        """Compact all data added since the last rewrite into one folder of well-sized files."""
        state = self._state()
        additions = [write for write in state.writes if write.kind != BASE]
        if len(additions) > 1:
            self._merge(additions, state.dropped)

    def obsolete_folders(self) -> list[str]:
        """List the folders not needed by new readers or by a replay of a job's latest batch."""
        state, obsolete = self._state(), []
        active = self._log.current()
        for series in (ADDITIONS, REVISIONS):
            history = list(self._log.newest_first(series))[::-1]
            committed = list(filter(self._log.is_complete, history))
            replayable = {
                w.label.partition("-")[0]: w for w in committed if w.label
            }.values()
            candidates = (
                history[: history.index(committed[-1]) + 1] if committed else []
            )
            for write in (write for write in candidates if write not in replayable):
                if write in active:
                    obsolete += self._dropped_folders(write, state.dropped)
                else:
                    obsolete.append(self._path(write))
        return obsolete

    def _state(self) -> _TableState:
        active, dropped = self._log.current(), {}
        for drop in (write for write in active if write.kind == DROP):
            partitions = json.loads(
                self.folder.read_text(f"{drop.path}/{_DROPPED_MARKER}")
            )
            dropped |= dict.fromkeys(partitions, drop.last)
        has_origin = all(w.kind != BASE for w in active) and self.folder.holds(
            _ORIGIN_MARKER
        )
        origin = self.folder.read_text(_ORIGIN_MARKER) if has_origin else None
        return _TableState(
            origin, [write for write in active if write.kind != DROP], dropped
        )

    def _next_revision(self, last: int, kind: str, label: str = "") -> Write:
        latest_rank = max(
            (w.rank for w in islice(self._log.newest_first(REVISIONS), 1)), default=0
        )
        return Write(last, latest_rank + 1, kind, label)

    def _merge_when_due(self) -> None:
        recent = [w for w in self._log.current() if w.kind in (APPEND, MERGE)][
            -MERGE_FAN_IN:
        ]
        if (
            len(recent) == MERGE_FAN_IN
            and recent[0].rank < MERGE_FAN_IN * recent[-1].rank
        ):
            self._merge(recent, self._state().dropped)
            self._merge_when_due()

    def _merge(self, inputs: list[Write], dropped: dict[str, int]) -> None:
        rows = self._rows(_TableState(None, inputs, dropped))
        spec = self.spec
        if spec.sort_by:
            rows = rows.repartitionByRange(
                *spec.partition_by, *spec.sort_by, rows.columns[0]
            )
        else:
            rows = rows.hint("rebalance", *spec.partition_by)
        end = inputs[-1].last
        prev_end = inputs[0].last - inputs[0].rank
        # A failed merge leaves its folder behind, and a retry must not reuse it.
        recent = islice(self._log.newest_first(ADDITIONS), writes.GENERATION_SIZE)
        attempts = sum(write[:3] == (end, end - prev_end, MERGE) for write in recent)
        self._save(
            rows,
            Write(end, end - prev_end, MERGE, f"retry-{attempts}" if attempts else ""),
        )

    def _path(self, write: Write) -> str:
        return f"{self.folder.path}/{write.path}"

    def _dropped_folders(self, write: Write, dropped: dict[str, int]) -> list[str]:
        names = self.folder.names(write.path) if dropped else []
        obsolete = (
            name
            for name in names
            if dropped.get(name.partition("=")[2], -1) >= write.last
        )
        return [f"{self._path(write)}/{name}" for name in obsolete]

    def _save(self, rows: DataFrame, write: Write) -> None:
        rows = self._with_derived(rows.to(self._schema))
        if write.kind != MERGE and {*self.spec.partition_by} - {*self._schema.names}:
            # Callers cannot repartition by a derived column, so each task would write every date.
            rows = rows.hint("rebalance", *self.spec.partition_by)
        if self.spec.sort_by:
            rows = rows.sortWithinPartitions(
                *self.spec.partition_by, *self.spec.sort_by
            )
        rows.write.save(
            self._path(write),
            format=self.spec.format,
            partitionBy=list(self.spec.partition_by) or None,
            **_FILE_OPTIONS,
            **(_GZIP_OPTIONS if self.spec.gzipped else {}),
        )

    def _with_derived(self, rows: DataFrame) -> DataFrame:
        derivable = (
            column for column in self.spec.derived if column.source in rows.columns
        )
        return rows.withColumns({column.name: column.value() for column in derivable})

    def _is_near(self, keys: DataFrame) -> Column:
        """Build a pruning filter on the partition and sort columns derivable from ``keys``."""
        keys, conditions = self._with_derived(keys), []
        for name in (*self.spec.partition_by, *self.spec.sort_by):
            if name in keys.columns:
                distinct = keys.select(F.col(name).cast("string")).distinct()
                values = [value for (value,) in distinct.take(MAX_PRUNING_VALUES + 1)]
                if len(values) <= MAX_PRUNING_VALUES:
                    conditions.append(self._is_among(name, values))
        return reduce(and_, conditions, F.lit(True))

    def _is_among(self, name: str, values: Iterable[str | None]) -> Column:
        """Build an IN predicate on a date or numeric partition or sort column from strings."""
        sql_type = self._stored_schema[name].dataType.simpleString()
        literals = ", ".join(
            f"{sql_type}('{value}')" for value in values if value is not None
        )
        predicate = f"{name} IN ({literals})" if literals else "false"
        return F.expr(f"{predicate} OR {name} IS NULL" if None in values else predicate)

    def _rows(
        self,
        state: _TableState,
        row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Merge the base data with later writes on read, applying ``row_filter`` to both."""
        columns = self._stored_schema.names
        deltas = state.writes
        if state.origin:
            origin_rows = self.spark.read.schema(self._schema).parquet(state.origin)
            base = self._undropped(
                self._with_derived(origin_rows), state.dropped, F.lit(0)
            )
        else:
            split_index = 1 if self.spec.key else len(deltas)
            base = self._scan(deltas[:split_index], state.dropped)
            deltas = deltas[split_index:]
        base = row_filter(base).selectExpr(*columns)
        if not deltas:
            return base

        changes = row_filter(self._scan(deltas, state.dropped))
        if self.spec.key:
            # The base usually holds most of the data, so anti join it instead of ranking it.
            base = _filter_by_keys(base, changes.select(*self.spec.key), "left_anti")
        if self.spec.key and len(deltas) > 1:
            key_window = Window.partitionBy(*self.spec.key).orderBy(F.desc("write"))
            changes = changes.withColumn("age", F.rank().over(key_window)).filter(
                "age = 1"
            )
        return base.union(changes.selectExpr(*columns))

    def _scan(self, folders: Sequence[Write], dropped: dict[str, int]) -> DataFrame:
        """Read the write folders, with each row's folder name in the ``write`` column."""
        schema = StructType(list(self._stored_schema)).add("write", "string")
        if not folders:
            return self.spark.range(0).limit(0).select().to(schema)
        rows = self.spark.read.load(
            [self._path(write) for write in folders],
            format=self.spec.format,
            schema=schema,
            basePath=self.folder.path,
            mode="FAILFAST",
            **_FILE_OPTIONS,
        )
        return self._undropped(
            rows, dropped, F.expr("bigint(split_part(write, '-', 1))")
        )

    def _undropped(
        self, rows: DataFrame, dropped: dict[str, int], seq_num: Column
    ) -> DataFrame:
        if not dropped:
            return rows
        drop_cutoffs = F.from_json(F.lit(json.dumps(dropped)), "MAP<STRING, BIGINT>")
        partition = F.col(self.spec.partition_by[0]).cast("string")
        return rows.filter(seq_num > F.coalesce(drop_cutoffs[partition], F.lit(-1)))


def _last_append(state: _TableState) -> int:
    return state.writes[-1].last if state.writes else 0


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Apply a null-safe semi or anti join on all columns of ``keys``."""
    join_conditions = [
        F.expr(f"stored.{name} <=> keys.{name}") for name in keys.columns
    ]
    return rows.alias("stored").join(keys.alias("keys"), join_conditions, how)
