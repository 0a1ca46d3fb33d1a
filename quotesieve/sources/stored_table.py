"""A Parquet table with atomic commits for incremental and streaming jobs.

Plain Parquet has no transactions, so an update writes new files alongside the old ones and then commits by
creating a small JSON manifest that lists the live directories::

    <folder>/data/<write id>/part=<part>/*.parquet
    <folder>/commits/0000000007.json

Until the manifest exists, readers see the previous snapshot, even if the writer fails. Rows are grouped into
partitions (*parts*), such as months, and an update reads and rewrites only the affected partitions. Concurrent
writers are not supported. This module never deletes data; see :meth:`StoredTable.superseded_folders`.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from quotesieve.sources import filesystem
from quotesieve.sources.tables import empty_table

MOST_FOLDERS_PER_PART = 32

_MAX_IN_LIST_VALUES = 200


def partition_by_week(column: str) -> str:
    """Return a weekly partition expression for a date or timestamp column."""
    return f"unix_date(date({column})) div 7"


def partition_by_month(column: str) -> str:
    """Return a monthly partition expression for a date or timestamp column."""
    return f"year({column}) * 100 + month({column})"


def hour_no(column: str) -> Column:
    """Convert a timestamp to epoch hours, which support Parquet predicate pushdown, unlike ``timestamp_ntz``."""
    return expr(f"unix_date(date({column})) * 24L + hour({column})")


def prefilter_by_values(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Filter ``df`` to a superset of the rows that match the values in each column of ``lookup_df``.

    Uses an IN list for a few values and a min/max range otherwise, so Parquet can skip most of a large sorted file.
    """
    for name in lookup_df.columns:
        values = [
            value
            for (value,) in lookup_df.select(name)
            .distinct()
            .take(_MAX_IN_LIST_VALUES + 1)
        ]
        if len(values) <= _MAX_IN_LIST_VALUES:
            df = df.filter(col(name).isin(values))
        else:
            df = df.filter(
                col(name).between(*lookup_df.agg(F.min(name), F.max(name)).first())
            )
    return df


def find_compaction_range(sizes: Sequence[int]) -> slice:
    """Return the longest slice in which no size exceeds twice the sum of the others. The slice may be empty.

    Compacting it yields an output at least 1.5 times the size of any input, which limits write amplification.
    """
    spans = (
        slice(start, end)
        for start, end in combinations(range(len(sizes) + 1), 2)
        if end - start > 1
    )
    candidates = (
        span for span in spans if 3 * max(sizes[span]) <= 2 * sum(sizes[span])
    )
    return max(
        candidates,
        key=lambda span: (span.stop - span.start, -sum(sizes[span])),
        default=slice(0, 0),
    )


@dataclass(frozen=True)
class _Commit:
    part: str
    version: int = 0
    batch_id: int | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)


class StoredTable:
    """A table in ``folder`` with the given DDL ``schema``.

    ``part`` is the SQL partition expression and must evaluate to a non-null integer for every row.
    Write methods accept a streaming ``batch_id`` and skip batches that are already committed,
    which makes replay after a crash idempotent. They drop columns that are not in the schema and sort
    each file by the columns in ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        part: str,
        order: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._part = part
        self._order = order
        self._no_rows = empty_table(spark, schema)
        self._commit = _Commit(part)

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the latest snapshot of the table or the given partitions. Later commits do not change the result."""
        return self._read_folders(
            self._folders_of(self._last_commit().folders if parts is None else parts)
        )

    def parts(self) -> list[str]:
        """Return the non-empty partitions in ascending order."""
        return sorted(self._last_commit().folders, key=int)

    def part_bytes(self, part: str) -> int:
        """Return the total size of a partition's files in bytes."""
        return sum(map(self._folder_bytes, self._folders_of([part])))

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {str(row[0]) for row in df.selectExpr(self._part).distinct().collect()}

    def falling_into(self, df: DataFrame, parts: Collection[str]) -> DataFrame:
        """Filter ``df`` to the rows that belong to the given partitions."""
        return df.filter(f"{self._part} in ({', '.join(parts)})")

    def replace(
        self, df: DataFrame, parts: Collection[str], batch_id: int | None = None
    ) -> None:
        """Drop the given partitions and insert ``df`` in a single commit."""
        self._exchange(df, set(self._folders_of(parts)), batch_id)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, compacting similarly sized directories in fragmented partitions in the same commit."""
        to_merge = []
        for names in self._last_commit().folders.values():
            if len(names) >= MOST_FOLDERS_PER_PART:
                to_merge += names[
                    find_compaction_range(list(map(self._folder_bytes, names)))
                ]
        self._exchange(
            self._read_folders(to_merge).union(df.select(*self._no_rows.columns)),
            set(to_merge),
            batch_id,
        )

    def upsert(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> set[str]:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their rows and ``changes_df``.

        Returns those partitions. Finding them evaluates ``changes_df`` again, so materialize it if it is expensive.
        """
        parts = self.parts_of(changes_df)
        if parts:
            self.replace(
                merge_fn(self._with_stored(changes_df, parts)), parts, batch_id
            )
        return parts

    def superseded_folders(self) -> list[str]:
        """List data directories not in the latest commit. A retention job may delete them while no writer is active."""
        live_dirs = {
            name for names in self._last_commit().folders.values() for name in names
        }
        all_dirs = (
            f"data/{write_id}/{part}"
            for write_id in filesystem.list_names(self._spark, f"{self._folder}/data")
            for part in filesystem.list_names(
                self._spark, f"{self._folder}/data/{write_id}"
            )
        )
        return [f"{self._folder}/{name}" for name in all_dirs if name not in live_dirs]

    def _exchange(
        self, df: DataFrame, removed_dirs: set[str], batch_id: int | None
    ) -> None:
        previous = self._last_commit()
        if (
            batch_id is not None
            and previous.batch_id is not None
            and batch_id <= previous.batch_id
        ):
            return
        write_dir = f"data/{uuid.uuid4().hex}"
        with_partition_df = df.selectExpr(
            *self._no_rows.columns, f"{self._part} as part"
        )
        sorted_df = with_partition_df.hint("rebalance", "part").sortWithinPartitions(
            "part", *self._order
        )
        sorted_df.write.partitionBy("part").parquet(f"{self._folder}/{write_dir}")

        retained_dirs = {
            part: [name for name in names if name not in removed_dirs]
            for part, names in previous.folders.items()
        }
        live_dirs = {part: names for part, names in retained_dirs.items() if names}
        for name in filesystem.list_names(self._spark, f"{self._folder}/{write_dir}"):
            live_dirs.setdefault(name.removeprefix("part="), []).append(
                f"{write_dir}/{name}"
            )
        commit = _Commit(
            self._part,
            previous.version + 1,
            previous.batch_id if batch_id is None else batch_id,
            live_dirs,
        )
        filesystem.create_text(
            self._spark, self._commit_path(commit.version), json.dumps(asdict(commit))
        )
        self._commit = commit

    def _folders_of(self, parts: Collection[str]) -> list[str]:
        live_dirs = self._last_commit().folders
        return [name for part in parts for name in live_dirs.get(part, [])]

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        paths = [f"{self._folder}/{name}" for name in names]
        return (
            self._spark.read.schema(self._no_rows.schema).parquet(*paths)
            if paths
            else self._no_rows
        )

    def _folder_bytes(self, name: str) -> int:
        return filesystem.size(self._spark, f"{self._folder}/{name}")

    def _with_stored(self, df: DataFrame, parts: Collection[str]) -> DataFrame:
        return self.read(parts).union(df.select(*self._no_rows.columns))

    def _commit_path(self, version: int) -> str:
        return f"{self._folder}/commits/{version:010d}.json"

    def _last_commit(self) -> _Commit:
        if filesystem.exists(self._spark, self._commit_path(self._commit.version + 1)):
            name = filesystem.list_names(self._spark, f"{self._folder}/commits")[-1]
            self._commit = _Commit(
                **json.loads(
                    filesystem.read_text(self._spark, f"{self._folder}/commits/{name}")
                )
            )
        if self._commit.part != self._part:
            raise ValueError(
                f"{self._folder} is divided by {self._commit.part}, not by {self._part}"
            )
        return self._commit
