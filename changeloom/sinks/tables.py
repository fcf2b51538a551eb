"""Parquet output tables with atomic commits.

Each write goes to a new directory, ``<path>/commit=<number>-<id>``, and becomes visible once a
commit file in ``<path>/_commits`` references it. Readers and interrupted jobs therefore see either
the old or the new version, never a partial write. Nothing is overwritten or deleted. A table
expects a single writer at a time; a write fails if a concurrent write commits first.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by
from pyspark.sql.types import StringType, StructType

from changeloom.functions.columns import struct_from_columns, quoted
from changeloom.model import REASON
from changeloom.operators.lookups import KeySet
from changeloom.operators.tables import drop_tombstones
from changeloom.sinks.folders import Folder

COMMIT = "commit"

_WRITE_OPTIONS = {
    "timeZone": "UTC",
    # Rows may contain large arrays. By default Parquet buffers 100 rows before checking their size.
    "parquet.page.size.row.check.min": "1",
}
_BUCKET = "_bucket"


def parquet_codec(compression: str | None) -> str | None:
    """Return the Parquet codec name, mapping LZ4 to the only variant other tools can read."""
    return "lz4_raw" if compression == "lz4" else compression


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: a snapshot followed by the change sets written since."""

    number: int
    parts: list[str]
    schema: dict
    keys: list[str]
    partition_by: list[str]
    token: str | None


class Table:
    """An output table that each run fully replaces. Can also read a ``KeyedTable``.

    A write may include an idempotency ``token``. If it matches the latest commit's token, the write
    is treated as a retry and skipped.
    """

    keys: Sequence[str] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._partition_by = list(partition_by)
        self._compression = parquet_codec(compression)
        self._folder = Folder(spark, path)
        self._known_commits = 0

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._commit_count() > 0

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit for ``version`` (1-based), defaulting to the latest."""
        version = version or self._commit_count()
        if not version:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return Commit(**json.loads(self._folder.read(_commit_file(version))))

    def has_applied(self, token: str | None) -> bool:
        """Return whether the latest commit has this idempotency token."""
        return token is not None and self.exists() and self.commit().token == token

    def replace(self, df: DataFrame, token: str | None = None) -> None:
        """Replace the table's contents with ``df``."""
        if not self.has_applied(token):
            version = self._commit_count() + 1
            self._commit(version, [self._write(version, df)], df.schema, token)

    def replace_sound(
        self,
        df: DataFrame,
        columns: Sequence[str],
        rejects: "Table",
        reject_columns: Sequence[str],
    ) -> None:
        """Replace this table with the valid rows and ``rejects`` with the rejected rows.

        Rows with a null rejection reason expose ``columns``; the rest expose ``reject_columns``.
        The input is computed once without caching: a single write partitions it by validity, and
        the rejected partition is then moved into ``rejects``.
        """
        version = self._commit_count() + 1
        rejects_version = rejects._commit_count() + 1
        flagged_df = df.withColumn("rejected", col(REASON).isNotNull())
        part = self._write(version, flagged_df, ["rejected"])
        rejected_dir = f"{COMMIT}={part}/rejected=true"
        rejected_parts = []
        if self._folder.has(rejected_dir):
            rejected_parts.append(_new_part_name(rejects_version))
            self._folder.move(
                rejected_dir, rejects._folder, f"{COMMIT}={rejected_parts[0]}"
            )
        rejects._commit(
            rejects_version, rejected_parts, df.select(*reject_columns).schema
        )
        self._commit(version, [part], df.select(*columns).schema)

    def read(self) -> DataFrame:
        """Read the latest version. Only the change sets since the last snapshot are aggregated."""
        latest = self.commit()
        snapshot_df = self._scan(latest, latest.parts[:1]).drop(COMMIT)
        if len(latest.parts) <= 1:
            return snapshot_df
        changes_df = self._scan(latest, latest.parts[1:])
        unchanged_df = snapshot_df.join(
            changes_df.select(latest.keys).distinct(), latest.keys, "left_anti"
        )
        return _latest_per_key(changes_df, latest.keys).unionByName(unchanged_df)

    def obsolete_folders(self) -> list[str]:
        """List superseded directories for a retention job to delete once no reader needs them."""
        latest = self.commit()
        old_parts = {
            part
            for version in range(1, latest.number)
            for part in self.commit(version).parts
        }
        return [self._part_path(part) for part in sorted(old_parts - set(latest.parts))]

    def _commit_count(self) -> int:
        # Commit numbers are contiguous, so an exponential search avoids listing the directory.
        count, step = self._known_commits, 1
        while step:
            if self._folder.has(_commit_file(count + step)):
                count, step = count + step, step * 2
            else:
                step //= 2
        self._known_commits = count
        return count

    def _part_path(self, part: str) -> str:
        return f"{self.path}/{COMMIT}={part}"

    def _write(
        self, version: int, df: DataFrame, extra_partition_by: Sequence[str] = ()
    ) -> str:
        part = _new_part_name(version)
        df.write.options(**_WRITE_OPTIONS).parquet(
            self._part_path(part),
            partitionBy=[*extra_partition_by, *self._partition_by],
            compression=self._compression,
        )
        return part

    def _commit(
        self,
        version: int,
        parts: list[str],
        schema: StructType,
        token: str | None = None,
    ) -> None:
        commit = Commit(
            version, parts, schema.jsonValue(), [*self.keys], self._partition_by, token
        )
        self._folder.create(_commit_file(version), json.dumps(asdict(commit)))

    def _scan(self, commit: Commit, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema).add(COMMIT, StringType())
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, timeZone="UTC"
        )
        df = reader.parquet(*map(self._part_path, parts)).selectExpr(
            *map(quoted, schema.names)
        )
        # Partition paths encode empty strings as null. Values are never null, so restore them.
        return df.fillna("", commit.partition_by) if commit.partition_by else df


class KeyedTable(Table):
    """A table with one row per key that supports upserts by writing only the changed rows.

    Like a compacted topic, it is both a table and a change feed. Every ``compact_after`` change
    sets are compacted into one, or merged into the snapshot once they reach a quarter of its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        compression: str | None = None,
        compact_after: int = 32,
    ):
        super().__init__(spark, path, partition_by, compression)
        self.keys = list(keys)
        self._compact_after = compact_after

    def upsert(self, df: DataFrame, token: str | None = None) -> None:
        """Insert or update rows by key. Keys in ``df`` must be non-null and unique."""
        if not self.exists():
            self.replace(df, token)
        elif not self.has_applied(token):
            latest = self.commit()
            if latest.keys != self.keys:
                raise ValueError(
                    f"{self.path} is keyed by {latest.keys} and has to be rebuilt"
                )
            # Change sets are read in one scan with the snapshot, so partitioning must match.
            self._partition_by = latest.partition_by
            parts = (
                self._compact(latest)
                if len(latest.parts) > self._compact_after
                else latest.parts
            )
            version = latest.number + 1
            self._commit(version, [*parts, self._write(version, df)], df.schema, token)

    def live(self) -> DataFrame:
        """Return the current rows, excluding keys whose latest row is a tombstone."""
        return drop_tombstones(self.read())

    def lookup(
        self, key_set: KeySet, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows matching ``key_set``, which may use a subset of the key columns.

        If ``columns`` is given, only the keys and those columns are selected. Rows are filtered
        before deduplication, so unmatched rows are never shuffled.
        """
        latest = self.commit()
        df = self._scan(latest, latest.parts)
        if columns is not None:
            df = df.select(*self.keys, *columns, COMMIT)
        df = key_set.restrict(
            df, [key for key in self.keys if key not in key_set.keys.columns]
        )
        return (
            _latest_per_key(df, self.keys) if len(latest.parts) > 1 else df.drop(COMMIT)
        )

    def last_change(self) -> DataFrame:
        """Return only the rows from the latest write."""
        return self.changes(after=self._commit_count() - 1).drop(COMMIT)

    def changes(self, after: int = 0) -> DataFrame:
        """Return the rows written after version ``after``. Sort by ``commit`` for write order."""
        latest = self.commit()
        commits = (
            self.commit(version) for version in range(after + 1, latest.number + 1)
        )
        return self._scan(latest, [commit.parts[-1] for commit in commits])

    def _compact(self, latest: Commit) -> list[str]:
        """Compact the change sets, keeping the latest row per key, including tombstones."""
        snapshot_size, *change_sizes = (
            self._folder.size(f"{COMMIT}={part}") for part in latest.parts
        )
        if 4 * sum(change_sizes) < snapshot_size:
            retained_parts = latest.parts[:1]
            df = _latest_per_key(self._scan(latest, latest.parts[1:]), self.keys)
        else:
            retained_parts, df = [], self.read()
        # Reuse the latest commit number so the compacted rows sort before the next commit.
        return [*retained_parts, self._write(latest.number, df)]


def _new_part_name(version: int) -> str:
    return f"{version:010d}-{uuid.uuid4().hex[:12]}"


def _commit_file(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    row_struct = struct_from_columns(name for name in df.columns if name != COMMIT)
    return (
        df.groupBy(*keys)
        .agg(max_by(row_struct, COMMIT).alias("newest"))
        .select("newest.*")
    )
