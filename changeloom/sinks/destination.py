"""The root directory for a job's output tables."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from changeloom.model import REASON, VALUE
from changeloom.operators.faults import quarantine_table, with_error_details
from changeloom.operators.nesting import Nesting
from changeloom.operators.reuse import cached, new_scratch_path
from changeloom.operators.tables import select_invalid, filter_valid
from changeloom.sinks.background import background_writes
from changeloom.sinks.tables import KeyedTable, Table

# Side outputs for well-formed rows excluded from the result and for unusable records, respectively.
REJECTED = "set_aside"
QUARANTINE = "quarantine"

_log = logging.getLogger(__name__)


class Destination:
    """Named tables under one path, or under a new scratch directory if no path is given."""

    def __init__(
        self, spark: SparkSession, path: str | None, compression: str | None = None
    ):
        self.spark = spark
        self.path = path or new_scratch_path(spark)
        self._compression = compression

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return the named output table."""
        return Table(self.spark, f"{self.path}/{name}", partition_by, self._compression)

    def keyed_table(
        self, name: str, keys: Sequence[str], partition_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return the named output table, with one row per key."""
        return KeyedTable(
            self.spark, f"{self.path}/{name}", keys, partition_by, self._compression
        )

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an output table and read it back."""
        table = self.table(name, partition_by)
        table.replace(df)
        return table.read()

    def publish_sound(
        self,
        name: str,
        records: DataFrame,
        partition_by: Sequence[str] = (),
        without: Sequence[str] = (),
        evidence: Sequence[str] = (VALUE,),
    ) -> DataFrame:
        """Publish valid records and quarantine invalid ones in a single pass.

        ``evidence`` lists the diagnostic columns stored with quarantined records. ``without`` lists
        the diagnostic columns to drop from the main output.
        """
        table = self.table(name, partition_by)
        output_columns = [
            column for column in records.columns if column not in (REASON, *without)
        ]
        quarantine_columns = select_invalid(records, *evidence).columns
        table.replace_sound(
            records, output_columns, self.table(QUARANTINE), quarantine_columns
        )
        return table.read()


class BatchRun(Destination):
    """A destination that writes its side outputs in the background.

    Exiting the ``with`` block waits for those writes and unpersists the DataFrames cached for them.
    """

    def __enter__(self) -> Self:
        self._stack = ExitStack()
        self._caches = self._stack.enter_context(ExitStack())
        self._start = self._stack.enter_context(background_writes(self.spark))
        return self

    def __exit__(self, *exc_info: object) -> bool:
        return self._stack.__exit__(*exc_info)

    def report(self, name: str, df: DataFrame) -> Future[DataFrame]:
        """Publish a side output in the background and log its row count when done."""

        def write() -> DataFrame:
            published = self.publish(name, df)
            _log.info("%d rows in %s/%s", published.count(), self.path, name)
            return published

        return self._start(write)

    def quarantine(
        self, records: DataFrame, evidence: Sequence[str] = (VALUE,)
    ) -> DataFrame:
        """Quarantine invalid records and return the valid ones, computing the input only once."""
        records = self._caches.enter_context(cached(records))
        self.report(QUARANTINE, select_invalid(records, *evidence))
        return filter_valid(records)

    def assemble(self, nesting: Nesting, page_size: int | None = None) -> DataFrame:
        """Return a nesting's rows, including tombstones. Rejected children go to a side output."""
        children = [
            self._caches.enter_context(cached(child_df))
            for child_df in nesting.children()
        ]
        self.report(REJECTED, nesting.set_aside(children))
        members = [filter_valid(child_df) for child_df in children]
        return nesting.assemble(nesting.parents(), members, page_size=page_size)

    def publish_nesting(
        self, name: str, nesting: Nesting, page_size: int | None = None
    ) -> DataFrame:
        """Assemble a nesting and publish it, partitioned by its scope columns."""
        return self.publish(name, self.assemble(nesting, page_size), nesting.scope)

    def publish_decoded_nesting(
        self,
        name: str,
        decoded: DataFrame,
        build_nesting: Callable[[DataFrame], Nesting],
        page_size: int | None = None,
    ) -> DataFrame:
        """Like ``publish_nesting``, for a nesting whose tables all read from one decoded log.

        A single aggregation joins all tables and finds the invalid records, which are quarantined.
        """
        nesting = build_nesting(with_error_details(decoded))
        errors = quarantine_table(beside=nesting.tables[0])
        joined = self._caches.enter_context(cached(nesting.joined(errors)))
        self.report(
            QUARANTINE, joined.filter(errors.present).select(f"{errors.name}.*")
        )
        children = nesting.children(joined)
        self.report(REJECTED, nesting.set_aside(children))
        members = [filter_valid(child_df) for child_df in children]
        result = nesting.assemble(nesting.parents(joined), members, page_size=page_size)
        return self.publish(name, result, nesting.scope)
