"""Backfill change log history in one batch, then continue with streaming."""

import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from changeloom.operators.joins import union_updates, latest_entries, union_all
from changeloom.operators.nesting import Nesting
from changeloom.operators.tables import logged_before, logged_since
from changeloom.sinks.folders import Folder
from changeloom.sinks.tables import KeyedTable
from changeloom.sources.files import read_logs, stream_source
from changeloom.streaming.application import StreamRun
from changeloom.streaming.lists import sync_nesting

_FILE_HASH_EXPR = "xxhash64(_metadata.file_path)"


def sync_nesting_with_backfill(
    run: StreamRun,
    name: str,
    build_nesting: Callable[..., Nesting],
    data_dir: str,
    log_names: Sequence[str],
    cutover: datetime,
    page_size: int | None = None,
) -> KeyedTable:
    """Run ``sync_nesting`` with a batch backfill of existing log files, streaming only new ones.

    An application's first run reduces the existing files to the latest entry per key. Records
    logged before ``cutover`` initialize the output and state in one batch; the rest become the
    stream's first input. The stream skips exactly those files, so files that arrive later are
    processed regardless of their record timestamps. An interrupted backfill only replays some
    entries, which is idempotent.
    """
    spark = run.spark
    path = run.state_path(f"{name}/backfill")
    progress_dir = Folder(spark, path)
    entries_path = f"{path}/entries"

    def start_sync(stream_run: StreamRun) -> KeyedTable:
        file_hashes = json.loads(progress_dir.read("files.json"))
        is_new_file = (
            f"{_FILE_HASH_EXPR} NOT IN ({', '.join(f'{h}L' for h in file_hashes)})"
            if file_hashes
            else "true"
        )
        nesting = build_nesting(
            *(df.filter(is_new_file) for df in stream_run.logs(data_dir, *log_names))
        )
        backfill_df = stream_source(
            spark, entries_path, union_updates(*nesting.tables).schema
        )
        return sync_nesting(
            stream_run, name, nesting, page_size, further_updates=[backfill_df]
        )

    def stage_latest_entries(log_dfs: Sequence[DataFrame]) -> None:
        tables = build_nesting(*log_dfs).tables
        latest_entries(union_updates(*tables), *tables).write.parquet(
            entries_path, mode="append"
        )

    if not progress_dir.has("done"):
        log_dfs = read_logs(spark, data_dir, *log_names)
        if not progress_dir.has("files.json"):
            # Collects only one hash per file; Spark itself already tracks every file name.
            hashes_df = union_all(
                [df.selectExpr(f"{_FILE_HASH_EXPR} AS file") for df in log_dfs]
            ).distinct()
            progress_dir.create(
                "files.json", json.dumps([row.file for row in hashes_df.collect()])
            )
        stage_latest_entries([logged_before(df, cutover) for df in log_dfs])
        backfill_config = replace(
            run.application, interval=None, max_files_per_batch=None
        )
        with StreamRun(spark, run.path, backfill_config) as backfill_run:
            start_sync(backfill_run)
        stage_latest_entries([logged_since(df, cutover) for df in log_dfs])
        progress_dir.create("done", "")
    return start_sync(run)
