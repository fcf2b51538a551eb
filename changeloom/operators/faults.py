"""Process the valid and invalid records of a decoded log in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when

from changeloom.functions.columns import struct_from_columns
from changeloom.model import KEY, REASON, TOPIC, VALUE
from changeloom.operators.joins import LogTable, table_from_log
from changeloom.operators.tables import select_invalid, record_id_columns

FAULT = "fault"
# No source uses this topic, so records assigned to it never match a source table.
FAULT_TOPIC = "/faults"


def with_error_details(
    decoded_df: DataFrame, evidence: Sequence[str] = (VALUE,)
) -> DataFrame:
    """Add a ``fault`` struct of quarantine details to each invalid record and rekey it by its id.

    The new key stops it from overwriting a valid record and deduplicates redeliveries.
    """
    is_invalid = col(REASON).isNotNull()
    error_columns = {
        FAULT: when(
            is_invalid,
            struct_from_columns(select_invalid(decoded_df, *evidence).columns),
        ),
        KEY: when(is_invalid, concat_ws("/", *record_id_columns(decoded_df))).otherwise(
            col(KEY)
        ),
        TOPIC: when(is_invalid, FAULT_TOPIC).otherwise(col(TOPIC)),
    }
    return decoded_df.withColumns(error_columns).drop(REASON)


def quarantine_table(beside: LogTable) -> LogTable:
    """Build a quarantine table from another table's ``with_error_details`` log and key columns."""
    log, error = beside.log, col(FAULT)
    details = [error[field].alias(field) for field in log.schema[FAULT].dataType.names]
    return table_from_log(
        log, "faults", details, lit(True), beside.scope, only=error.isNotNull()
    )
