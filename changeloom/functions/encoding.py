"""Encode schemaless rows in the envelope format read by ``decoding``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    map_entries,
    transform,
    unix_millis,
    when,
)

from changeloom.functions.cells import cell_json
from changeloom.functions.decoding import sub_record_json
from changeloom.functions.json_text import (
    json_array,
    json_member,
    json_object,
    json_string,
)


def encode_cells(
    header: Column,
    cells: Column,
    nested: Column | None = None,
    depth: int | None = None,
    **sub_lists: Column,
) -> Column:
    """Encode a row of cells as a JSON envelope, pretty-printed at ``depth`` if given.

    ``header`` is a struct with ``changed_at``, ``op`` and ``primary_keys``. Sub-records come from
    either ``nested``, as produced by decoding, or ``sub_lists``, which are arrays of encoded
    envelopes. Null arrays in ``sub_lists`` are omitted.
    """

    def encode_cell(cell: Column) -> Column:
        tag = json_string(cell["type"])
        value = cell_json(cell)
        return concat(lit('{"Type":'), tag, lit(',"Value":'), value, lit("}"))

    def encode_map(mapping: Column, to_json) -> Column:
        entries = map_entries(mapping)
        encoded = transform(
            entries, lambda entry: json_member(entry["key"], to_json(entry["value"]))
        )
        return json_object(encoded, None if depth is None else lit(depth + 1))

    members = {
        "Timestamp": unix_millis(header["changed_at"]).cast("string"),
        "Operation": when(header["op"].isNotNull(), json_string(header["op"])),
        "PrimaryKeys": F.to_json(header["primary_keys"]),
        "Columns": encode_map(cells, encode_cell),
    }
    if nested is not None:
        members["SubMessage"] = encode_map(nested["singles"], sub_record_json)
        members["SubMessages"] = sub_record_json(
            encode_map(nested["lists"], json_array)
        )
    elif sub_lists:
        lists = (
            json_member(name, json_array(envelopes))
            for name, envelopes in sub_lists.items()
        )
        members["SubMessages"] = json_object(array(*lists))
    encoded = array(*(json_member(name, text) for name, text in members.items()))
    return json_object(encoded, None if depth is None else lit(depth))
