"""Join addresses with their links and geocodes. All three logs are keyed by address."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, lit, pmod, size, xxhash64

from changeloom.functions.arrays import empty_if_null
from changeloom.model import KEY, is_event, is_upsert, payload_columns
from changeloom.operators.joins import (
    KeyJoin,
    inner_join,
    left_join,
    nest_single,
    single_table,
    table_from_log,
)
from changeloom.operators.nesting import ChildList, Nesting, group_children_by
from changeloom.operators.tables import drop_null_keys, live_rows

OWNER = "personid"
LISTED_FIELDS = (
    "address_type",
    "street",
    "house_number",
    "zipcode",
    "city",
    "modified_by",
)
SHORT_FIELDS = ("address_type", "street", "city")

_COORDINATES = ("zipcode", "latitude", "longitude")


def join_links_to_addresses(
    links: DataFrame,
    addresses: DataFrame,
    fields: Sequence[str] | None = None,
    apply_deletes: bool = True,
    scope: Sequence[str] = (),
) -> KeyJoin:
    """Inner join links to addresses on the key; the link takes precedence for shared columns.

    Only the owner and ``fields`` (all by default) are read. Without ``apply_deletes``, a DELETE is
    treated as a regular row, and only tombstones and transaction markers remove rows.
    """

    def get_required_columns(log: DataFrame) -> list[str]:
        names = payload_columns(log, scope)
        return (
            names
            if fields is None
            else [name for name in names if name in (OWNER, *fields)]
        )

    is_live = is_upsert() if apply_deletes else is_event()
    link_columns = get_required_columns(links)
    address_columns = [
        name for name in get_required_columns(addresses) if name not in link_columns
    ]
    return inner_join(
        table_from_log(links, "link", link_columns, is_live, scope),
        table_from_log(addresses, "address", address_columns, is_live, scope),
    )


def merged_records(links: DataFrame, addresses: DataFrame) -> KeyJoin:
    """Join live links and addresses, keeping the later of their two source timestamps."""
    link = table_from_log(links, "link", [*payload_columns(links), "changed_at"])
    address = table_from_log(
        addresses, "address", [*payload_columns(addresses), "changed_at"]
    )
    columns = dict(inner_join(link, address).columns)
    del columns["changed_at"]
    changed_at = greatest(link["changed_at"], address["changed_at"])
    return KeyJoin([link, address], [], {**columns, "changed_at": changed_at})


def lists_with_counts(child_list: ChildList, count_column: str) -> Nesting:
    """Return each owner's list and its size; a list with no members left is an empty array."""
    members = empty_if_null(col(child_list.name))
    columns = {count_column: size(members).cast("bigint"), child_list.name: members}
    return Nesting(None, [child_list], columns)


def address_lists(
    links: DataFrame,
    addresses: DataFrame,
    fields: Sequence[str] = LISTED_FIELDS,
    scope: Sequence[str] = (),
) -> Nesting:
    """Group live link-address pairs by owner, whether or not that person exists."""
    pairs = join_links_to_addresses(links, addresses, fields, scope=scope)
    return lists_with_counts(
        group_children_by("addresses", pairs, OWNER, fields), "address_count"
    )


def address_list_shards(links: DataFrame, addresses: DataFrame, shards: int) -> Nesting:
    """Build ``address_lists`` with each list sharded by the hash of the address key.

    Unlike pages, which shift when an earlier member is added or removed, shards are stable.
    """
    if shards < 1:
        raise ValueError("a list has at least one shard")
    shard = pmod(xxhash64(KEY), lit(shards)).cast("int")
    sharded_logs = (log.withColumn("shard", shard) for log in (links, addresses))
    return address_lists(*sharded_logs, scope=["shard"])


def zipcode_lists(addresses: DataFrame) -> Nesting:
    """Group live addresses by zip code."""
    fields = ["street", "house_number", "city"]
    table = single_table(table_from_log(addresses, "address", ["zipcode", *fields]))
    return lists_with_counts(
        group_children_by("addresses", table, "zipcode", fields), "address_count"
    )


def link_lists(links: DataFrame) -> Nesting:
    """List the live links of every owner referenced by any upsert, even a superseded one."""
    table = single_table(table_from_log(links, "link", [OWNER, "address_type"]))
    nesting = lists_with_counts(
        group_children_by("links", table, OWNER, ["address_type"]), "link_count"
    )
    # Re-keyed by owner, the upserts form a table whose rows are never deleted.
    upserts_by_owner = (
        drop_null_keys(links).filter(is_upsert()).withColumn(KEY, col(OWNER))
    )
    return Nesting(
        table_from_log(upserts_by_owner, "named", [OWNER]),
        nesting.lists,
        nesting.columns,
    )


def geocoded_addresses(addresses: DataFrame, geocodes: DataFrame) -> KeyJoin:
    """Left join addresses to geocodes; a matching geocode takes precedence for shared columns."""
    fields = ["street", "house_number", "city", "zipcode", "latitude"]
    address = table_from_log(addresses, "address", fields)
    geocode = table_from_log(geocodes, "geocode", _COORDINATES)
    joined = left_join(address, geocode, prefer="right")
    return KeyJoin([address], [geocode], {"matched": geocode.present, **joined.columns})


def nested_geocodes(addresses: DataFrame, geocodes: DataFrame) -> KeyJoin:
    """Return each address with its geocode as a nested record.

    Only geocodes have a latitude and only addresses have an addressid, so those columns identify
    misrouted records. One in the address log is dropped; one in the geocode log replaces the address.
    """
    is_valid_address = is_upsert() & col("latitude").isNull()
    address = table_from_log(
        addresses, "address", ["addressid", "street", "zipcode"], is_valid_address
    )
    geocode = table_from_log(geocodes, "geocode", ["addressid", *_COORDINATES])
    return nest_single(address, geocode, _COORDINATES, geocode["addressid"].isNotNull())


def count_misrouted(addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Count the live rows in each log that belong in the other log."""

    def count_for_log(
        log_name: str, log: DataFrame, indicator_column: str
    ) -> DataFrame:
        count_df = live_rows(log, indicator_column).agg(
            count(indicator_column).alias("misrouted")
        )
        return count_df.select(lit(log_name).alias("log_name"), "misrouted")

    return count_for_log("address_log", addresses, "latitude").unionByName(
        count_for_log("geocode_log", geocodes, "addressid")
    )
