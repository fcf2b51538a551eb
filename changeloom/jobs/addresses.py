"""Jobs that join links, addresses and geocodes and aggregate them into lists by owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, struct

from changeloom.functions.json_text import to_json
from changeloom.model import ACTION, KEY, VALUE
from changeloom.operators.tables import drop_tombstones
from changeloom.plans import addresses
from changeloom.plans.addresses import OWNER, SHORT_FIELDS
from changeloom.sinks.destination import BatchRun
from changeloom.sources.files import read_log, read_logs
from changeloom.streaming.application import StreamConfig, StreamRun
from changeloom.streaming.lists import sync_nesting
from changeloom.streaming.tables import sync_join

_PAIR_SOURCES = ("person_address_log", "address_log")
_GEOCODE_SOURCES = ("address_log", "geocode_log")


def join_links_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live links and addresses on the record key, taking shared columns from the link."""
    return addresses.merged_records(*read_logs(spark, data_dir, *_PAIR_SOURCES)).rows()


def join_links_addresses_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally join links and addresses, retracting a pair when either side is deleted.

    The two sides may arrive in any order, with unbounded delay. A retracted pair is emitted again
    when its missing side is restored.
    """
    with StreamRun(spark, destination, application) as run:
        pairs = addresses.join_links_to_addresses(*run.logs(data_dir, *_PAIR_SOURCES))
        output = sync_join(run, "pairs", pairs)
    return output.live()


def merge_address_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join addresses with geocodes, giving geocode values precedence."""
    return addresses.geocoded_addresses(
        *read_logs(spark, data_dir, *_GEOCODE_SOURCES)
    ).rows()


def nest_geocode(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Nest each address's geocode as a sub-record, checking for records sent to the wrong log.

    The misrouted record count for each log is written to ``misrouted``.
    """
    logs = read_logs(spark, data_dir, *_GEOCODE_SOURCES)
    with BatchRun(spark, destination) as run:
        run.report("misrouted", addresses.count_misrouted(*logs))
        return run.publish("addresses", addresses.nested_geocodes(*logs).rows())


def nest_geocode_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
) -> DataFrame:
    """Incrementally update addresses with their nested geocodes.

    An address is republished when its geocode is inserted, updated or deleted. A tombstone is
    emitted when the address is deleted or its latest record is misrouted.
    """
    with StreamRun(spark, destination, application) as run:
        nested = addresses.nested_geocodes(*run.logs(data_dir, *_GEOCODE_SOURCES))
        output = sync_join(run, "addresses", nested)
    return output.live()


def address_lists(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Publish one list of joined link-address pairs per owner, rejecting pairs with no owner."""
    nesting = addresses.address_lists(*read_logs(spark, data_dir, *_PAIR_SOURCES))
    with BatchRun(spark, destination) as run:
        published = run.publish_nesting("lists", nesting, page_size)
    return drop_tombstones(published).withColumnRenamed(KEY, OWNER)


def address_lists_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
    page_size: int | None = None,
) -> DataFrame:
    """Incrementally update each owner's list of link-address pairs and return non-empty lists.

    When a link changes owner, both owners' lists are published, even if one is now empty.
    """
    with StreamRun(spark, destination, application) as run:
        nesting = addresses.address_lists(*run.logs(data_dir, *_PAIR_SOURCES))
        output = sync_nesting(run, "lists", nesting, page_size)
    return output.live().filter("address_count > 0").withColumnRenamed(KEY, OWNER)


def address_list_shards_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
    shards: int = 4096,
) -> DataFrame:
    """Incrementally update sharded address lists, for lists too large to republish on each change.

    An address always maps to the same shard of its owner's list, so a change republishes only that
    shard. The union of the shards is the full list. The shard count is fixed per application.
    """
    with StreamRun(spark, destination, application) as run:
        nesting = addresses.address_list_shards(
            *run.logs(data_dir, *_PAIR_SOURCES), shards
        )
        # Partitioning by shard would make every task write thousands of small files per batch.
        output = sync_nesting(run, "shards", nesting, partition_by=())
    non_empty = output.live().filter("address_count > 0")
    return non_empty.select(
        col(KEY).alias(OWNER), "shard", "address_count", "addresses"
    )


def addresses_by_zipcode(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Publish one list of live addresses per zip code, rejecting addresses with no zip code."""
    nesting = addresses.zipcode_lists(read_log(spark, data_dir, "address_log"))
    with BatchRun(spark, destination) as run:
        published = run.publish_nesting("lists", nesting, page_size)
    return drop_tombstones(published).withColumnRenamed(KEY, "zipcode")


def link_lists_stream(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    application: StreamConfig = StreamConfig(),
    page_size: int | None = None,
) -> DataFrame:
    """Maintain a link list for every person ever referenced by a link, retaining empty lists."""
    with StreamRun(spark, destination, application) as run:
        nesting = addresses.link_lists(*run.logs(data_dir, "person_address_log"))
        output = sync_nesting(run, "lists", nesting, page_size)
    return output.live().drop(ACTION).withColumnRenamed(KEY, OWNER)


def address_list_pages(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    page_size: int = 10,
) -> DataFrame:
    """Publish paginated address lists to avoid oversized records.

    Each page is one JSON value keyed by ``<personid>/<page>``. Lists are never truncated.
    """
    nesting = addresses.address_lists(
        *read_logs(spark, data_dir, *_PAIR_SOURCES), SHORT_FIELDS
    )
    with BatchRun(spark, destination) as run:
        pages = run.assemble(nesting, page_size).selectExpr(
            f"{KEY} AS {OWNER}",
            "page",
            "page_count",
            "total_members AS address_count",
            "addresses",
        )
        value = to_json(struct(pages.columns)).cast("binary")
        keyed_pages = pages.withColumns(
            {KEY: concat_ws("/", OWNER, "page"), VALUE: value}
        )
        return run.publish("pages", keyed_pages).select(pages.columns)
