"""Build, parse and validate topic names.

Tables replicated from a database use ``REPLICATION-<tenant>-<deployment>-<name>``, and tables
derived by a job use ``<tenant>-<deployment>-<name>``. Only ``<name>`` may contain hyphens.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, get, lit, split, substr, when

REPLICATION_PREFIX = "REPLICATION-"

REPLICATION = "replication"
INTERNAL = "internal"

# A record key identifies a row only within its tenant and deployment.
SCOPE = ("tenant", "deployment")
TOPIC_PARTS = ("kind", *SCOPE, "name")


def internal_topic(tenant: str, deployment: str, name: str) -> str:
    """Return the topic name for a derived table."""
    if not (tenant and deployment and name) or "-" in tenant + deployment:
        raise ValueError(
            "a topic name has three non-empty parts, and hyphens only in the last"
        )
    return f"{tenant}-{deployment}-{name}"


def replication_topic(tenant: str, deployment: str, name: str) -> str:
    """Return the topic name for a replicated table."""
    return REPLICATION_PREFIX + internal_topic(tenant, deployment, name)


def scoped_topic(name: Column | str) -> Column:
    """Build the internal topic name from each row's tenant and deployment columns."""
    return concat_ws("-", *SCOPE, lit(name))


def parse_topic(topic: Column) -> dict[str, Column]:
    """Split a topic into kind, tenant, deployment and name.

    The topic must satisfy ``is_valid_topic_name``.
    """
    parts = split(_strip_replication_prefix(topic), "-", 3)
    kind = when(topic.startswith(REPLICATION_PREFIX), REPLICATION).otherwise(INTERNAL)
    return dict(zip(TOPIC_PARTS, [kind, *(get(parts, index) for index in range(3))]))


def is_valid_topic_name(topic: Column) -> Column:
    """Check whether the topic follows the replication or internal naming convention."""
    return _strip_replication_prefix(topic).rlike(r"(?s)\A[^-]+-[^-]+-.")


def is_replica_of(topic: Column, *names: str) -> Column:
    """Check whether the topic replicates one of the given tables, in any tenant and deployment."""
    name_matches = parse_topic(topic)["name"].isin(*names)
    return (
        topic.startswith(REPLICATION_PREFIX) & is_valid_topic_name(topic) & name_matches
    )


def is_internal(topic: Column, *names: str) -> Column:
    """Check whether the topic is one of the given derived tables, in any tenant and deployment."""
    name_matches = parse_topic(topic)["name"].isin(*names)
    return (
        ~topic.startswith(REPLICATION_PREFIX)
        & is_valid_topic_name(topic)
        & name_matches
    )


def _strip_replication_prefix(topic: Column) -> Column:
    stripped = substr(topic, lit(len(REPLICATION_PREFIX) + 1))
    return when(topic.startswith(REPLICATION_PREFIX), stripped).otherwise(topic)
