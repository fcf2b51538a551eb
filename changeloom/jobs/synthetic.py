"""Load tests on synthetic change logs. See ``plans.synthetic`` for the shape of the data."""

from pyspark.sql import DataFrame, SparkSession

from changeloom.model import TOPIC
from changeloom.operators.tables import drop_tombstones
from changeloom.plans import synthetic
from changeloom.plans.documents import DocumentOptions, person_documents
from changeloom.sinks.destination import BatchRun, Destination
from changeloom.sources.files import read_log

DOCUMENT_TARGET = "TESTJOINED"


def generate_change_logs(
    spark: SparkSession,
    destination: str | None = None,
    persons: int = synthetic.DEFAULT_PERSON_COUNT,
    seed: int | None = None,
) -> DataFrame:
    """Write encoded person, link and address logs for ``persons`` people, partitioned by topic."""
    encoded_df = synthetic.encode_topics(synthetic.generate_logs(spark, persons, seed))
    return Destination(spark, destination).publish("topics", encoded_df, [TOPIC])


def run_load_test(
    spark: SparkSession,
    destination: str | None = None,
    persons: int = synthetic.DEFAULT_PERSON_COUNT,
) -> DataFrame:
    """Generate logs for ``persons`` people, read them back and publish documents to TESTJOINED."""
    generated_logs = synthetic.generate_logs(spark, persons)
    options = DocumentOptions(address_fields=("street", "city", "other"))
    with BatchRun(spark, destination) as run:
        topics_df = run.publish(
            "topics", synthetic.encode_topics(generated_logs), [TOPIC]
        )
        nesting = person_documents(
            *synthetic.decode_topics(topics_df, generated_logs), options
        )
        return drop_tombstones(run.publish_nesting(DOCUMENT_TARGET, nesting))


def synthetic_change_logs(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Generate logs sized to match the real address log and return the records read back."""
    num_persons = synthetic.estimate_person_count(
        read_log(spark, data_dir, "address_log")
    )
    return synthetic.generated_records(
        generate_change_logs(spark, destination, num_persons)
    )


def synthetic_person_documents(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Run the load test on synthetic logs sized to match the real address log."""
    num_persons = synthetic.estimate_person_count(
        read_log(spark, data_dir, "address_log")
    )
    return run_load_test(spark, destination, num_persons)
