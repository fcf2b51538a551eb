"""Run a streaming job one batch of records at a time."""

from changeloom.sinks.tables import KeyedTable
from tests.support.logs import write_logs


class StreamRunner:
    """Reruns a streaming job after each batch of input records."""

    def __init__(self, spark, base_dir, job, name):
        self.spark = spark
        self.job = job
        self.out = str(base_dir / "out")
        self.data_dir = base_dir / "logs"
        self.output = KeyedTable(spark, f"{self.out}/{name}", ["record_key"])

    def deliver(self, **logs):
        """Write the records to the input logs, run the job and return the rows it publishes."""
        self.job(self.spark, write_logs(self.data_dir, **logs), self.out)
        return self.output.last_change()
