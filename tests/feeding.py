"""Test harness for streaming jobs."""

import pyarrow.parquet as pq

from scoreloom.sources.tables import read_table_stream
from tests.samples import make_arrow_table


class StreamingJobHarness:
    """Sends batches of rows to a streaming job, restarting it from its stored state for each batch."""

    def __init__(self, spark, folder, kind, **options):
        self.spark = spark
        self.folder = folder
        self.kind = kind
        self.options = options
        self.deliveries, self.query = 0, None

    def job(self):
        return self.kind(self.spark, str(self.folder / "store"), **self.options)

    def send(self, *tables):
        self.deliveries += 1
        for name, rows in zip(self.kind.inputs, tables):
            (self.folder / name).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows),
                self.folder / name / f"{self.deliveries}.parquet",
            )
        job = self.job()
        self.query = job.start(
            *(
                read_table_stream(self.spark, str(self.folder / name), name)
                for name in job.inputs
            )
        )
        self.query.awaitTermination()
        return job
