import os
import time

import pyarrow.parquet as pq
import pytest

from tallyworks.sources.snapshots import Snapshot
from tallyworks.sources.tables import ACCESS_LOG
from tests.builders import arrow_table
from tests.comparing import collect_sorted


class Inbox:
    """Test harness that manages the input and output directories of a file-source streaming job."""

    def __init__(self, spark, base_dir):
        self._spark = spark
        self._folder = base_dir / "inbox"
        self._folder.mkdir()
        self.output_dir = str(base_dir / "output")

    def deliver(self, rows, source=ACCESS_LOG, days_old=0):
        staging_path = self._folder / "_draft"
        pq.write_table(arrow_table(rows, source.schema), staging_path)
        os.utime(staging_path, (time.time() - days_old * 86400,) * 2)
        staging_path.rename(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )

    def start(self, job, source=ACCESS_LOG, **options):
        return job(
            source.watch(self._spark, str(self._folder)), self.output_dir, **options
        )

    def run(self, job, rows, source=ACCESS_LOG):
        self.deliver(rows, source)
        self.start(job, source).awaitTermination()

    def published(self, table_or_reader):
        """Return the sorted rows from a snapshot table or a job's reader function."""
        if callable(table_or_reader):
            return collect_sorted(table_or_reader(self._spark, self.output_dir))
        return collect_sorted(
            Snapshot(self._spark, self.output_dir).read(table_or_reader)
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path)
