"""Intermediate results written once as Parquet in the shared folder.

A staged table cuts lineage: a lost executor re-reads files that every machine
can see, and a table used by several later steps is computed once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ledgerline.session import fresh_dir

ROWS_PER_FILE = 50_000


class StagedTable:
    """One written result; ``drop`` removes the files that this object wrote.

    With ``by``, rows lie apart by that column, in files of at most ``ROWS_PER_FILE``
    rows: a reader of one value reads only its rows, in as many tasks as they are worth.
    ``within`` names another shared folder to write below.
    """

    def __init__(self, rows: DataFrame, label: str, by: str | None = None, within: str | None = None) -> None:
        self._spark = rows.sparkSession
        self.path = f"{within.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}" if within else fresh_dir(self._spark, label)
        writer = rows.write.partitionBy(by).option("maxRecordsPerFile", str(ROWS_PER_FILE)) if by else rows.write
        writer.parquet(self.path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self.path)

    def drop(self) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` below the shared folder and return the written table."""
    return StagedTable(rows, label).rows
