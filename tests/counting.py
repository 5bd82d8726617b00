"""Helper for counting how many times a job scans a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class RowCounter:
    """Counts the rows that Spark reads from DataFrames wrapped with ``watched``."""

    def __init__(self, spark: SparkSession):
        self._read = spark.sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._read.value

    def watched(self, df: DataFrame) -> DataFrame:
        accumulator = self._read

        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)
