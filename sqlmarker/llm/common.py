"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlmarker.session import fresh_work_path

# Texts differ in length by a factor of thousands, so rows alone do not bound a batch.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few megabytes at a time, where the session does not say otherwise."""
    for key, value in BATCH_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    This cuts the lineage: later steps, and tasks repeated after a lost
    executor, read the table instead of computing it again.
    """
    path = fresh_work_path(df.sparkSession, "text", name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_one_task(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Rows sorted by ``key`` and ``order``, with all rows of a key in one task, for functions that read them in turn.

    Spark leaves out a shuffle by ``key`` when the rows seem to be placed by it already, and may
    still change the joins below so that they are not.  A shuffle by its hash always takes place.
    """
    return df.repartition(F.xxhash64(key)).sortWithinPartitions(key, *order)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def file_bytes(path: str) -> bytes:
    """A vocabulary file, read once on the driver and shipped with the function that uses it."""
    with open(path, "rb") as file:
        return file.read()


class Memo(dict):
    """Results of a function by argument, emptied when full so that memory stays bounded."""

    def __init__(self, function, most: int = 400_000):
        super().__init__()
        self.function = function
        self.most = most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.function(key)
        return value
