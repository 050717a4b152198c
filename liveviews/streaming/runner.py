"""Running a ``foreachBatch`` job over a folder of table files.

Every job reads one input table as a stream of Parquet files (any grouping,
any order), keeps its progress in a checkpoint folder and its tables in a
:class:`BatchStore`, both below the job's state folder. ``availableNow``
processes whatever has landed and stops; running the job again later resumes
where it stopped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from liveviews.schemas import TABLES
from liveviews.sources.store import committed_versions, read_latest, table_root, write_version
from liveviews.sources.tables import read_table_stream
from liveviews.streaming.batch_store import BatchStore

REPORT_SCHEMA = T.StructType(
    [T.StructField("view_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)

BatchFn = Callable[[BatchStore, DataFrame, int], None]


def job_root(spark: SparkSession, job: str, input_path: str, target_dir: str | None = None) -> str:
    """State folder of a streaming job over one input, in the current generation.

    A full refresh starts a new generation, after which streams start over
    from their inputs instead of resuming old progress.
    """
    generations = table_root(spark, target_dir, "generations")
    versions = committed_versions(spark, generations)
    generation = versions[-1] if versions else "v=initial"
    source = hashlib.sha1(input_path.encode()).hexdigest()[:12]
    return f"{table_root(spark, target_dir, 'streams')}/{job}-{source}/{generation}"


def run_until_caught_up(
    spark: SparkSession,
    input_path: str,
    table: str,
    root: str,
    process: BatchFn,
    max_files_per_trigger: int | None = None,
    history: bool = False,
) -> BatchStore:
    """Process every file now under ``input_path``; returns the job's store.

    With ``history``, the files of the first run are read as one table instead,
    and the stream carries on with the others. The list of these files is stored
    before any is read, and the stream skips exactly them, so a file that lands
    meanwhile is neither lost nor read twice, also if the first run dies."""
    store = BatchStore(spark, f"{root}/state")
    stream = read_table_stream(spark, input_path, table, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if history:  # the table was batch 0
            batch_id += 1
        if batch_id <= store.last_batch:
            return
        batch = batch.persist()
        try:
            process(store, batch, batch_id)
            store.commit(batch_id)
        finally:
            store.release()
            batch.unpersist()

    if history:
        files = recorded_files(spark, input_path, table, f"{root}/history")
        if files:
            stream = stream.filter(~F.col("_metadata.file_path").isin(files))
        if store.last_batch < 0:
            handle(spark.read.schema(TABLES[table]).parquet(*files) if files else spark.createDataFrame([], TABLES[table]), -1)

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def recorded_files(spark: SparkSession, input_path: str, table: str, list_path: str) -> list[str]:
    """The files under ``input_path`` at the time of the first call, which stores
    their list at ``list_path``."""
    known = read_latest(spark, list_path, "file string")
    if known is None:
        try:
            found = spark.read.schema(TABLES[table]).parquet(input_path).select(F.col("_metadata.file_path").alias("file")).distinct()
            write_version(found, list_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            write_version(spark.createDataFrame([], "file string"), list_path)
        known = read_latest(spark, list_path, "file string")
    return [row.file for row in known.collect()]


def view_counts(spark: SparkSession, store: BatchStore, views: list[str]) -> DataFrame:
    counts = []
    for name in views:
        df = store.read(name)
        counts.append((name, df.count() if df is not None else 0))
    return spark.createDataFrame(counts, REPORT_SCHEMA)


def table_files(source_dir: str, table: str) -> str:
    """Glob matching the files of one table in a source folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet*"
