"""Running streaming queries to completion with durable progress.

Every streaming job here keeps its progress in a checkpoint folder: offsets of
the files already read, committed batches and the aggregation state. A job
stopped at any point resumes from the last committed batch when started again
with the same checkpoint, so no input is lost or counted twice.

Keyed aggregations run in ``update`` mode: each micro-batch emits only the keys
whose value changed. :func:`run_keyed_updates` writes those rows under a
``batch_id=N`` partition of the output folder, replacing that partition if a
batch is replayed after a failure (a replayed batch has the same input, so the
rewrite is idempotent). :func:`read_latest` reads the current table back: for
every key, the rows of its latest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchstats.sources.files import exists


def run_keyed_updates(
    updates: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    query_name: str | None = None,
) -> None:
    """Run a streaming aggregation in update mode until all available input is
    processed, writing each batch's changed rows (after ``transform``, a batch
    function such as a join with a static table) to ``out_dir/batch_id=N``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        rows.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch_id={batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()


def read_latest(spark: SparkSession, out_dir: str, key: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current state of a keyed update table: all rows of each key's latest
    batch. The latest batch per key is an aggregate joined back on the key, so
    no key's history is collected into one task. Before any batch has been
    written the table is empty."""
    if not exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    written = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(
        out_dir
    )
    latest = written.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    current = written.join(latest, on=[*key, "batch_id"], how="left_semi")
    return current.select(*[f.name for f in schema.fields])


def run_append(rows: DataFrame, out_dir: str, checkpoint_dir: str, query_name: str | None = None) -> None:
    """Run a stateless stream into Parquet files with Spark's file sink, which
    commits each batch exactly once through its metadata log."""
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()
