"""CSV and text files: scans, sinks and the job working area.

CSV is written and read with the same options, chosen so that a text value
comes back exactly as it went out: leading and trailing blanks are kept,
quotes are doubled (RFC 4180), values with line breaks are quoted and read with
``multiLine``, NULL is an empty field and the empty string is ``""``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# NULL is written as an empty unquoted field and the empty string as a quoted
# empty field. Reading back, the empty unquoted field arrives as this marker (a
# text no real value holds), so NULL and "" stay apart instead of both
# becoming NULL.
_READ_NULL_MARKER = "\u0000\u0001null\u0001\u0000"


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Every file a job writes on its own account (report folders, stream
    checkpoints, lineage cuts) goes below it, so it is visible to all executors
    and survives the loss of any one of them. The configured folder is used as
    is, so a later application finds the stream progress of an earlier one;
    only when the folder was set at run time (``setCheckpointDir``, which adds
    a per-application subfolder) is that folder used.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A location below :func:`work_root` reserved for this library."""
    return "/".join([work_root(spark).rstrip("/"), "matchstats", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused location below :func:`work_root` for one run."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def stored(df: DataFrame, *parts: str) -> DataFrame:
    """Write a table to a new place below :func:`work_root` and read it back. Later steps
    reuse it and the lineage ends there, as with a checkpoint, but Parquet takes a
    fraction of the disk."""
    path = fresh_path(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def input_id(spark: SparkSession, data_dir: str) -> str:
    """A short name for an input folder: the same however the folder is written and
    from wherever the job starts, and another one for every other folder."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hashlib.sha1(fs.makeQualified(jpath).toString().encode()).hexdigest()[:16]


def replace_output(df: DataFrame, root: str, name: str, form: str = "parquet", **options: str) -> str:
    """Write ``df`` to the folder ``root/output=<name>``, in place of what it held, and
    return that folder.

    The new files are written beside the old ones, which Spark's commit then replaces,
    so a write that fails leaves the old output as it was. Other outputs below ``root``
    stay. A DataFrame read from the folder earlier has to be read again."""
    path, rows = f"{root}/output={name}", Observation()
    written = df.observe(rows, F.count(F.lit(1)).alias("n")).withColumn("output", F.lit(name))
    written.write.partitionBy("output").mode("overwrite").options(**options, partitionOverwriteMode="dynamic").format(form).save(root)
    if not rows.get["n"]:  # without rows there was nothing to take the place of the old files
        df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").options(**options).format(form).save(path)
    return path


def scan_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True
) -> DataFrame:
    """Read CSV files with a header. With ``multi_line`` off, values must not hold
    line breaks, and large files are read in splits. Without a schema every column is text and
    named by the header; with one, columns are matched by header name."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line).option("nullValue", _READ_NULL_MARKER)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def read_exports(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """``columns`` of the CSV files at ``path`` as text, each file by its own header:
    files may list their columns in different orders and have others besides.

    Spark names the columns of all files after one of them, so the files are read
    without names, and each row meets the header of its file, the line that holds all
    of ``columns``. Values must not hold line breaks.
    """
    file, options = F.col("_metadata.file_path").alias("file"), {**CSV_OPTIONS, "header": "false", "nullValue": _READ_NULL_MARKER}
    names = F.split(F.regexp_replace("value", '["\r]', ""), ",")
    headers = spark.read.text(path).select(file, names.alias("names"))
    for column in columns:
        headers = headers.where(F.array_contains("names", column))
    headers = headers.distinct().checkpoint()
    width = headers.agg(F.max(F.size("names"))).first()[0]
    if width is None:
        raise ValueError(f"no file at {path} has a header with {', '.join(columns)}")
    rows = spark.read.options(**options).schema(", ".join(f"_c{i} string" for i in range(width))).csv(path)
    # There is one header for each file; without the hint all rows of a file would be
    # sent to the task that has its header.
    found = rows.select(F.array("*").alias("values"), file).join(F.broadcast(headers), "file")
    found = found.where(~F.slice("values", F.lit(1), F.size("names")).eqNullSafe(F.col("names")))
    return found.select(*(F.get("values", F.array_position("names", F.lit(c)).cast("int") - 1).alias(c) for c in columns))


def sink_csv(df: DataFrame, path: str, **options: str) -> None:
    """Replace the folder at ``path`` with the rows of ``df`` as CSV with a header.
    ``options`` are further options of Spark's CSV writer, such as ``compression``.

    The write is a Spark job with a commit protocol: a task lost mid-way is
    retried, and a rerun after a failure leaves exactly one copy.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS, **options).option("nullValue", "").csv(path)


def publish_csv(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as the CSV folder ``name`` below ``root``, replacing it, and return
    the published rows read back with the same schema, so later steps reuse the written
    result instead of recomputing the whole plan."""
    return scan_csv(df.sparkSession, replace_output(df, root, name, "csv", **CSV_OPTIONS, nullValue=""), df.schema)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system API (any scheme)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, through Hadoop's file system API (any scheme)."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


__all__ = [
    "CSV_OPTIONS",
    "exists",
    "fresh_path",
    "input_id",
    "is_folder",
    "publish_csv",
    "read_exports",
    "replace_output",
    "scan_csv",
    "sink_csv",
    "work_path",
    "work_root",
]
