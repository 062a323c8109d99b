"""File-stream sources with explicit schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType, fmt: str = "parquet",
                  glob: str | None = None, max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Stream every file of ``folder`` (optionally only names matching
    ``glob``) with a fixed schema; progress is tracked by the query's
    checkpoint, so a restart resumes after the last committed file."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(folder)


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType, **kw) -> DataFrame:
    """Stream the table stored as ``<root>/<name>.parquet``, be it a file or a
    folder of files. Streams take a single file only if a pattern names it."""
    return stream_folder(spark, f"{root}/{name}.parque[t]", schema, "parquet", **kw)


def changelog_path(sink: str, batch_id: int) -> str:
    """A new folder for one attempt at micro-batch ``batch_id``.

    A micro-batch replayed after a failure writes a second attempt beside the
    first instead of removing it; attempts of one micro-batch hold the same
    rows (same offsets, same state version, same batch time), and readers
    take one committed attempt per micro-batch."""
    return f"{sink}/batch={batch_id}/attempt={uuid.uuid4().hex}"


def committed_attempts(spark: SparkSession, sink: str) -> list[str]:
    """One committed attempt folder per micro-batch (the first by name among
    those whose write completed). Only folder names are listed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(f"{sink}/batch=*/attempt=*/_SUCCESS")
    statuses = pattern.getFileSystem(conf).globStatus(pattern) or []
    chosen = {}
    for st in statuses:
        attempt = st.getPath().getParent()
        batch = attempt.getParent().getName()
        name = attempt.toString()
        if batch not in chosen or name < chosen[batch]:
            chosen[batch] = name
    return [chosen[b] for b in sorted(chosen)]


def read_changelog(spark: SparkSession, sink: str, schema: T.StructType | str | None = None):
    """All committed micro-batch output of a sink, with its ``batch`` column;
    None when nothing is committed yet. Micro-batches can be empty, so that
    only with a ``schema`` it is sure to be readable."""
    paths = committed_attempts(spark, sink)
    if not paths:
        return None
    reader = spark.read.option("basePath", sink)
    if schema is not None:
        fields = spark.createDataFrame([], schema).schema.fields
        reader = reader.schema(T.StructType([*fields, T.StructField("batch", T.IntegerType())]))
    return reader.parquet(*paths).drop("attempt")
