"""The document stage: listing and reading staged files, and landing uploaded bytes.

A stage is a folder of statement files on any file system Spark and PyArrow
can reach.  Reading uses Spark's ``binaryFile`` source.  Landing takes two steps:
the executors that hold the bytes write them into a hidden folder of the run, and
only when every file is there are they renamed into place.  A lost or repeated
task therefore never leaves half a file, nor a run that ends early half a set.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditflow.session import ensure_checkpoint_dir, ship_package
from creditflow.sources.store import arrow_uri

LANDED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("status", T.StringType()),
])
PART = T.StructField("part", T.StringType())


def read_stage(spark: SparkSession, stage_dir: str, stage_name: str | None = None) -> DataFrame:
    """Staged files as ``(name, size, last_modified, content, path)``, like the stage listing table.

    ``name`` is ``<stage name>/<path inside the stage>`` and ``last_modified`` is
    rendered as an HTTP date in UTC (``'Tue, 15 Oct 2024 08:12:41 GMT'``).  Spark
    skips empty files and names starting with ``_`` or ``.``; intake rejects those.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stage_dir.rstrip("/"))
    return stage_rows(files, stage_dir, stage_name)


def stage_rows(files: DataFrame, stage_dir: str, stage_name: str | None = None) -> DataFrame:
    """``binaryFile`` rows (batch or streaming) in the stage listing shape."""
    root = stage_dir.rstrip("/")
    stage = stage_name or root.rsplit("/", 1)[-1]
    inside = F.regexp_extract(F.col("path"), r"^.*?" + _quote(root.split(":", 1)[-1]) + r"/(.*)$", 1)
    session_zone = files.sparkSession.conf.get("spark.sql.session.timeZone")
    in_utc = F.to_utc_timestamp(F.col("modificationTime"), session_zone)
    return files.select(
        F.concat(F.lit(stage + "/"), inside).alias("name"),
        F.col("length").alias("size"),
        F.date_format(in_utc, "EEE, dd MMM yyyy HH:mm:ss 'GMT'").alias("last_modified"),
        F.col("content"),
        F.col("path"),
    )


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def land_documents(docs: DataFrame, stage_dir: str) -> DataFrame:
    """Write each ``(file_name, content)`` to ``stage_dir/file_name``, overwriting the same name.

    The bytes are written by the executors that hold them; nothing passes
    through the driver.  All files are in place when this returns its one status
    row per file.  Files with an empty body or a hidden name are reported as
    rejected, since a stage reader would silently skip them; so are missing names
    and names with a ``..`` segment, which would leave the stage.  A path without
    a scheme belongs to the cluster's default file system.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    root = arrow_uri(spark, stage_dir)
    landing = f".landing-{uuid.uuid4().hex}"

    def open_stage():
        import pyarrow.fs as pafs

        return pafs.FileSystem.from_uri(root)

    def write(batches):
        stage, base = open_stage()
        stage.create_dir(f"{base}/{landing}", recursive=True)
        for pdf in batches:
            out = []
            for name, content in zip(pdf["file_name"], pdf["content"]):
                if (not name or content is None or len(content) == 0 or name.rsplit("/", 1)[-1][:1] in ("_", ".")
                        or ".." in name.split("/")):
                    out.append((name, f"{base}/{name}", 0, "rejected", None))
                    continue
                part = uuid.uuid4().hex
                with stage.open_output_stream(f"{base}/{landing}/{part}") as stream:
                    stream.write(bytes(content))
                out.append((name, f"{base}/{name}", len(content), "landed", part))
            yield pd.DataFrame(out, columns=["file_name", "path", "bytes", "status", "part"])

    def publish(batches):
        stage, base = open_stage()
        for pdf in batches:
            for target, part in zip(pdf["path"], pdf["part"]):
                source = f"{base}/{landing}/{part}"
                if part and stage.get_file_info(source).is_file:  # a repeated task has moved it already
                    stage.create_dir(target.rsplit("/", 1)[0], recursive=True)
                    stage.move(source, target)
            yield pdf.drop(columns="part")

    written = docs.select("file_name", "content").mapInPandas(write, T.StructType([*LANDED.fields, PART])).checkpoint()
    landed = written.mapInPandas(publish, LANDED).checkpoint()
    left = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{landing}")  # what lost attempts of this run left
    left.getFileSystem(spark._jsc.hadoopConfiguration()).delete(left, True)
    return landed
