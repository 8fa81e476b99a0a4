"""Stored tables: where jobs write the cleaned tables they produce.

Tables live under the session's shared folder (``spark.checkpoint.dir``), so
every executor and later job sees them. Each write goes to a fresh folder;
nothing already stored is overwritten or removed.

Derived tables that many reports read (the processed event log, the repaired
members) are stored once per version of their inputs: reports then scan the
stored Parquet instead of parsing the raw log again, and a lost executor reads
stored files instead of repeating what made them. The version of an input is
the path, byte length and modification time of each of its files. It names the
folder, so later applications find what is stored, and a changed input is
processed again.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from promoscope import __version__
from promoscope.config import shared_dir


def table_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stored version of table ``name``."""
    return os.path.join(shared_dir(spark), "promoscope", "tables", name, uuid.uuid4().hex[:12])


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as catalog table ``name`` (Parquet in a fresh folder) and
    return a reader on the stored rows. The catalog entry moves to the new
    version; earlier versions' files stay where they are."""
    return publish_table(df.sparkSession, _write(df, table_location(df.sparkSession, name)), name)


def publish_table(spark: SparkSession, location: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Let ``name`` in the catalog stand for the Parquet files in ``location``,
    as a view that is replaced in one step, so readers always find it."""
    schema = schema or spark.read.parquet(location).schema
    columns = ", ".join(f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{location}`")
    return spark.table(name)


def _write(df: DataFrame, location: str) -> str:
    df.write.mode("errorifexists").parquet(location)
    return location


def input_version(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, bytes, modification time) of every file under the input paths."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            f = files.next()
            out.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(out))


def stored_once(spark: SparkSession, name: str, inputs: list[str], write: Callable[[str], None]) -> str:
    """Folder of table ``name`` as made from the present version of ``inputs``.

    If no application has stored it yet, ``write`` is called with a fresh folder.
    A folder counts once Spark has marked it as complete, so what a broken run
    leaves behind is never read. Of versions stored at the same time, all
    readers take the same."""
    version = hashlib.sha256(repr((__version__, input_version(spark, inputs))).encode()).hexdigest()[:16]
    location = table_location(spark, os.path.join(name, version))
    complete = complete_folders(spark, f"{os.path.dirname(location)}/*")
    if not complete:
        write(location)
        complete = complete_folders(spark, f"{os.path.dirname(location)}/*")
    return complete[0]


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders with names like ``pattern`` that a finished job has written, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder that this run has written its final name; if there is none, make an empty one."""
    source, target = map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, (source, target))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(source):
        files.mkdirs(target)
    elif not (files.mkdirs(target.getParent()) and files.rename(source, target)):
        raise OSError(f"{source} could not be moved to {target}")
