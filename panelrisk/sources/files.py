"""Small-file I/O through the Hadoop FileSystem API: local disk, HDFS or an object store."""

import json
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession

# SQL expression for a row's source file name. Spark returns it percent-encoded, so decode it.
FILE_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
# SQL sort key that preserves row order within a file, even across input splits.
FILE_POSITION_EXPR = (
    "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place"
)


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. It must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def get_path_metadata(spark: SparkSession, path: str) -> dict:
    """Return the qualified path, size, file count and modification time, for change detection."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    return {
        "path": status.getPath().toString(),
        "n_bytes": summary.getLength(),
        "n_files": summary.getFileCount(),
        "modified": status.getModificationTime(),
    }


def write_text(spark: SparkSession, path: str, chunks: Iterable[str]) -> None:
    """Write UTF-8 text to a temporary file and rename it, so readers never see a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(temp_path, False)
    try:
        for chunk in chunks:
            stream.write(chunk.encode())
    finally:
        stream.close()
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _get_hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(temp_path, hadoop_path, options)


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write `value`, such as parameters or job state, as a single JSON document."""
    write_text(spark, path, [json.dumps(value, indent=1), "\n"])


def read_json(spark: SparkSession, path: str) -> Any:
    """Read the JSON document at `path`, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
