"""Hadoop FileSystem helpers for operations the DataFrame API does not provide."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

# Spark writes this marker last, after every task of a write has committed.
SUCCESS_MARKER = "_SUCCESS"

_temporary_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker in ``folder`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    fs.createNewFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def get_file_fingerprint(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a file's size and modification time, or None for a folder or a missing path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.isFile(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return status.getLen(), status.getModificationTime()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def claim(spark: SparkSession, path: str, name: str) -> bool:
    """Try to acquire the lock folder ``path`` for owner ``name``. Only the first caller succeeds.

    A staging folder containing the file ``name`` is renamed to ``path``, which requires atomic
    renames. If ``path`` already exists, the rename fails or moves the staging folder inside it.
    """
    fs, staging_path = _resolve_hadoop_path(spark, f"{path}-by-{name}")
    write_text(spark, f"{path}-by-{name}/{name}", "")
    fs.rename(staging_path, _resolve_hadoop_path(spark, path)[1])
    return exists(spark, f"{path}/{name}")


def get_content_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes if a file at or under ``path`` is added, removed or modified."""
    if not (fingerprint := get_file_fingerprint(spark, path)) and exists(spark, path):
        df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        fingerprint = df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    return f"{path} {fingerprint}"


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a folder that is deleted on application exit, failing if it already exists."""
    path = f"{parent}/{name}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _temporary_folders.add(path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by ``make_temporary_folder`` before exit. Reject any other path."""
    if path not in _temporary_folders:
        raise ValueError(f"{path} is not a temporary folder of this application")
    _temporary_folders.remove(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)
