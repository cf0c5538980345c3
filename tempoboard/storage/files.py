"""Hadoop file system operations that PySpark does not expose."""

import os
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def names(spark: SparkSession, pattern: str, last_only: bool = False) -> list[str]:
    """List the names of files and directories matching a glob pattern, in ascending order."""
    file_system, hadoop_path = resolve(spark, pattern)
    matches = file_system.globStatus(hadoop_path) or []
    indices = range(len(matches))
    return [
        matches[index].getPath().getName()
        for index in (indices[-1:] if last_only else indices)
    ]


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    file_system, hadoop_path = resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def remove_temp_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Only for uniquely named paths that the caller just created."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.delete(hadoop_path, True)


def create_if_absent(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Atomically create a small file unless it exists, and return whether it was created.

    Exactly one concurrent caller succeeds. Local disks use a hard link, because a rename would
    overwrite the target. Other file systems must reject a rename onto a file, as HDFS does.
    """
    temp_path = f"{folder}/_{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    file_system, source = resolve(spark, temp_path)
    _, target = resolve(spark, f"{folder}/{name}")
    try:
        if file_system.getUri().getScheme() != "file":
            return not file_system.exists(target) and file_system.rename(source, target)
        os.link(
            *[
                file_system.makeQualified(path).toUri().getPath()
                for path in (source, target)
            ]
        )
        return True
    except FileExistsError:
        return False
    finally:
        remove_temp_path(spark, temp_path)
