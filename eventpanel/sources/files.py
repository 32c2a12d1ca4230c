"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` if it is a file, otherwise the first file found under it that Spark would read, or None."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return path if fs.exists(hadoop_path) else None
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next().getPath()
        if not entry.getName().startswith(("_", ".")) and (
            data_file := find_first_data_file(spark, entry.toString())
        ):
            return data_file
    return None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    write_bytes(spark, path, b"")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(data))


def read_bytes(spark: SparkSession, path: str, last: int | None = None) -> bytes:
    """Read an entire small file, or only the ``last`` bytes of a file of any size."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        if last is not None:
            stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - last, 0))
        return bytes(stream.readAllBytes())


def delete_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def delete_dir_on_exit(spark: SparkSession, folder: str) -> None:
    """Mark a scratch directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
