"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[Callable[[], object]]:
    """Check that ``path`` does not exist, then yield a callback that schedules its deletion on exit.

    The caller creates the directory. This is the only place the library deletes files.
    """
    fs, hadoop_path = _get_fs_and_path(spark, require_absent(spark, path))
    with ExitStack() as cleanup:
        yield lambda: cleanup.callback(fs.delete, hadoop_path, True)


def get_directory_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise if it already exists so that long-running jobs fail fast."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} exists, and will not be overwritten")
    return path


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_file(spark: SparkSession, path: str, max_bytes: int) -> bytes:
    """Read a single file into memory after checking that it does not exceed ``max_bytes``."""
    files_df = spark.read.format("binaryFile").load(path)
    sizes = [row.length for row in files_df.select("length").take(2)]
    if len(sizes) != 1 or sizes[0] > max_bytes:
        raise ValueError(f"{path} must be a single file of 1 to {max_bytes} bytes")
    return bytes(files_df.select("content").first().content)
