"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    # Fetch all paths as one string, {first,second}: a JVM call per entry would take longer than the listing itself.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(
        f",{listing[1:-1]}".split(f",{paths[0].toString().rpartition('/')[0]}/")[1:]
    )


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return the values of the ``<column>=<value>`` partition folders directly under ``path``."""
    return [
        name.removeprefix(f"{column}=")
        for name in list_names(spark, path)
        if name.startswith(f"{column}=")
    ]


def byte_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the recursive size of a folder."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a marker file with optional text. Fails if the file already exists."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def create_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}")


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or folder within the same file system. ``target`` must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    _, hadoop_target = _locate(spark, target)
    if not (
        fs.mkdirs(hadoop_target.getParent()) and fs.rename(hadoop_path, hadoop_target)
    ):
        raise OSError(f"Cannot move {path} to {target}")


class TemporaryFolder:
    """A uniquely named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.spark = spark
        self.path = qualify_path(spark, f"{parent}/{prefix}-{uuid4().hex}")
        create_folder(spark, self.path)
        fs, hadoop_path = _locate(spark, self.path)
        fs.deleteOnExit(hadoop_path)

    def discard(self, path: str) -> None:
        """Recursively delete a path inside this folder before exit. Raises ``ValueError`` for any other path."""
        if not qualify_path(self.spark, path).startswith(f"{self.path}/"):
            raise ValueError(f"{path} is not inside {self.path}")
        fs, hadoop_path = _locate(self.spark, path)
        fs.delete(hadoop_path, True)
