"""File system operations that Spark's readers and writers don't provide, for any Hadoop URI."""

from uuid import uuid4

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return the name, size and mtime of a file or each directory entry, for change detection."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return sorted(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in fs.listStatus(hadoop_path)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file. Fails if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    output_stream = fs.create(hadoop_path, False)
    try:
        output_stream.write(text.encode())
    finally:
        output_stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    input_stream = fs.open(hadoop_path)
    try:
        return input_stream.readAllBytes().decode()
    finally:
        input_stream.close()


class ManagedFolder:
    """A new, uniquely named directory. This is the only kind of path the library deletes.

    ``seal`` writes a completion marker. Until then, readers (including later runs) ignore it.
    """

    _SEAL = "_SEALED"

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent_dir}/{self.name}"
        make_folder(spark, self.path)

    @classmethod
    def is_sealed(cls, spark: SparkSession, path: str) -> bool:
        return exists(spark, f"{path}/{cls._SEAL}")

    def seal(self) -> None:
        write_text_file(self._spark, f"{self.path}/{self._SEAL}")

    def remove(self) -> None:
        """Delete the directory, marker first, so a partly deleted one never appears complete."""
        for path in (f"{self.path}/{self._SEAL}", self.path):
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Schedule the directory for deletion when the application exits."""
        fs, hadoop_path = _get_filesystem_and_path(self._spark, self.path)
        fs.deleteOnExit(hadoop_path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
