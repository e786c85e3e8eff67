"""File and directory operations on any file system Spark is configured for (HDFS, object stores, local)."""

from pyspark.sql import SparkSession

PARQUET_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    # A single text value can be hundreds of megabytes, so don't wait the default 100 rows to check the page size.
    "parquet.page.size.row.check.min": "1",
}


class Location:
    """A Hadoop file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        self._files.create(self._path, False).close()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
