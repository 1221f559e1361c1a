"""File system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.file_system = self.location().getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def location(self, child: str = ""):
        """Return the Hadoop path of the directory, or of the given child."""
        return self._hadoop_path(f"{self.path}/{child}")

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves to the same directory on every node."""
        return self.file_system.makeQualified(self.location()).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.location())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self.file_system.listStatus(self.location())
        )

    def holds_data(self, child: str) -> bool:
        """Check whether a subdirectory has any entries other than the hidden ones that Spark's readers ignore."""
        return (
            len(self.file_system.globStatus(self.location(f"{child}/[^_.]*")) or []) > 0
        )

    def rename(self, child: str, new_name: str) -> None:
        """Rename a child, raising OSError if the target already exists or the rename fails."""
        target = self.location(new_name)
        if self.file_system.exists(target) or not self.file_system.rename(
            self.location(child), target
        ):
            raise OSError(f"could not rename {child} to {new_name} in {self.path}")

    def write_bytes(self, child: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self.file_system.create(self.location(child), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, child: str, text: str) -> None:
        self.write_bytes(child, text.encode())

    def read_text(self, child: str) -> str:
        stream = self.file_system.open(self.location(child))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
