"""File and directory operations on any file system supported by the session's Hadoop client."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def each_name(self) -> Iterator[str]:
        """Yield the entry names in this directory, if it exists, skipping hidden entries as Spark's readers do."""
        if self.exists():
            statuses = self._files.listStatusIterator(self._path)
            while statuses.hasNext():
                name = statuses.next().getPath().getName()
                if not name.startswith(("_", ".")):
                    yield name

    def names(self) -> list[str]:
        """Return the names from ``each_name`` as a sorted list."""
        return sorted(self.each_name())

    def names_starting_with(self, prefix: str) -> list[str]:
        """Return the sorted names starting with ``prefix``, using a glob to avoid iterating over all files in Python."""
        return sorted(
            status.getPath().getName()
            for status in self._files.globStatus((self / f"{prefix}*")._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_start(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the start of the file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()
