"""File operations missing from the DataFrame API, for any file system Spark supports."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class SharedPath:
    """A file or folder, resolved with the same Hadoop settings as Spark's readers and writers."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def lies_in(self, folder: "SharedPath") -> bool:
        """Return whether this path is ``folder`` or one of its descendants."""
        return f"{self.absolute()}/".startswith(f"{folder.absolute()}/")

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._system.makeQualified(self._path).depth()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: "SharedPath") -> bool:
        """Rename to ``target`` unless it exists. Return whether the rename succeeded."""
        return not target.exists() and self._system.rename(self._path, target._path)


def relative_file_name(spark: SparkSession, location: str) -> Column:
    """Return each row's file path relative to the scanned ``location`` (for a file, its name)."""
    prefix_pattern = (
        rf"\A[^/]*(?://[^/]*)?+(?:/[^/]+){{0,{SharedPath(spark, location).depth()}}}/"
    )
    encoded_path = F.regexp_replace("_metadata.file_path", prefix_pattern, "")
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
