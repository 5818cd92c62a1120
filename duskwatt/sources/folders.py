"""Folder operations on any Hadoop-compatible file system available to the session."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. An instance only deletes children that it created."""

    def __init__(self, spark: SparkSession, path: str):
        self._locate = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own: set[str] = set()
        self.path = self.qualified(path)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self, path: str) -> str:
        """Return the fully qualified path on this file system."""
        return self._files.makeQualified(self._locate(path)).toString()

    @property
    def own_children(self) -> frozenset[str]:
        return frozenset(self._own)

    def new_child(self, prefix: str) -> str:
        """Generate a unique child name and register it as owned by this instance."""
        name = f"{prefix}-{uuid4().hex}"
        self._own.add(name)
        return name

    def remove_own_child(self, name: str) -> None:
        if name not in self._own:
            raise ValueError(
                f"{self / name} was not made by this run and will not be removed"
            )
        self._files.delete(self._locate(self / name), True)
        self._own.discard(name)

    def make(self, name: str) -> None:
        self._files.mkdirs(self._locate(self / name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in this folder or a subfolder, or an empty list if it does not exist."""
        path = self._locate(self / subfolder)
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def move(self, name: str, destination: str) -> None:
        """Move a child to `destination`, a full path that must not already exist."""
        target = self._locate(destination)
        if not self._files.exists(target.getParent()):
            self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._locate(self / name), target
        ):
            raise OSError(f"Could not move {self / name} to {destination}")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f".pending-{uuid4().hex}"
        stream = self._files.create(self._locate(self / temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self / name)
        self._own.add(name)
