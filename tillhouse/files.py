"""Directory operations on any Hadoop-compatible file system that Spark is configured for."""

from functools import cache, partial

from pyspark.sql import SparkSession

# Directories created by the current run. Only these and their contents may be deleted.
_CREATED_PATHS: set[str] = set()


class Folder:
    """Hadoop FileSystem wrapper for one directory. Deletes only paths created by this run."""

    def __init__(self, spark: SparkSession, path: str):
        self._class = cache(partial(getattr, spark._jvm))
        self._hadoop_path = self._class("org.apache.hadoop.fs.Path")
        location = self._hadoop_path(path)
        self._system = location.getFileSystem(spark._jsc.hadoopConfiguration())
        # Use the fully qualified URI to match the file paths that Spark reports.
        self.path = self._system.makeQualified(location).toString().rstrip("/")

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        # Join the paths into one string in the JVM to avoid a Py4J round trip per path.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.globStatus(self._child(pattern))
        )
        if not paths:
            return []
        joined_paths = (
            self._class("scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return [path[len(self.path) + 1 :] for path in joined_paths.split("\n")]

    def has(self, rel_path: str) -> bool:
        return self._system.exists(self._child(rel_path))

    def has_file(self, rel_path: str) -> bool:
        return self._system.isFile(self._child(rel_path))

    def make(self, rel_path: str) -> None:
        self._system.mkdirs(self._child(rel_path))

    def move(self, src: str, dst: str) -> None:
        self.make(dst.rpartition("/")[0])
        if self.has(dst) or not self._system.rename(self._child(src), self._child(dst)):
            raise OSError(f"Can't move {src} to {dst} in {self.path}")

    def note_created(self, rel_path: str) -> None:
        _CREATED_PATHS.add(f"{self.path}/{rel_path}")

    def remove_if_created(self, rel_path: str) -> None:
        """Recursively delete a path if the current run created it or its parent directory."""
        path = f"{self.path}/{rel_path}"
        if not _CREATED_PATHS.isdisjoint((path, path.rpartition("/")[0])):
            self._system.delete(self._child(rel_path), True)
            _CREATED_PATHS.discard(path)

    def _child(self, rel_path: str):
        return self._hadoop_path(f"{self.path}/{rel_path}")
