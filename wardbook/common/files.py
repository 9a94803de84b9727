"""Small-file operations through the Hadoop file system that Spark uses for a path."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def modified(self, path: str) -> float:
        """Return the file's modification time in seconds since the epoch."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000

    def names(self, folder: str) -> list[str]:
        """Return the folder's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists(folder):
            return []
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        paths = file_util.stat2Paths(self._fs.listStatus(self._path(folder)))
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def stamp(self, path: str) -> str:
        """Fingerprint a file, or a folder's entries, by size and modification time."""
        entries = self._fs.listStatus(self._path(path))
        statuses = (entries[i] for i in range(len(entries)))
        metadata = sorted(
            (status.getLen(), status.getModificationTime()) for status in statuses
        )
        return sha256(repr(metadata).encode()).hexdigest()[:16]

    def lines(self, path: str) -> Iterator[str]:
        """Lazily yield the LF-delimited lines of a UTF-8 file.

        Files ending in ``.gz`` are decompressed as they are read.
        """
        with closing(self._fs.open(self._path(path))) as stream:
            if path.endswith(".gz"):
                stream = getattr(self._jvm, "java.util.zip.GZIPInputStream")(stream)
            scanner = getattr(self._jvm, "java.util.Scanner")(
                stream, "UTF-8"
            ).useDelimiter("\n")
            while scanner.hasNext():
                yield scanner.next()
            if error := scanner.ioException():
                raise OSError(f"could not read {path}: {error.toString()}")

    def publish(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raises ``FileExistsError`` if ``target`` already exists."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not rename {source} to {target}")

    def claim(self, path: str) -> OwnedPath | None:
        """Exclusively create an empty file, or return None if it already exists."""
        target = self._path(path)
        if self._fs.getUri().getScheme() == "file":
            # Check-and-create isn't atomic on Hadoop's local file system, so use java.io.File.
            self._fs.mkdirs(target.getParent())
            created = self._fs.pathToFile(target).createNewFile()
        else:
            created = self._fs.createNewFile(target)
        return OwnedPath(path, self._fs, target) if created else None

    def temporary_folder(self, parent: str, prefix: str) -> OwnedPath:
        """Create a folder under ``parent`` that is deleted when the application exits."""
        path = f"{parent}/{prefix}-{uuid4().hex}"
        folder = self._path(path)
        self._fs.mkdirs(folder)
        self._fs.deleteOnExit(folder)
        return OwnedPath(path, self._fs, folder)


class OwnedPath:
    """A file or folder created by this process, which can safely touch or delete it."""

    def __init__(self, path: str, file_system, hadoop_path):
        self.path = path
        self._fs = file_system
        self._hadoop_path = hadoop_path

    def touch(self, now: float) -> None:
        self._fs.setTimes(self._hadoop_path, int(now * 1000), -1)

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)
