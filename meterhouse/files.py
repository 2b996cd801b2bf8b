"""File operations on any file system that Spark can read: local, HDFS or an object store."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSlice(NamedTuple):
    """A file's contents from byte offset ``start`` to the end."""

    path: str
    start: int = 0


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the Spark session's configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._locate(path)
        if not fs.mkdirs(hadoop_path):
            raise OSError(f"cannot create the folder {path}")

    def make_own_folder(self, path: str) -> Callable[[], None]:
        """Create a folder that must not already exist, and return a callback that deletes it."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        fs, hadoop_path = self._locate(path)
        return lambda: fs.delete(hadoop_path, True)

    def folder_until_exit(self, parent: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{parent}/meterhouse-{uuid4().hex}"
        self.make_folder(folder)
        fs, hadoop_path = self._locate(folder)
        fs.deleteOnExit(hadoop_path)
        return folder

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, including the scheme, as required by libraries outside Spark."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def parent(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).getParent().toString()

    def names(self, folder: str) -> Iterator[str]:
        """Yield the names of a folder's entries, skipping the hidden ones that Spark ignores."""
        fs, hadoop_path = self._locate(folder)
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def extents(self, folder: str) -> dict[str, tuple[int, int]]:
        """Return the file count and total size in bytes of each entry listed by :meth:`names`."""
        fs, hadoop_path = self._locate(folder)
        summaries = {
            name: fs.getContentSummary(self._path(hadoop_path, name))
            for name in self.names(folder)
        }
        return {
            name: (summary.getFileCount(), summary.getLength())
            for name, summary in summaries.items()
        }

    def read_note(self, path: str) -> str:
        """Read a small text file, returning '' if it does not exist."""
        return self.read_bytes(path).decode() if self.exists(path) else ""

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def write_note(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def replace_note(self, path: str, text: str) -> None:
        """Like :meth:`write_note`, but atomic, so a crash cannot leave a partially written file."""
        self.write_note(f"{path}.new", text)
        self.publish(f"{path}.new", path)

    def create_note(self, path: str, text: str) -> bool:
        """Atomically create a file if absent and return whether it was created. Only one concurrent writer succeeds."""
        fs, hadoop_path = self._locate(path)
        with self.temporary_folder(self.parent(path)) as folder:
            self.write_note(f"{folder}/note", text)
            tmp_path = self._path(f"{folder}/note")
            if fs.getUri().getScheme() != "file":
                return not fs.exists(hadoop_path) and fs.rename(tmp_path, hadoop_path)
            # Use a hard link, because a local rename would overwrite an existing file.
            try:
                os.link(
                    *(
                        fs.makeQualified(p).toUri().getPath()
                        for p in (tmp_path, hadoop_path)
                    )
                )
            except FileExistsError:
                return False
            return True

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def concatenate(self, parts: Iterable[bytes | FileSlice], target: str) -> None:
        """Concatenate bytes and file slices into one file. Slices are streamed rather than loaded into memory."""
        fs, hadoop_path = self._locate(target)
        with closing(fs.create(hadoop_path, True)) as stream:
            for part in parts:
                if isinstance(part, bytes):
                    stream.write(part)
                    continue
                fs, hadoop_path = self._locate(part.path)
                with closing(fs.open(hadoop_path)) as source:
                    source.seek(part.start)
                    source.transferTo(stream)

    def publish(self, source: str, target: str) -> None:
        """Rename a fully written file to ``target``, overwriting any existing file."""
        fs, hadoop_path = self._locate(target)
        if fs.isDirectory(hadoop_path):
            raise IsADirectoryError(target)
        if not fs.exists(hadoop_path) and fs.rename(self._path(source), hadoop_path):
            return
        # Only FileContext supports an atomic rename over an existing file.
        rename_enum = getattr(self._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._jvm.java.lang.reflect.Array.newInstance(
            rename_enum.OVERWRITE.getClass(), 1
        )
        options[0] = rename_enum.OVERWRITE
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            fs.getUri(), self._conf
        )
        context.rename(
            fs.makeQualified(self._path(source)), fs.makeQualified(hadoop_path), options
        )

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder and delete it when the context exits."""
        folder = f"{parent}/tmp-{uuid4().hex}"
        cleanup = self.make_own_folder(folder)
        try:
            yield folder
        finally:
            cleanup()
