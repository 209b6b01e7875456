"""Basic file operations on any file system that Spark supports."""

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager, suppress
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

# Subdirectories with this prefix hold internal temporary files and are excluded from file listings.
WORK_FOLDER = ".shiftline"


class FileState(NamedTuple):
    """A file's fully qualified URI, size and modification time."""

    path: str
    n_bytes: int
    modified_micros: int


class Folder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(root).toString()
        self._own_names: set[str] = set()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.uri}/{name}")

    def _mounted(self, name: str) -> Path | None:
        """Return the local path of ``name`` for access without the JVM, or None if not mounted."""
        uri = f"{self.uri}/{name}"
        return Path(uri.removeprefix("file:")) if uri.startswith("file:") else None

    def exists(self, name: str = "") -> bool:
        """Return whether this directory, or ``name`` within it, exists."""
        if path := self._mounted(name):
            return os.path.exists(path)
        return self._fs.exists(self._child(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        if not self.exists(subdir):
            return []
        entries = self._fs.listStatus(self._child(subdir))
        return sorted(entry.getPath().getName() for entry in entries)

    def files(self) -> list[FileState]:
        """List files recursively, including hidden ones. A file path lists only that file."""
        if self.uri.startswith("file:"):
            return sorted(_list_mounted_files(self.uri.removeprefix("file:")))
        return sorted(self._files_below(self._child(""))) if self.exists() else []

    def _files_below(self, directory) -> Iterator[FileState]:
        for entry in self._fs.listStatus(directory):
            path = entry.getPath()
            if not entry.isDirectory():
                yield FileState(
                    path.toString(), entry.getLen(), 1000 * entry.getModificationTime()
                )
            elif not path.getName().startswith(WORK_FOLDER):
                yield from self._files_below(path)

    def still_has(self, state: FileState) -> bool:
        """Return whether a file on this file system is unchanged since it was listed."""
        if state.path.startswith("file:"):
            return state in _list_mounted_files(state.path.removeprefix("file:"))
        path = self._hadoop_path(state.path)
        return self._fs.exists(path) and state in self._files_below(path)

    def make(self, subdir: str = "") -> str:
        """Create this directory, or ``subdir`` within it, and return its URI."""
        self._fs.mkdirs(self._child(subdir))
        return f"{self.uri}/{subdir}".rstrip("/")

    def make_until_exit(self, prefix: str) -> str:
        """Create a temporary subdirectory, deleted on application exit, and return its URI."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        uri = self.make(name)
        self._fs.deleteOnExit(self._child(name))
        return uri

    @contextmanager
    def make_for_block(self, prefix: str) -> Iterator[str]:
        """Create a temporary subdirectory, deleted on context exit, and yield its URI."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        uri = self.make(name)
        try:
            yield uri
        finally:
            self._fs.delete(self._child(name), True)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The destination must not already exist."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.uri}/{new_name}")
        if (source := self._mounted(name)) and _rename_directly(
            source, self._mounted(new_name)
        ):
            return
        self.make(new_name.rpartition("/")[0])
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self.uri}")

    def set_modified(self, name: str, epoch_seconds: float) -> None:
        """Set a file's modification time, in seconds since the Unix epoch."""
        millis = round(1000 * epoch_seconds)
        if path := self._mounted(name):
            os.utime(path, ns=(path.stat().st_atime_ns, millis * 1_000_000))
        else:
            self._fs.setTimes(self._child(name), millis, -1)

    def new_name(self, prefix: str) -> str:
        """Generate a unique name in this directory, tracked for cleanup by :meth:`discard`."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own_names.add(name)
        return name

    def discard(self, names: Iterable[str]) -> None:
        """Delete the entries in ``names`` generated by :meth:`new_name`, ignoring all others."""
        for name in self._own_names.intersection(names):
            self._fs.delete(self._child(name), True)
            self._own_names.discard(name)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_head(self, name: str, n_bytes: int) -> bytes:
        """Read the first ``n_bytes`` of a file."""
        with closing(self._fs.open(self._child(name))) as stream:
            return bytes(stream.readNBytes(n_bytes))

    def write_bytes(self, name: str, content: bytes) -> str:
        """Write a small file and return its URI. The file must not already exist."""
        with closing(self._fs.create(self._child(name), False)) as stream:
            stream.write(content)
        return f"{self.uri}/{name}"

    def create_once(self, name: str, text: str) -> bool:
        """Atomically create a small file containing ``text``; return False if ``name`` exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        if self.uri.startswith("file:"):
            root = Path(self.uri.removeprefix("file:"))
            return _link_if_absent(root / temp_name, root / name, text)
        self.write_bytes(temp_name, text.encode())
        if self._fs.rename(self._child(temp_name), self._child(name)):
            return True
        self._fs.delete(self._child(temp_name), False)
        return False


def _list_mounted_files(root: str) -> Iterator[FileState]:
    """List files on a mounted file system directly, avoiding several JVM calls per file."""
    paths = [root] if os.path.isfile(root) else []
    for parent, subdirs, names in os.walk(
        root, onerror=_raise_unless_missing, followlinks=True
    ):
        subdirs[:] = [name for name in subdirs if not name.startswith(WORK_FOLDER)]
        paths += [
            f"{parent}/{name}" for name in names if not _is_checksum(parent, name)
        ]
    for path in paths:
        with suppress(FileNotFoundError):
            status = os.stat(path)
            yield FileState(f"file:{path}", status.st_size, status.st_mtime_ns // 1000)


def _raise_unless_missing(error: OSError) -> None:
    if not isinstance(error, FileNotFoundError | NotADirectoryError):
        raise error


def _is_checksum(parent: str, name: str) -> bool:
    """Return whether ``name`` is the Hadoop checksum sidecar of an existing file."""
    return (
        name[0] == "."
        and name.endswith(".crc")
        and os.path.isfile(f"{parent}/{name[1:-4]}")
    )


def _rename_directly(source: Path, target: Path) -> bool:
    """Try an OS rename; return False if a checksum sidecar or cross-device move needs Hadoop."""
    if any(
        os.path.exists(f"{path.parent}/.{path.name}.crc") for path in (source, target)
    ):
        return False
    try:
        target.parent.mkdir(parents=True, exist_ok=True)
        source.rename(target)
    except OSError:
        return False
    return True


def _link_if_absent(temp_path: Path, target: Path, text: str) -> bool:
    """Publish via a hard link, since a POSIX rename would overwrite a concurrent writer's file."""
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_text(text, encoding="utf-8")
    try:
        os.link(temp_path, target)
    except FileExistsError:
        return False
    finally:
        temp_path.unlink()
    return True
