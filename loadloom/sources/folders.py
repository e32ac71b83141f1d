"""Directory helpers and persistent job metadata on any file system that Spark can write to."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class Folder:
    """A path on the cluster's file system; ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, in the form ``pyarrow`` expects."""
        escaped = self._files.makeQualified(self._location).toUri().toASCIIString()
        return escaped.replace("s3a://", "s3://", 1)

    @property
    def absolute(self) -> str:
        """The fully qualified path, unescaped as Spark's readers expect."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def make(self) -> Folder:
        """Create the directory if it doesn't exist."""
        self._files.mkdirs(self._location)
        return self

    def claim(self) -> Folder:
        """Reserve the directory for a job that overwrites it, including when the job resumes.

        The first call requires a missing or empty directory and writes an ownership marker next
        to it. This ensures that a job only ever overwrites its own earlier output.
        """
        parent, separator, name = self.path.rpartition("/")
        ownership_marker = Folder(self.spark, f"{parent}{separator}_claims/{name}")
        if not ownership_marker.exists():
            if self.names():
                raise FileExistsError(
                    f"{self.path} holds files that this run did not write"
                )
            ownership_marker.write_text("")
        return self

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, overwriting any existing file."""
        stream = self._files.create(self._location, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, target: Folder) -> None:
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def temporary(self, label: str) -> TemporaryFolder:
        """Create a temporary subdirectory that is deleted on application exit at the latest."""
        folder = TemporaryFolder(
            self.spark, f"{self.path}/{label}-{uuid.uuid4().hex}"
        ).make()
        self._files.deleteOnExit(folder._location)
        return folder

    def publish_once(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Atomically publish a subdirectory unless it already exists.

        ``write_fn`` writes to a hidden staging path, which is then renamed. Returns whether it ran.
        """
        target = self / name
        if target.exists():
            return False
        staging = self / f"_draft-{uuid.uuid4().hex}"
        try:
            write_fn(staging.path)
            staging.rename(target)
        except Exception:
            self._files.delete(staging._location, True)
            raise
        return True

    def publish_record(self, name: str, record: dict) -> None:
        """Idempotently add one record to the directory's JSON table, without a Spark job."""
        text = json.dumps(record) + "\n"
        self.publish_once(
            f"{name}.json", lambda path: Folder(self.spark, path).write_text(text)
        )


class TemporaryFolder(Folder):
    """A randomly named temporary directory owned by this application."""

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)

    def discard_inside(self, paths: Iterable[str]) -> None:
        """Immediately delete the given paths, which must be inside this directory."""
        for path in paths:
            relative_path = path.removeprefix(f"{self.path}/")
            if relative_path == path or ".." in relative_path.split("/"):
                raise ValueError(f"{path} lies outside {self.path}")
            self._files.delete((self / relative_path)._location, True)


class Marker:
    """A short value persisted across restarts.

    The value is stored in the name of an empty file, so a single rename updates it atomically.
    """

    _PREFIX = "at-"

    def __init__(self, folder: Folder):
        self._folder = folder

    def get(self) -> str | None:
        names = [name for name in self._folder.names() if name.startswith(self._PREFIX)]
        return names[0].removeprefix(self._PREFIX) if names else None

    def set(self, value: str | int) -> None:
        current = self.get()
        target = self._folder / f"{self._PREFIX}{value}"
        if current is None:
            target.write_text("")
        elif current != str(value):
            (self._folder / f"{self._PREFIX}{current}").rename(target)


class Manifest:
    """A small JSON document that is persisted across restarts and updated atomically.

    Writes alternate between two files, and a marker points to the active one.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._current = Marker(folder)

    def get(self) -> dict | None:
        slot = self._current.get()
        return slot and json.loads((self._folder / f"{slot}.json").read_text())

    def set(self, document: dict) -> None:
        slot = 1 - int(self._current.get() or 1)
        (self._folder / f"{slot}.json").write_text(json.dumps(document))
        self._current.set(slot)


@dataclass(frozen=True)
class Run:
    """The output and checkpoint locations of a run. Reusing a run id resumes that run."""

    output: Folder
    run_id: str = "v1"

    @property
    def spark(self) -> SparkSession:
        return self.output.spark

    def folder(self, name: str) -> Folder:
        return self.output / f"{name}_{self.run_id}"

    def checkpoint(self, name: str) -> Folder:
        return self.output / f"checkpoints/{name}_{self.run_id}"

    def report(self, name: str, *lines: str) -> None:
        """Log a job summary and save it in the ``reports`` directory."""
        for line in lines:
            log.info("%s", line)
        self.keep_report(name, *lines)

    def keep_report(self, name: str, *lines: str) -> None:
        (self.output / f"reports/{name}_{self.run_id}.txt").write_text(
            "\n".join([*lines, ""])
        )
