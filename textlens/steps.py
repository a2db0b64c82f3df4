"""Jobs of several steps that go on where they were stopped.

A step's output lies under a key made of the step's name, its settings and the
keys of what it reads. A finished output is announced by one small file that
appears in a single move, so a step counts as done entirely or not at all. When
the input changes, every key that depends on it changes with it: nothing made
from the old input is read again, and steps that don't depend on it are kept.

Nothing is ever deleted. Outputs of earlier inputs and of stopped attempts stay
in the folder until its owner removes them. Give a new folder after a change to
the code of a step, as keys don't cover it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession



@dataclass(frozen=True)
class Output:
    """Where a finished step's output lies, and the key that stands for its content."""

    path: str
    key: str


class Steps:
    """Runs steps with their outputs in ``folder``, a location that every executor reaches."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.ran: list[str] = []

    def _path(self, location: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _announced(self, note: str) -> str | None:
        path, fs = self._path(note)
        return self.spark.read.text(note).first()[0] if fs.exists(path) else None

    def _announce(self, note: str, output: str) -> None:
        draft, fs = self._path(f"{note}-{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray(output.encode()))
        stream.close()
        # Fails if another run of the same step was faster; its output then counts.
        if not fs.rename(draft, self._path(note)[0]):
            fs.delete(draft, False)

    def run(self, name: str, write: Callable[[str], None], *reads: Output | str) -> Output:
        """The output of step ``name``, which ``write`` stores at the location it is given.

        ``reads`` are outputs of other steps, keys of tables (see
        :func:`textlens.sources.tables.content_key`) and settings. If the step
        was finished before with the same ones, its output is reused.
        """
        key = hashlib.sha256(repr([r.key if isinstance(r, Output) else r for r in reads]).encode()).hexdigest()[:20]
        note = f"{self.folder}/{name}/{key}.done"
        found = self._announced(note)
        if found is None:
            attempt = f"{key}-{uuid.uuid4().hex[:8]}"
            write(f"{self.folder}/{name}/{attempt}")
            self._announce(note, attempt)
            self.ran.append(name)
            found = self._announced(note)
        return Output(f"{self.folder}/{name}/{found}", f"{name}/{key}")

    def table(self, name: str, rows: Callable[[], DataFrame], *reads: Output | str,
              partition_by: tuple[str, ...] = ()) -> Output:
        """As :meth:`run` for a step whose output is a table; ``rows`` is called only if it must be written."""
        return self.run(name, lambda path: rows().write.partitionBy(*partition_by).parquet(path), *reads)

    def read(self, output: Output) -> DataFrame:
        return self.spark.read.parquet(output.path)
