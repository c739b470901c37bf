"""One refresh at a time: turns at a set of tables, taken by creating a file.

Each run that wants the tables creates the file of the next turn; only one can
succeed.  The holder renews its file while it works and marks the turn as done
when it ends, well or with an error.  A run that is killed can do neither, so
its turn expires and the next run takes over.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class TablesBusy(RuntimeError):
    """Another run holds the tables."""


class Turn:
    """A run's turn at the tables under one folder of turn files."""

    def __init__(self, spark: SparkSession, folder: str, expiry: float):
        self.jvm, self.folder, self.expiry = spark.sparkContext._jvm, folder, expiry
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.path = self.jvm.org.apache.hadoop.fs.Path(folder)
        self.fs = self.path.getFileSystem(self.conf)
        self.number = 0

    def _file(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")

    def _create_new(self, name: str) -> bool:
        """Create a file unless it exists, in one step."""
        path = self._file(name)
        if self.fs.getUri().getScheme() == "file":  # Hadoop's local file system looks first and creates later
            return self.jvm.java.io.File(path.toUri().getPath()).createNewFile()
        try:
            self.fs.create(path, False).close()
            return True
        except Py4JJavaError:
            if self.fs.exists(path):
                return False
            raise

    def _newest(self) -> int:
        """The number of the newest turn, 0 before the first."""
        names = [s.getPath().getName() for s in self.fs.listStatus(self.path)]
        return max((int(n.removeprefix("turn-")) for n in names if n.removeprefix("turn-").isdigit()), default=0)

    def take(self) -> bool:
        """Take the next turn if the newest one is done or has expired."""
        self.fs.mkdirs(self.path)
        newest = self._newest()
        if newest and not self.fs.exists(self._file(f"turn-{newest}.done")):
            renewed = self.fs.getFileStatus(self._file(f"turn-{newest}")).getModificationTime() / 1000
            if time.time() - renewed < self.expiry:
                return False
        if self._create_new(f"turn-{newest + 1}"):
            self.number = newest + 1
        return bool(self.number)

    def renew(self) -> None:
        self.fs.create(self._file(f"turn-{self.number}"), True).close()

    def check(self) -> None:
        """Raise TablesBusy if this turn expired, say while its machine was suspended, and another run took over."""
        if self._newest() != self.number:
            raise TablesBusy(f"turn {self.number} at {self.folder} has expired and was taken over")

    def end(self) -> None:
        self._create_new(f"turn-{self.number}.done")


@contextmanager
def exclusive(spark: SparkSession, table_path: str, wait: float = 0, expiry: float = 120) -> Iterator[Turn]:
    """Hold a table, and those built from it, for the length of a ``with`` block.

    Waits up to ``wait`` seconds for another run to end, then raises
    :class:`TablesBusy`.  A run that died blocks others for ``expiry`` seconds;
    the clocks of the machines must agree better than that.  The store must
    create files atomically, as HDFS and local disks do.
    """
    turn = Turn(spark, f"{table_path}/_turns", expiry)
    until = time.monotonic() + wait
    while not turn.take():
        if time.monotonic() >= until:
            raise TablesBusy(f"another run is using {table_path}")
        time.sleep(min(1.0, expiry / 4))
    ended = threading.Event()

    def renew() -> None:
        while not ended.wait(expiry / 4):
            turn.renew()

    renewing = threading.Thread(target=renew, daemon=True)
    renewing.start()
    try:
        yield turn
    except Exception:
        turn.end()
        raise
    else:
        turn.end()
    finally:
        ended.set()
        renewing.join()
