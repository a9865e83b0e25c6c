"""Close open windows when a stream ends or goes idle.

The watermark only advances on new rows, so the last windows of a feed would stay open indefinitely. Each
job therefore also reads a control folder, where a marker file advances its watermark to a given timestamp.
"""

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clearlane.sources.folders import Location, literal_path

END_OF_TIME = 2**60


class ControlFolder:
    """Stores a job's watermark markers and the end of its latest open window. Timestamps are epoch microseconds."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._note = Location(spark, f"{path}/_open_until")

    def markers(self) -> DataFrame:
        """Return a stream of `closed_until` timestamps up to which windows should be closed."""
        Location(self._spark, self._path).make_folder()
        return self._spark.readStream.text(literal_path(self._path)).selectExpr(
            "bigint(value) AS closed_until"
        )

    def close_until(self, timestamp: int) -> None:
        if not self._marker(timestamp).exists():
            temp_file = Location(self._spark, f"{self._path}/_{uuid.uuid4().hex}")
            temp_file.write_text(f"{timestamp}\n")
            temp_file.rename(self._marker(timestamp))

    def open_until(self) -> int | None:
        """Return the end of the latest non-empty window, or None if there is none or a marker has closed it."""
        recorded_end = self._noted()
        return (
            None
            if recorded_end is None or self._marker(recorded_end).exists()
            else recorded_end
        )

    def note_open_until(self, timestamp: int) -> None:
        recorded_end = self._noted()
        if recorded_end is None or timestamp > recorded_end:
            self._note.write_text(str(timestamp), replace=True)

    def _noted(self) -> int | None:
        # A crash mid-write leaves the file empty. The batch is then retried and rewrites it.
        text = self._note.read_text() if self._note.exists() else ""
        return int(text) if text else None

    def _marker(self, timestamp: int) -> Location:
        return Location(self._spark, f"{self._path}/marker-{timestamp}")


class IdleTimer:
    """Closes a running job's open windows after an idle timeout of `seconds`."""

    def __init__(self, control_folder: ControlFolder, seconds: float):
        self._control = control_folder
        self._seconds = seconds
        self._in_batch = threading.Lock()
        self._deadline: float | None = time.monotonic() + seconds

    @contextmanager
    def paused(self) -> Iterator[None]:
        """Prevent the timer from firing while a batch runs, however long it takes."""
        with self._in_batch:
            yield

    def restart(self) -> None:
        self._deadline = time.monotonic() + self._seconds

    def watch(self, query: StreamingQuery) -> None:
        threading.Thread(
            target=self._close_when_due, args=[query], name="idle timer", daemon=True
        ).start()

    def _close_when_due(self, query: StreamingQuery) -> None:
        while query.isActive:
            with self._in_batch:
                if (
                    self._deadline is not None
                    and time.monotonic() >= self._deadline
                    and _is_idle(query)
                ):
                    self._deadline = None
                    if (window_end := self._control.open_until()) is not None:
                        self._control.close_until(window_end)
            time.sleep(min(max(self._seconds / 10, 0.05), 1))


def _is_idle(query: StreamingQuery) -> bool:
    """Return whether the query polled for input and found none. Gaps between backlog batches do not count as idle."""
    status = query.status
    return status["message"].startswith("Waiting") and not status["isDataAvailable"]
