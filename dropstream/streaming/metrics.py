"""A running ParseErrors total for a live ingest query.

The ingest observes ``main.ParseErrors`` on every micro-batch. This
listener keeps the value of each batch by batch id, so a replayed batch is
counted once, and sums them into the job's running total.
"""

from __future__ import annotations

import threading

from pyspark.sql.streaming import StreamingQueryListener


class ParseErrorTotal(StreamingQueryListener):
    """Register with ``spark.streams.addListener(listener)``; read ``total``."""

    def __init__(self, metric: str = "main", field: str = "ParseErrors"):
        self.metric = metric
        self.field = field
        self._by_batch: dict[tuple[str, int], int] = {}
        self._lock = threading.Lock()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        observed = progress.observedMetrics.get(self.metric)
        if observed is None:
            return
        with self._lock:
            self._by_batch[(str(progress.id), progress.batchId)] = int(observed[self.field])

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    @property
    def total(self) -> int:
        with self._lock:
            return sum(self._by_batch.values())
