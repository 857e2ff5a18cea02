"""Run a stream's pending data through a handler, one micro-batch at a time.

The stored tables that handlers keep are the state. A replayed micro-batch finds
its rows already stored and changes nothing, so restarts from the checkpoint
neither lose nor duplicate rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler(rows, batch number)`` and stop; progress is checkpointed."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    query.stop()
