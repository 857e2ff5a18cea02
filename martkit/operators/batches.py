"""Event-time batches: a stored table replaced hour by hour, day by day, month by month or year by year.

Every batch is a job of its own: it reads its stretch of the source, replaces its
partition of the target, and is recorded in the same step. A failed batch keeps
neither the others nor an earlier state of its own rows from standing, and a
restarted run does only what is not recorded yet.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from martkit.operators.store import StoredTable

log = logging.getLogger("martkit")

#: Batches of one run that are worked on at the same time.
AT_ONCE = 4
SIZES = ("hour", "day", "month", "year")


def batch_start(time: dt.datetime, size: str, step: int = 0) -> dt.datetime:
    """Start of the batch holding ``time``, or of the one ``step`` batches later."""
    if size in ("hour", "day"):
        start = time.replace(minute=0, second=0, microsecond=0, **({"hour": 0} if size == "day" else {}))
        return start + step * (dt.timedelta(hours=1) if size == "hour" else dt.timedelta(days=1))
    months = 12 * time.year + (time.month - 1 if size == "month" else 0) + step * (1 if size == "month" else 12)
    return dt.datetime(months // 12, months % 12 + 1, 1)


def batch_starts(first: dt.datetime, last: dt.datetime, size: str) -> list[dt.datetime]:
    """Starts of all batches from the one holding ``first`` to the one holding ``last``."""
    found = [batch_start(first, size)]
    while found[-1] < batch_start(last, size):
        found.append(batch_start(found[-1], size, 1))
    return found


def run_batches(run: dt.datetime, begin: dt.datetime, size: str, first: bool, lookback: int = 3) -> list[dt.datetime]:
    """Batches of one run: everything from ``begin`` on a first run, else the run's own and ``lookback`` before it."""
    start = begin if first else max(begin, batch_start(run, size, -lookback))
    return batch_starts(start, run, size)


def process_batches(
    store: StoredTable,
    rows_of: Callable[[dt.datetime], DataFrame],
    starts: Sequence[dt.datetime],
    label: str,
    partition_of: Callable[[dt.datetime], object] = lambda start: start,
) -> list[dt.datetime]:
    """Replace each batch's partition by ``rows_of(start)``, unless ``label`` records it as done.

    ``label`` names the run. Batches that fail are tried again alone by the next
    call with the same label; the first failure is raised after the others ended.
    Returns the batches processed.
    """
    done = store.note.get("done", []) if store.note.get("label") == label else []
    todo = [s for s in starts if s.isoformat() not in done]

    def process(start: dt.datetime) -> None:
        def recorded(note: dict) -> dict:
            before = note.get("done", []) if note.get("label") == label else []
            return note | {"label": label, "done": [*before, start.isoformat()]}

        store.replace_partitions(rows_of(start), [partition_of(start)], recorded)
        log.info("batch %s of %s replaced in %s", start, label, store.path)

    with ThreadPoolExecutor(AT_ONCE) as pool:
        jobs = [pool.submit(process, start) for start in todo]
    for job in jobs:
        job.result()
    return todo
