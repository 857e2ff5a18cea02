"""Stored tables on plain Parquet that survive a stop at any point.

A table is a folder with two kinds of content. Each change writes its rows to a
new folder below ``data``, one subfolder per partition, and never touches older
files. One small file below ``states`` then names the folders that make up the
table, and the change counts from the moment that file has its final name. A
stopped write leaves the table as it was, and a reader keeps the files it started
with. The same file holds the writer's ``note``, such as the run that made the
change, so rows and progress are always recorded together.

One writer object per table at a time is assumed; its threads may change
different partitions at once. Folders that a later state no longer names stay on
disk until a retention job removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Callable, Iterable
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructType, TimestampNTZType

log = logging.getLogger("martkit")

PART = "__part"
NULL_KEY = "null"
_STAMP = "%Y-%m-%dT%H%M%S.%f"


def _key(value) -> str:
    """Folder name of a partition value."""
    if value is None:
        return NULL_KEY
    return value.strftime(_STAMP) if isinstance(value, dt.datetime) else str(value)


def _key_column(column: Column, dtype) -> Column:
    """The same name as a column expression."""
    text = F.date_format(column, "yyyy-MM-dd'T'HHmmss.SSSSSS") if isinstance(dtype, TimestampNTZType) else column.cast("string")
    return F.coalesce(text, F.lit(NULL_KEY))


#: What a change records: a new note, a function from the old note to the new one, or None to keep it.
Note = dict | Callable[[dict], dict] | None

_VALUE_OF = {
    DateType: dt.date.fromisoformat,
    TimestampNTZType: lambda key: dt.datetime.strptime(key, _STAMP),
    IntegerType: int,
    StringType: str,
}


class StoredTable:
    """A Parquet table at ``path`` with a fixed schema and optional partition column.

    The partition column may be a date, a timestamp without zone, an integer or a
    string of plain letters and digits.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.columns = [f.name for f in schema.fields]
        self.note: dict = {}
        self._lock = Lock()
        self.version = 0
        # by partition key, the changes whose folders hold its rows; None before the first change
        self._parts: dict[str, list[str]] | None = None
        self._frames: dict[tuple[str, ...], DataFrame] = {}  # by folders: a table read again is not listed again
        self._load_state()

    # the state file --------------------------------------------------------
    def _files(self, path: str):
        """Hadoop's file system and path objects for ``path``, whatever store it is in."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark._jsc.hadoopConfiguration()), found

    def _names(self, path: str) -> list[str]:
        fs, folder = self._files(path)
        return [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []

    def _load_state(self) -> None:
        versions = sorted(n for n in self._names(f"{self.path}/states") if n.endswith(".json"))
        if versions:
            fs, file = self._files(f"{self.path}/states/{versions[-1]}")
            stream = fs.open(file)
            state = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            stream.close()
            self.version, self._parts, self.note = int(versions[-1][:-5]), state["parts"], state["note"]

    def _publish(self, parts: dict[str, list[str]], note: Note) -> None:
        """Make ``parts`` the table: written aside, then given its final name in one step."""
        note = self.note if note is None else note(self.note) if callable(note) else note
        target = f"{self.path}/states/{self.version + 1:010d}.json"
        fs, aside = self._files(f"{self.path}/states/{uuid.uuid4().hex}.tmp")
        stream = fs.create(aside)
        stream.write(json.dumps({"parts": parts, "note": note}).encode())
        stream.close()
        if not fs.rename(aside, self._files(target)[1]):
            raise RuntimeError(f"{target} exists: another writer changed the table")
        self.version, self._parts, self.note, self._frames = self.version + 1, parts, note, {}

    # reading ---------------------------------------------------------------
    def exists(self) -> bool:
        return self._parts is not None

    def _value(self, key: str):
        return None if key == NULL_KEY else _VALUE_OF[type(self.schema[self.partition_by].dataType)](key)

    def partitions(self) -> set:
        """Partition values that hold rows, known without reading any."""
        return {self._value(k) for k in self._parts or ()}

    def max_partition_value(self):
        """Largest partition value that is not NULL, or None."""
        return max((v for v in self.partitions() if v is not None), default=None)

    def read(self, values: Iterable | None = None) -> DataFrame:
        """The stored rows, or those of the partitions ``values`` alone; an absent table reads as empty."""
        parts = self._parts or {}
        keys = parts if values is None else [k for k in map(_key, values) if k in parts]
        folders = [f"{self.path}/data/{change}/{PART}={key}" for key in keys for change in parts[key]]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        if tuple(folders) not in self._frames:
            self._frames[tuple(folders)] = self.spark.read.schema(self.schema).parquet(*folders)
        return self._frames[tuple(folders)]

    # writing ---------------------------------------------------------------
    def _write(self, df: DataFrame) -> tuple[str, set[str]]:
        """Write rows aside; returns the change's name and the partition keys that it has rows in."""
        missing = [c for c in self.columns if c not in df.columns]
        extra = [c for c in df.columns if c not in self.columns]
        if missing or extra:
            raise ValueError(f"columns differ from the stored table: missing {missing}, extra {extra}")
        rows = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        if self.partition_by:
            # rebalance on the partition column: AQE splits a hot partition value
            # over several tasks instead of writing it from one
            rows = rows.hint("rebalance", self.partition_by)
            key = _key_column(F.col(self.partition_by), self.schema[self.partition_by].dataType)
        else:
            key = F.lit("all")
        change = uuid.uuid4().hex
        rows.withColumn(PART, key).write.partitionBy(PART).parquet(f"{self.path}/data/{change}")
        return change, {n.removeprefix(f"{PART}=") for n in self._names(f"{self.path}/data/{change}") if n.startswith(PART)}

    def overwrite(self, df: DataFrame, note: Note = None) -> None:
        """Replace the whole table; ``df`` may read it."""
        change, keys = self._write(df)
        with self._lock:
            self._publish({k: [change] for k in keys}, note)
        log.info("overwrote %s", self.path)

    def append(self, df: DataFrame, note: Note = None) -> None:
        self.replace_partitions(df, (), note)

    def replace_partitions(self, df: DataFrame, partitions: Iterable, note: Note = None) -> None:
        """Drop what the listed partitions hold and add the rows of ``df``, all in one step.

        Rows of ``df`` for other partitions are added to what those hold; listed
        partitions without rows end up empty. ``df`` may read the table.
        """
        change, keys = self._write(df)
        dropped = set(map(_key, partitions))
        with self._lock:
            parts = {k: v for k, v in (self._parts or {}).items() if k not in dropped}
            for key in keys:
                parts[key] = [*parts.get(key, ()), change]
            self._publish(parts, note)
        log.info("changed %d partitions of %s", len(dropped | keys), self.path)

    def overwrite_partitions(self, df: DataFrame, note: Note = None) -> None:
        """Replace exactly the partitions that ``df`` has rows in."""
        change, keys = self._write(df)
        with self._lock:
            self._publish({**(self._parts or {}), **{k: [change] for k in keys}}, note)
        log.info("overwrote %d partitions of %s", len(keys), self.path)
