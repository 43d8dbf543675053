"""Captured topics as a stream source that knows topics, partitions and offsets, as a broker's does.

:func:`capture` appends records to a folder, in files that each hold a stretch
of one partition. :func:`captured_stream` reads the folder as a stream. Its
position is the next offset of every partition, so it can begin anywhere, finds
topics and partitions that are added while it runs, and goes on after a stop
from where it was. Every file is read by a task of its own, in offset order, so
a busy partition is shared out.

The driver lists the folder and reads the footers of new files; records are read
by the workers. Both use Arrow's file systems, which know local paths and those
of HDFS and the usual object stores.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Mapping
from datetime import datetime
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# The process that plans a stream's batches gets no package files. Sent by value, the source needs none.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The next offset of each partition, by topic.
Positions = Mapping[str, Mapping[str, int]]
_SCHEMA = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp"
#: Records of a captured file, about.
_FILE_ROWS = 1_000_000


def capture(records: DataFrame, folder: str) -> None:
    """Append topic ``records`` to the capture in ``folder``. Offsets must not lie below those already read from there."""
    place = ["topic", "partition", "offset"]
    columns = [F.col(name) for name in (*place, "key", "value", "timestamp")]
    pieces = max(1, -(-records.count() // _FILE_ROWS))
    dealt = records.select(columns).repartitionByRange(pieces, *place).sortWithinPartitions(*place)
    dealt.write.mode("append").partitionBy("topic", "partition").parquet(folder)


class Stretch(InputPartition):
    """The records of one file from offset ``first`` to before ``end``."""

    def __init__(self, file: str, topic: str, partition: int, first: int, end: int) -> None:
        self.file, self.topic, self.partition, self.first, self.end = file, topic, partition, first, end


class CapturedTopics(DataSource):
    """The source behind :func:`captured_stream`."""

    @classmethod
    def name(cls) -> str:
        return "captured_topics"

    def schema(self) -> str:
        return _SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Reader(dict(self.options))


class _Reader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]) -> None:
        self._pattern, self._starting = re.compile(options["subscribepattern"]), options["startingoffsets"]
        self._uri = re.sub("^file:/+", "file:///", options["path"])
        #: Topic, partition, first and last offset of every file seen.
        self._files: dict[str, tuple[str, int, int, int]] = {}

    def _store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self._uri)

    def _ends(self) -> dict[str, dict[str, int]]:
        """The position after all records that are there now."""
        store, root = self._store()
        for found in store.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)):
            at = re.fullmatch(r"topic=([^/]*)/partition=(\d+)/[^/_.][^/]*\.parquet", found.path[len(root) :].strip("/"))
            if at and found.path not in self._files and self._pattern.fullmatch(unquote(at[1])):
                with store.open_input_file(found.path) as file:
                    footer = pq.read_metadata(file)
                column = footer.schema.names.index("offset")
                groups = [footer.row_group(i).column(column).statistics for i in range(footer.num_row_groups)]
                if groups:
                    first, last = min(group.min for group in groups), max(group.max for group in groups)
                    self._files[found.path] = unquote(at[1]), int(at[2]), first, last
        ends: dict[str, dict[str, int]] = {}
        for topic, partition, _, last in sorted(self._files.values()):
            of_topic = ends.setdefault(topic, {})
            of_topic[str(partition)] = max(last + 1, of_topic.get(str(partition), 0))
        return ends

    def initialOffset(self) -> Positions:
        if self._starting == "latest":
            return self._ends()
        return {} if self._starting == "earliest" else json.loads(self._starting)

    def latestOffset(self) -> Positions:
        return self._ends()

    def partitions(self, start: Positions, end: Positions) -> list[Stretch]:
        if not self._files:
            self._ends()
        stretches = []
        for file, (topic, partition, first, last) in self._files.items():
            low, high = (position.get(topic, {}).get(str(partition), 0) for position in (start, end))
            if max(first, low) < min(last + 1, high):
                stretches.append(Stretch(file, topic, partition, max(first, low), min(last + 1, high)))
        return stretches

    def read(self, stretch: Stretch) -> Iterator[pa.RecordBatch]:
        types = {"offset": pa.int64(), "key": pa.binary(), "value": pa.binary(), "timestamp": pa.timestamp("us", "UTC")}
        store, _ = self._store()
        with store.open_input_file(stretch.file) as file:
            for batch in pq.ParquetFile(file).iter_batches(4096, columns=list(types)):
                offset = batch.column("offset")
                batch = batch.filter(pc.and_(pc.greater_equal(offset, stretch.first), pc.less(offset, stretch.end)))
                if batch.num_rows:
                    place = [pa.repeat(stretch.topic, len(batch)), pa.repeat(pa.scalar(stretch.partition, pa.int32()), len(batch))]
                    read = [batch.column(name).cast(kind, safe=False) for name, kind in types.items()]
                    yield pa.RecordBatch.from_arrays([*place, *read], names=["topic", "partition", *types])


def captured_stream(spark: SparkSession, folder: str, pattern: str = ".*", starting: str | Positions = "latest") -> DataFrame:
    """A stream of the captured records of every topic whose whole name matches ``pattern``.

    ``starting`` is ``"latest"``, ``"earliest"`` or the first offset to read of
    each partition by topic; partitions that it does not name, and those added
    later, are read whole. A stream that has a checkpoint goes on from there.
    """
    spark.dataSource.register(CapturedTopics)
    start = starting if isinstance(starting, str) else json.dumps(starting)
    return spark.readStream.format("captured_topics").options(subscribePattern=pattern, startingOffsets=start).load(folder)


def positions(table: DataFrame, column: str) -> dict[str, dict[str, int]]:
    """The largest ``column`` of each ``topic`` and ``partition`` in a table, as one entry for each partition."""
    found: dict[str, dict[str, int]] = {}
    for row in table.groupBy("topic", "partition").agg(F.max(column).alias("position")).collect():
        found.setdefault(row["topic"], {})[str(row["partition"])] = row["position"]
    return found


def positions_at(records: DataFrame, moment: datetime) -> dict[str, dict[str, int]]:
    """Where each partition stood at ``moment``: after its highest offset with an earlier broker time, if it had any."""
    before = records.where(F.col("timestamp") < F.lit(moment))
    return positions(before.withColumn("next", F.col("offset") + 1), "next")
