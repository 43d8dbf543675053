"""A sink whose files count only once all tasks of a write, or of a stream's batch, have finished.

Every task writes a file of its own and reports its name. When all tasks are done, one
file in ``commits`` names those that count, and it appears as a whole. So a task that
fails and runs again leaves nothing behind that a reader sees, and a stream's batch that is
repeated after a stop is found to be there already. :func:`committed_rows` reads the result.

    spark.dataSource.register(CommittedFiles)
    df.write.format("committed_files").mode("append").save(folder)
    stream.writeStream.format("committed_files").option("checkpointLocation", ...).start(folder)

Files are written through Arrow's file systems, which know local paths and those of HDFS
and the usual object stores. Files of broken-off writes stay on disk, unread, unless the
write could still remove them itself.
"""

from __future__ import annotations

import json
import re
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceStreamArrowWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from tidemark.session import path_exists

# The process that commits a stream's batches gets no package files. Sent by value, the sink needs none.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Written(WriterCommitMessage):
    """The file that one task wrote; no name if it had no rows."""

    file: str | None


class CommittedFiles(DataSource):
    """The sink; its only option is the folder."""

    @classmethod
    def name(cls) -> str:
        return "committed_files"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("committed files are only ever added to; use mode('append')")
        return _TableWriter(self.options["path"])

    def streamWriter(self, schema: StructType, overwrite: bool) -> DataSourceStreamArrowWriter:
        return _StreamWriter(self.options["path"])


class _Files:
    """What the writers of tables and of streams share."""

    def __init__(self, path: str) -> None:
        self._uri = re.sub("^file:/+", "file:///", path.rstrip("/"))

    def _store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self._uri)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, root = self._store()
        name, writer = f"{uuid.uuid4().hex}.parquet", None
        try:
            for batch in iterator:
                if writer is None:
                    store.create_dir(f"{root}/rows", recursive=True)
                    writer = pq.ParquetWriter(f"{root}/rows/{name}", batch.schema, filesystem=store)
                writer.write_batch(batch)
        finally:
            if writer is not None:
                writer.close()
        return Written(None if writer is None else name)

    def _commit(self, messages: list[Written | None], commit: str) -> None:
        """Let the files count, unless an earlier attempt at the same ``commit`` already has its own."""
        store, root = self._store()
        target = f"{root}/commits/{commit}.json"
        if store.get_file_info(target).type != fs.FileType.NotFound:
            return self._discard(messages)
        store.create_dir(f"{root}/commits", recursive=True)
        listed = "".join(json.dumps({"file": m.file, "commit": commit}) + "\n" for m in messages if m and m.file)
        hidden = f"{root}/commits/_{uuid.uuid4().hex}"
        with store.open_output_stream(hidden) as out:
            out.write(listed.encode())
        store.move(hidden, target)

    def _discard(self, messages: list[Written | None]) -> None:
        """Remove the files that the tasks of this write have made."""
        store, root = self._store()
        for message in messages:
            if message and message.file:
                store.delete_file(f"{root}/rows/{message.file}")


class _TableWriter(_Files, DataSourceArrowWriter):
    def commit(self, messages: list[Written | None]) -> None:
        self._commit(messages, f"write-{uuid.uuid4().hex}")

    def abort(self, messages: list[Written | None]) -> None:
        self._discard(messages)


class _StreamWriter(_Files, DataSourceStreamArrowWriter):
    def commit(self, messages: list[Written | None], batchId: int) -> None:
        self._commit(messages, f"batch-{batchId}")

    def abort(self, messages: list[Written | None], batchId: int) -> None:
        self._discard(messages)


def committed_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all finished writes to ``path``; none before the first.

    Which files count is a table too, so their number is not bounded by what one machine holds.
    """
    if not path_exists(spark, f"{path}/rows") or not path_exists(spark, f"{path}/commits"):
        return spark.createDataFrame([], schema)
    counted = spark.read.schema("file string").json(f"{path}/commits").withColumnRenamed("file", "_file")
    rows = spark.read.schema(schema).parquet(f"{path}/rows").withColumn("_file", F.col("_metadata.file_name"))
    return rows.join(counted, "_file", "left_semi").select(*schema.names)


def archive_stream(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Add all that ``stream`` holds now to the committed files in ``path``, each batch as a whole, then stop."""
    stream.sparkSession.dataSource.register(CommittedFiles)
    writer = stream.writeStream.format("committed_files").option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start(path).awaitTermination()
