"""A table written one micro-batch at a time, safe to replay.

Each micro-batch's rows go to their own folder ``batch_id=<n>``, written with overwrite,
so a batch replayed after a failure replaces its earlier attempt instead of adding to it.
Readers see the union of all batch folders; views such as "latest row per key" are taken
on read (merge on read), so a batch only ever writes its own rows and never rewrites the
table, however large it has grown.

Such a log grows with every batch, and so does the work of reading it. ``compact`` folds all
that was written into one base and starts a new, empty log behind it.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskframe.sources import pointers
from riskframe.sources.workspace import exists, located


class BatchLog:
    def __init__(self, path: str, schema):
        self.path = path
        self.schema = schema
        self._written: list[str] = []

    @property
    def _versions(self) -> str:
        # Spark's readers pass over names that begin with an underscore.
        return os.path.join(self.path, "_compacted")

    def write(self, df: DataFrame, batch_id: int) -> str:
        """Store a batch's rows and return their folder."""
        version = pointers.current(df.sparkSession, os.path.join(self._versions, "current"))
        folder = os.path.join(version["log"] if version else self.path, f"batch_id={batch_id}")
        df.write.mode("overwrite").parquet(folder)
        self._written.append(folder)
        return folder

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows that are stored for readers now (without the batch id)."""
        version = pointers.current(spark, os.path.join(self._versions, "current"))
        folders = [version["base"], version["log"]] if version else [self.path]
        rows = spark.createDataFrame([], self.schema)
        for i, folder in enumerate(folder for folder in folders if exists(spark, folder)):
            found = spark.read.schema(self.schema).parquet(folder).select(*self.schema.fieldNames())
            rows = rows.unionByName(found) if i else found
        return rows

    def compact(self, spark: SparkSession, reduce: Callable[[DataFrame], DataFrame]) -> None:
        """Replace base and log by one new base that holds ``reduce`` of their rows.

        Readers get the old rows until the new base is complete. A stop before that leaves
        everything as it was. A batch that is written again afterwards goes to the new log,
        so ``reduce`` must give the same rows if some are added twice. Run this in the job
        that writes, between two batches. Folders of old versions are left to the store's
        own rules for expiry, as a reader may still need them.
        """
        folder = os.path.join(self._versions, uuid.uuid4().hex)
        version = {"base": os.path.join(folder, "base"), "log": os.path.join(folder, "log")}
        self._written.append(version["base"])
        reduce(self.read(spark)).write.parquet(version["base"])
        pointers.switch_to(spark, os.path.join(self._versions, "current"), version)

    def remove_superseded(self, spark: SparkSession) -> list[str]:
        """Remove what this object wrote and readers no longer get; return the folders of older
        versions that still hold files.

        Those come from earlier runs and are for the store's owner to remove. A job that is
        still reading an old version fails, so use this only where old rows must not stay.
        """
        version = pointers.current(spark, os.path.join(self._versions, "current"))
        if version is None:
            return []
        live = (version["base"], version["log"])
        for folder in [folder for folder in self._written if not folder.startswith(live)]:
            system, place = located(spark, folder)
            if system.exists(place) and not system.delete(place, True):
                raise OSError(f"could not remove {folder}")
            self._written.remove(folder)
        return [folder for folder in self._folders(spark)
                if not live[0].startswith(folder) and _holds_files(spark, folder)]

    def _folders(self, spark: SparkSession) -> list[str]:
        """Folders of single batches before the first compaction, and of compacted versions."""
        found = []
        for parent, prefix in ((self.path, "batch_id="), (self._versions, "")):
            system, place = located(spark, parent)
            names = [status.getPath().getName() for status in system.listStatus(place)]
            found += [os.path.join(parent, name) for name in names if name.startswith(prefix) and name != "current"]
        return found


def _holds_files(spark: SparkSession, folder: str) -> bool:
    system, place = located(spark, folder)
    return system.getContentSummary(place).getFileCount() > 0


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def start_batches(stream: DataFrame, handle, checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Run ``handle(batch_df, batch_id)`` for each micro-batch of ``stream``.

    ``available_now`` processes everything present, in as many batches as the source
    limits allow, and stops; otherwise the query keeps running on new files.
    """
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
