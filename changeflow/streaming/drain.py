"""Run a streaming query until all available data has been processed."""

import json
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from changeflow.session import batched_listing
from changeflow.sources.files import FileSystemClient
from changeflow.sources.lakehouse import Lakehouse, TableName
from changeflow.sources.logs import LogTable
from changeflow.sources.versions import StreamBatch


class Subscription:
    """A single streaming run from a change log to a target; ``changes`` is the source stream.

    Spark's file source lists the entire directory on every start. To avoid this, each run saves
    the last processed load number in the checkpoint directory, and the next run lists only from
    that load onward. This marker is only a hint: the checkpoint alone determines which data is new.
    """

    def __init__(
        self,
        lake: Lakehouse,
        source: TableName,
        target: TableName,
        **options: str | int,
    ) -> None:
        change_log = lake.source(source)
        self._checkpoint = lake.checkpoint_path(target)
        self._files, self._note = (
            FileSystemClient(lake.spark, self._checkpoint),
            f"{self._checkpoint}/drained",
        )
        self._newest_load = None
        if isinstance(change_log, LogTable):
            marker = (
                self._files.read_text(self._note)
                if self._files.exists(self._note)
                else ""
            )
            self._newest_load, options["first_load"] = change_log.version().number, int(
                marker or 0
            )
        self.changes = change_log.read_stream(**options)

    def drain[Report](
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, StreamBatch], Report | None],
    ) -> list[Report]:
        """Run ``drain`` on a stream derived from ``changes`` and record the last processed load."""
        reports = drain(stream_df, self._checkpoint, batch_handler)
        if self._newest_load:
            self._files.write_text(self._note, str(self._newest_load))
        return reports


def drain[Report](
    stream_df: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, StreamBatch], Report | None],
) -> list[Report]:
    """Process all new data since the checkpoint with ``batch_handler``, then stop.

    After a crash, Spark replays the last micro-batch. To keep writes idempotent, the handler passes
    the batch ID to its target tables, which skip batches they have already committed. The ID
    includes the checkpoint's query ID, so a stream with a new checkpoint isn't treated as a replay.

    Returns the handler's non-None results and re-raises its exceptions.
    """
    fs = FileSystemClient(stream_df.sparkSession, checkpoint)
    reports, errors = [], []

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        stream_id = json.loads(fs.read_text(f"{checkpoint}/metadata"))["id"]
        try:
            reports.append(
                batch_handler(batch_df, StreamBatch(stream_id, batch_number))
            )
        except Exception as error:
            errors.append(error)
            raise

    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(
        availableNow=True
    )
    with batched_listing(stream_df.sparkSession):
        query = writer.option("checkpointLocation", checkpoint).start()
        try:
            query.awaitTermination()
        except StreamingQueryException:
            if errors:
                raise errors[0] from None
            raise
        finally:
            query.stop()
    return [report for report in reports if report is not None]
