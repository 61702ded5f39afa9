"""Running a foreachBatch stream over what is there, or for as long as input arrives."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

BatchFn = Callable[[DataFrame, int], None]


def run(stream: DataFrame, fn: BatchFn, checkpoint: str, every: str | None = None) -> None:
    """Pass each micro-batch of ``stream`` to ``fn``; return when the query ends.

    By default it processes the input that is there and ends. With ``every``, a trigger
    interval such as ``"10 seconds"``, it waits for more input until the query is
    stopped. Either way the next run resumes from the checkpoint.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer.trigger(**trigger).start().awaitTermination()
