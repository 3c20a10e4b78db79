"""Starting and finishing triggered stream runs."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery


class StreamFailed(RuntimeError):
    """A stream run stopped with an error; ``cause`` holds Spark's error."""

    def __init__(self, name: str, cause: Exception):
        self.cause = cause
        super().__init__(f"stream {name!r} failed: {cause}")


def finish(query: StreamingQuery) -> None:
    """Wait until a triggered (``availableNow``) run has consumed everything
    that was available when it started; raise ``StreamFailed`` if it broke."""
    try:
        query.awaitTermination()
    except StreamingQueryException as e:
        raise StreamFailed(query.name or str(query.id), e) from e
    err = query.exception()
    if err is not None:
        raise StreamFailed(query.name or str(query.id), err)


def finish_all(queries: list[StreamingQuery]) -> None:
    """Wait for concurrently started runs; every run is awaited before the
    first failure is raised."""
    failures = []
    for q in queries:
        try:
            finish(q)
        except StreamFailed as e:
            failures.append(e)
    if failures:
        raise failures[0]


def run_batches(df, name: str, checkpoint: str, handler) -> None:
    """Run ``handler(batch_df, batch_id)`` over everything available, one
    micro-batch at a time, with progress kept in ``checkpoint``."""
    writer = df.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    finish(writer.trigger(availableNow=True).start())
