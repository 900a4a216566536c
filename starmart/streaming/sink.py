"""An exactly-once streaming sink for warehouse layers."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.storage import scratch
from starmart.storage.layer import Layer, Snapshot, TableVersion

# Writes one micro-batch on top of a snapshot and returns the new, unpublished table versions.
BatchWriter = Callable[[DataFrame, Snapshot], Iterable[TableVersion]]


def start_stream(
    df: DataFrame,
    layer: Layer,
    name: str,
    write_batch: BatchWriter,
    every: str | None = None,
) -> StreamingQuery:
    """Publish one snapshot per micro-batch, resuming from the checkpoint of the stream ``name``.

    With a trigger interval ``every``, such as ``"1 minute"``, the stream runs until it is stopped.
    Otherwise it processes all available data and terminates.

    Spark replays a batch if the query stops before committing it. The batch ID is stored in the
    same snapshot as the batch's rows, so replays are detected and writes are idempotent.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress = {f"stream/{name}": f"{query_id}/{batch_id}"}
        base = layer.current()
        if progress.items() <= base.notes.items():
            # A replayed batch must still be fully consumed to update the stream's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        # AQE is disabled in a stateful stream's session. A union inherits the session of its left
        # side, so this runs the writes with the application's configuration.
        batch_df = (
            layer.spark.createDataFrame([], batch_df.schema).limit(0).union(batch_df)
        )
        with scratch.cleared_afterwards():
            layer.publish(base, write_batch(batch_df, base), refresh=None, **progress)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", (layer.folder / "_streams" / name).path)
        .trigger(**trigger)
        .start()
    )
