"""Run a job on each micro-batch of a stream."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from assaylake.plans.lake import Lake
from assaylake.plans.run import Run


def start_micro_batch_stream(
    lake: Lake,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Run], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming query that passes each micro-batch to `process_batch` as a separate run.

    With a `trigger_interval`, such as "1 minute", the query keeps running; otherwise it stops after
    processing the available data. On restart Spark replays the unfinished batch with the same run id,
    which makes its writes idempotent. The run id includes the checkpoint's query id, so a query started
    from a new checkpoint can never overwrite the batches of an earlier one.
    """
    query_id: Future[str] = Future()

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, Run(f"{name}_{query_id.result()[:8]}_{batch_id:08d}"))

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", lake.checkpoint(name))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(on_batch)
        .start()
    )
    query_id.set_result(str(query.id))
    return query
