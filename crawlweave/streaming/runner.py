"""Helpers for running streaming queries with idempotent sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from crawlweave.sinks.warehouse import Warehouse


def run_stream(
    stream_df: DataFrame,
    job_name: str,
    warehouse: Warehouse,
    commit_batch: Callable[[DataFrame, str], None],
    every_seconds: int | None,
) -> None:
    """Pass each micro-batch to ``commit_batch`` with a load name that is stable across replays."""
    trigger_options = (
        {"processingTime": f"{every_seconds} seconds"}
        if every_seconds
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: commit_batch(batch_df, f"{job_name}-{batch_id}")
        )
        .option("checkpointLocation", warehouse.path(f"checkpoints/{job_name}"))
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregated_df: DataFrame,
    table_name: str,
    key_columns: list[str],
    out_dir: str | None,
    every_seconds: int | None,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a keyed table, and return that table."""
    warehouse = Warehouse(aggregated_df.sparkSession, out_dir)
    table = warehouse.keyed_table(table_name, *key_columns)

    def upsert_batch(batch_df: DataFrame, load_name: str) -> None:
        if table.has_load(load_name):
            # This batch is already committed, but it must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, load_name)

    run_stream(aggregated_df, table_name, warehouse, upsert_batch, every_seconds)
    if not table.loads():
        table.create(aggregated_df.schema)
    return table.read()
