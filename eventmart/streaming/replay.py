"""Backfill a streaming job by replaying historical data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from eventmart.sources.scratch import Scratch
from eventmart.streaming.schedule import Schedule

StreamingJob = Callable[[DataFrame, Schedule], StreamingQuery]


def replay(
    df: DataFrame, order_by: Column, job: StreamingJob, num_batches: int = 3
) -> None:
    """Replay `df` through a job as a file stream, in batches of roughly equal size.

    Rows are assigned to batches by quantiles of the numeric `order_by` column, with nulls in the
    last batch. The job is restarted from its checkpoint for each batch, as if a scheduler
    triggered it on file arrival.
    """
    probabilities = [i / num_batches for i in range(1, num_batches)]
    keyed_df = df.withColumn("_order", order_by)
    boundaries = (
        keyed_df.approxQuantile("_order", probabilities, 0.01) if probabilities else []
    )
    batch_index = sum(
        ((col("_order") > bound).cast("int") for bound in boundaries), lit(0)
    )
    batched_df = keyed_df.withColumn(
        "delivery", coalesce(batch_index, lit(len(boundaries)))
    ).drop("_order")

    spark = df.sparkSession
    with Scratch(spark, "replay") as scratch:
        pending_dir = scratch.folder / "waiting"
        input_dir = scratch.folder / "inbox"
        batched_df.write.partitionBy("delivery").parquet(pending_dir.path)
        input_dir.make_folder()
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        stream = reader.parquet(input_dir.path)
        schedule = Schedule((scratch.folder / "progress").path)
        for i in range(len(boundaries) + 1):
            batch_dir = pending_dir / f"delivery={i}"
            if batch_dir.exists():
                batch_dir.move_to(input_dir / f"delivery-{i}")
                job(stream, schedule).awaitTermination()
