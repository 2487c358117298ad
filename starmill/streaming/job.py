"""Common structure of the streaming jobs: a stream and a function that processes each micro-batch.

After a failure, Spark replays the last batch. Every batch function identifies rows by key or
content rather than by batch id, so replays and duplicate deliveries do not change the result,
and late data is never dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmill.sources.schemas import Schema, to_ddl


def read_file_stream(
    spark: SparkSession, path: str, schema: Schema, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using an explicit schema."""
    options = {"maxFilesPerTrigger": max_files_per_trigger, "recursiveFileLookup": True}
    return spark.readStream.schema(to_ddl(schema)).options(**options).parquet(path)


@dataclass(frozen=True)
class StreamJob:
    rows: DataFrame
    apply_batch: Callable[[DataFrame], object]
    output_mode: str = "append"

    def start(
        self, checkpoint_path: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from `checkpoint_path`, a directory in shared storage.

        With a trigger interval such as '5 minutes', the query runs until stopped. Without one, it
        terminates after processing all available data.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.rows.writeStream.foreachBatch(
                lambda batch_df, _batch_id: self.apply_batch(batch_df)
            )
            .outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, checkpoint_path: str) -> None:
        """Process all data available since the last checkpoint, blocking until done."""
        self.start(checkpoint_path).awaitTermination()
