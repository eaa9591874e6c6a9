"""Reading the transaction feed as a stream, and running a stream to the end of its input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chain_trends import schemas
from chain_trends.session import new_work_dir
from chain_trends.sources import fs
from chain_trends.sources.tables import table_path


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``source`` (a folder of Parquet files, or one Parquet file) as a stream.

    Files are taken oldest first, so a feed landing files in delivery
    order is read in ``ingested_at`` order.
    """
    reader = spark.readStream.schema(schemas.TRANSACTIONS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, source):
        return reader.parquet(source)
    parent = source.rstrip("/").rsplit("/", 1)[0]
    return reader.option("basePath", parent).parquet(source + "*")


def table_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return feed_stream(spark, table_path(folder, "chain_transactions"), max_files_per_trigger)


def run_to_end(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in ``foreachBatch`` steps, then stop; progress stays in ``checkpoint``."""
    query = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def epoch_label(epoch_id: int) -> str:
    """Epochs as fixed-width text, so their order is the text order."""
    return f"{epoch_id:012d}"


def work_dirs(spark: SparkSession, name: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = None if target and checkpoint else new_work_dir(spark, name)
    return target or f"{base}/table", checkpoint or f"{base}/checkpoint"
