"""Applying each arriving run of consolidated stage rows to the fact table.

Each epoch merges its rows (possibly several runs, applied in ascending ``batch_id``)
into the fact table, of which it rewrites only the periods that arrived; quarantined rows go
to a per-epoch folder. A restart replays an unfinished epoch. Its rows replace themselves, so
every run counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.jobs import load_facts, read_facts
from ..sources.table_store import is_complete
from .common import epoch_path, read_stream
from .validation import BATCH_SCHEMA


def run_expense_loads(spark: SparkSession, batches_path: str, stored: DataFrame, operators: DataFrame,
                      out_root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the stage stream into the fact table; return it, or the stored facts if nothing has arrived."""
    stream = read_stream(spark, batches_path, BATCH_SCHEMA, max_files_per_trigger)
    facts = f"{out_root}/facts"

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        quarantined = load_facts(batch.sparkSession, facts, batch, operators, stored)
        quarantined.write.mode("overwrite").parquet(epoch_path(f"{out_root}/quarantine", epoch))

    query = (stream.writeStream.foreachBatch(write_epoch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_facts(spark, facts) if is_complete(spark, facts) else stored
