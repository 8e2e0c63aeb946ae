"""Claims totals per registration and period, maintained while statement lines arrive.

The stream keeps one state entry per statement line ``(source_path, line_no)`` so a
copy of a line that was already counted changes nothing, whenever it arrives. No
watermark is set on purpose: a restated file may land years after its period, and a
watermark would drop it as late. The dedup state therefore grows with the number of
distinct claims lines, so the job uses the RocksDB state store (unless the session
names another provider), which keeps it on executor disk and in the checkpoint rather
than in executor memory.

The per-key totals are small (registrations times quarters), so every epoch writes
the whole totals table as a new snapshot folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import AMOUNT_TYPE, ledger_amount
from ..operators.ledger import LINE_KEY, claims_filter, eligible_lines, registration_key
from ..schemas import LEDGER_LINE_SCHEMA
from .common import epoch_path, read_latest_epoch, read_stream

TOTALS_SCHEMA = T.StructType([
    T.StructField("reg_ans", T.StringType()),
    T.StructField("ano", T.IntegerType()),
    T.StructField("trimestre", T.IntegerType()),
    T.StructField("valor_despesas", T.DecimalType(18, 5)),
    T.StructField("lines", T.LongType()),
])


def streaming_totals(lines: DataFrame) -> DataFrame:
    """The streaming plan: eligible claims lines, de-duplicated by line, summed per key."""
    picked = eligible_lines(claims_filter(lines)).select(
        *LINE_KEY, "ano", "trimestre", registration_key().alias("reg_ans"),
        ledger_amount("vl_saldo_final").alias("valor"))
    return (picked.dropDuplicates(LINE_KEY)
            .groupBy("reg_ans", "ano", "trimestre")
            .agg(F.sum("valor").cast(AMOUNT_TYPE).alias("valor_despesas"),
                 F.count(F.lit(1)).cast("long").alias("lines")))


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_quarterly_totals(spark: SparkSession, lines_path: str, out_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, once: bool = True) -> DataFrame:
    """Run (or resume) the totals stream until the source is drained; return the latest totals.

    The per-line de-duplication state lives in RocksDB (on local disk, snapshotted to the
    checkpoint) unless the session already names a state store provider.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    stream = read_stream(spark, lines_path, LEDGER_LINE_SCHEMA, max_files_per_trigger)

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(epoch_path(out_root, epoch))

    writer = (streaming_totals(stream).writeStream.outputMode("complete")
              .foreachBatch(write_epoch).option("checkpointLocation", checkpoint))
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return read_latest_epoch(spark, out_root, TOTALS_SCHEMA)
