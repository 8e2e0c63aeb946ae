"""Validation of consolidated stage rows as they arrive, with valid rows and rejects in two sinks.

Validation is per row, so the stream holds no state; each epoch writes its valid rows
and its rejects to their own epoch folders, and a replayed epoch overwrites them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.validation import rejected_rows, valid_rows, validate_consolidated
from .common import epoch_path, read_all_epochs, read_stream

BATCH_SCHEMA = T.StructType([
    T.StructField("cnpj", T.StringType()),
    T.StructField("razao_social", T.StringType()),
    T.StructField("trimestre", T.StringType()),
    T.StructField("ano", T.StringType()),
    T.StructField("valor_despesas", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
])

VALID_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("cnpj", T.StringType()),
    T.StructField("razao_social", T.StringType()),
    T.StructField("trimestre", T.StringType()),
    T.StructField("ano", T.StringType()),
    T.StructField("valor_despesas", T.StringType()),
])
REJECT_SCHEMA = T.StructType(VALID_SCHEMA.fields + [T.StructField("motivo", T.StringType())])


def run_validation_split(spark: SparkSession, batches_path: str, out_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the stage stream into valid and rejected sinks; return both, tagged ``valid``."""
    stream = read_stream(spark, batches_path, BATCH_SCHEMA, max_files_per_trigger)
    valid_root, reject_root = f"{out_root}/valid", f"{out_root}/rejects"

    def write_epoch(batch: DataFrame, epoch: int) -> None:
        tagged = validate_consolidated(batch).persist()
        valid_rows(tagged).write.mode("overwrite").parquet(epoch_path(valid_root, epoch))
        rejected_rows(tagged).write.mode("overwrite").parquet(epoch_path(reject_root, epoch))
        tagged.unpersist()

    query = (stream.writeStream.foreachBatch(write_epoch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    valid = read_all_epochs(spark, valid_root, VALID_SCHEMA).withColumn("motivo", F.lit(None).cast("string"))
    rejects = read_all_epochs(spark, reject_root, REJECT_SCHEMA)
    return (valid.withColumn("valid", F.lit(True))
            .unionByName(rejects.withColumn("valid", F.lit(False))))
