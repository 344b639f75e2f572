"""Billed rentals as a stream, settled against wallets.

Charge totals per uid are a streaming aggregation whose running sums live in the state
store; every micro-batch writes the totals it changed. The settled wallets are the wallet
table joined with the latest total of each uid, so replaying a batch or restarting never
charges a rental twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.operators.keyed import first_per_key
from spokewise.plans.wallets import settle
from spokewise.streaming.sinks import read_batches, write_batch

RENT_SCHEMA = "uid string, start_time timestamp_ntz, end_time timestamp_ntz, charge int"
TOTALS_SCHEMA = "uid string, total bigint, rentals bigint, batch_id bigint"


def start_settlement_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    rentals = (
        spark.readStream.schema(RENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    totals = rentals.groupBy("uid").agg(
        F.sum("charge").cast("long").alias("total"), F.count(F.lit(1)).alias("rentals")
    )
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, out_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def settled_wallets_view(spark: SparkSession, wallets: DataFrame, out_dir: str) -> DataFrame:
    """Every wallet row, minus the latest streamed total of its uid."""
    updates = read_batches(spark, out_dir, TOTALS_SCHEMA)
    if updates is None:
        return wallets.select("uid", "money")
    latest = first_per_key(updates, ["uid"], ["batch_id"], ["total"], last=True)
    return settle(wallets, latest.select("uid", "total"))
