"""Rider files as a stream: load each new uid once, from its first line.

A uid already stored, or loaded by an earlier batch, is ignored. Within a batch the first
line per uid is chosen by (src_file, line_no), so the result equals one batch load of all
lines however the files are grouped into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokewise.operators.keyed import first_per_key
from spokewise.sources.lines import bind_fields, cut_fields
from spokewise.sources.tables import LINE_ORDER, RIDER_FIELDS
from spokewise.streaming.sinks import read_batches, write_batch

RIDER_LINE_SCHEMA = "src_file string, line_no bigint, line string"
LOADED_SCHEMA = (
    "uid string, src_file string, line_no bigint, uname string, phone string, balance string, "
    "batch_id bigint"
)


def rider_batch_writer(stored: DataFrame, out_dir: str):
    stored_uids = cut_fields(stored.select("uid"), ["uid"])

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = bind_fields(batch, RIDER_FIELDS)
        firsts = first_per_key(parsed, ["uid"], LINE_ORDER, RIDER_FIELDS[1:]).persist()
        try:
            # Known uids are looked up with the batch's own uids (a semi-join whose small
            # side adaptive execution broadcasts), so the stored riders are scanned, not
            # shuffled, for every micro-batch.
            batch_uids = firsts.select("uid")
            known = stored_uids.join(batch_uids, "uid", "left_semi")
            loaded = read_batches(spark, out_dir, LOADED_SCHEMA)
            if loaded is not None:
                earlier = loaded.where(F.col("batch_id") < batch_id).select("uid")
                known = known.unionByName(earlier.join(batch_uids, "uid", "left_semi"))
            write_batch(firsts.join(known, "uid", "left_anti"), out_dir, batch_id)
        finally:
            firsts.unpersist()

    return write


def start_rider_stream(
    spark: SparkSession,
    stored: DataFrame,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Load the rider line files arriving in ``landing_dir`` against the stored riders."""
    stream = (
        spark.readStream.schema(RIDER_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    return (
        stream.writeStream.foreachBatch(rider_batch_writer(stored, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def riders_view(spark: SparkSession, stored: DataFrame, out_dir: str) -> DataFrame:
    """Stored riders (fields cut to 255 characters) plus every loaded rider."""
    base = cut_fields(stored.select(*RIDER_FIELDS), RIDER_FIELDS)
    loaded = read_batches(spark, out_dir, LOADED_SCHEMA)
    if loaded is None:
        return base
    return base.unionByName(first_per_key(loaded, ["uid"], LINE_ORDER, RIDER_FIELDS[1:]).select(*RIDER_FIELDS))
