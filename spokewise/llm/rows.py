"""Adds what a function makes of each text to whole rows, whatever columns they have."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from spokewise.llm.words import parts, text_bytes


def in_parts(batches: Iterable[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, as what is made of a text can take many times its memory.

    `text` is the place of the column with the texts.
    """
    for batch in batches:
        for first, end in parts(text_bytes(batch.column(text))[1]):
            yield batch.slice(first, end - first)


def annotate(
    docs: DataFrame,
    make: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    fields: str,
    text: str = "text",
    keep: str = "*",
) -> DataFrame:
    """Rows as the struct `row` next to new columns computed from their texts.

    `make` runs once for each partition and returns what maps a few texts to the arrays of
    the columns that `fields` declares. The rows, or their column `keep` alone, stay in a struct,
    so no name can clash.
    """
    packed = docs.select(F.struct(keep).alias("row"))
    row = packed.schema["row"]
    # Texts that stay in their rows are read there, so that they go to the workers once.
    place = row.dataType.names.index(text) if keep in ("*", text) and text in row.dataType.names else None
    if place is None or row.dataType[place].dataType != StringType():
        place, packed = None, docs.select(F.struct(keep).alias("row"), F.col(text).cast("string").alias("text"))
    schema = StructType([row, *StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = make()
        for batch in batches:
            rows = batch.column(0)
            texts = batch.column(1) if place is None else rows.field(place)
            for first, end in parts(text_bytes(texts)[1]):
                columns = [rows[first:end], *measure(texts[first:end])]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return packed.mapInArrow(run, schema)


def most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Words and counts, by ascending word, above the lowest count that at most `most` reach.

    `counts` has a hash `word` and its count `n`. No more than `most` rows reach the driver.
    """
    reached, least = 0, None
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).limit(most).collect():
        reached += row["count"]
        if reached > most:
            break
        least = row.n
    table = (counts.limit(0) if least is None else counts.where(F.col("n") >= F.lit(least))).toArrow()
    words, n = (table.column(name).to_numpy().astype(np.int64) for name in ("word", "n"))
    order = np.argsort(words)
    return words[order], n[order]
