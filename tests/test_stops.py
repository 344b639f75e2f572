"""Tables, numbers and reports after stops and odd input."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from spokewise.functions.money import read_money
from spokewise.plans.forecasting import demand_forecast
from spokewise.plans.trips import unique_trips
from spokewise.sources.store import TableStore


def test_a_stopped_write_is_no_table(spark: SparkSession) -> None:
    store = TableStore.fresh(spark, "stops")
    fails = F.raise_error(F.lit("stopped")).cast("long")
    rows = spark.range(2).withColumnRenamed("id", "k")
    with pytest.raises(Exception, match="stopped"):
        store.write("t", rows.withColumn("k", F.when(F.col("k") == 1, fails).otherwise(F.col("k"))))
    assert not store.exists("t")
    store.create("t", "k long", key=["k"])
    store.append("t", rows)
    with pytest.raises(Exception, match="stopped"):
        store.append("t", rows.withColumn("k", F.when(F.col("k") == 1, fails).otherwise(F.col("k") + 7)))
    assert store.key("t") == ["k"]
    assert sorted(row.k for row in store.append("t", spark.range(5, 6).withColumnRenamed("id", "k")).collect()) == [0, 1, 5]


def test_money_refuses_a_line_break_after_the_number(spark: SparkSession) -> None:
    texts = spark.createDataFrame([("12.5",), (" 7 ",), ("12.5\n",), ("12.5\r",)], "t string")
    values = [row[0] for row in texts.select(read_money("t")).collect()]
    assert [v is None for v in values] == [False, False, True, True]


def test_no_extra_columns_means_the_key_alone(spark: SparkSession) -> None:
    rows = [("b", "u", "o", "s", "d", "e", "f", 1)]
    names = "bid string, uid string, origin string, start_t string, dest string, end_t string, src_file string, line_no long"
    trips = spark.createDataFrame(rows, names)
    assert unique_trips(trips, []).columns == ["bid", "uid", "start_t"]


def test_keys_alone_are_found_without_sorting_lines(spark: SparkSession) -> None:
    names = "bid string, uid string, origin string, start_t string, dest string, end_t string, src_file string, line_no long"
    trips = spark.createDataFrame([("b", "u", "o", "s", "d", "e", "f", n) for n in (1, 2)], names)
    keys = unique_trips(trips, [])
    assert "Sort" not in keys._jdf.queryExecution().executedPlan().toString()
    assert [tuple(row) for row in keys.collect()] == [("b", "u", "s")]
