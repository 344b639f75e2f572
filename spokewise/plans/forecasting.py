"""Learned estimates from past trips: trip durations, destinations and station demand.

The models are grouped statistics learned with Spark aggregations: a fitted model is small tables
keyed by the features, and prediction is a join against them. They train and predict over any
number of trips; only single medians and names reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.times import elapsed_minutes
from spokewise.plans.trips import load_unique_trips, trip_days, unique_trips, with_times
from spokewise.session import use_utc
from spokewise.sources.tables import read_table

TRAIN_BEFORE = dt.datetime(2021, 6, 17)
QUANTILE_ACCURACY = 1_000
#: What a trip's minutes are added up from, beside the median of all trips.
DURATION_EFFECTS: dict[str, list[str]] = {
    "from_origin": ["origin"],
    "to_dest": ["dest"],
    "at_hour": ["hour", "working_day"],
}
#: Times that every effect is fitted to what the others leave.
DURATION_ROUNDS = 8

#: What a destination is guessed from, the most telling context first; the last one is all trips.
DESTINATION_CONTEXTS: list[list[str]] = [["uid", "part_of_day"], ["uid"], ["part_of_day"], []]
#: Trips that a context needs before it counts.
CONTEXT_TRIPS = 3

FORECAST_DAYS = 7
# After this many weeks a past departure counts half.
HALF_LIFE_WEEKS = 4.0
WEEK_HOURS = 7 * 24


def duration_features(trips: DataFrame) -> DataFrame:
    """Timed trips with ``minutes``, start ``hour`` and whether it is a ``working_day``."""
    timed = with_times(trips).where(F.col("start").isNotNull() & F.col("end").isNotNull())
    return timed.select(
        "bid", "uid", "start_t", "origin", "dest", "start",
        F.hour("start").alias("hour"),
        F.dayofweek("start").between(2, 6).alias("working_day"),
        elapsed_minutes("start", "end").alias("minutes"),
    )


def _median(col: F.Column | str = "minutes") -> F.Column:
    return F.percentile_approx(col, 0.5, QUANTILE_ACCURACY).cast("double")


def _before(day: dt.datetime) -> F.Column:
    return F.col("start") < F.lit(day.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def fit_duration_effects(train: DataFrame, overall: float, rounds: int = DURATION_ROUNDS) -> dict[str, DataFrame]:
    """Minutes that each origin, each destination and each hour adds to ``overall``.

    In every round each effect becomes the median, for each of its levels, of what the other effects
    leave of the trips' minutes. Medians keep forgotten bikes from counting. A level's table has one
    row for each of its values.
    """
    fitted = train.select("origin", "dest", "hour", "working_day", "minutes", *(F.lit(0.0).alias(e) for e in DURATION_EFFECTS))
    for _ in range(rounds):
        for effect, level in DURATION_EFFECTS.items():
            others = sum((F.col(other) for other in DURATION_EFFECTS if other != effect), F.lit(overall))
            medians = fitted.groupBy(*level).agg(_median(F.col("minutes") - others).alias(effect))
            fitted = fitted.drop(effect).join(medians, level)
        fitted = fitted.checkpoint()
    return {e: fitted.groupBy(*level).agg(F.first(e).alias(e)) for e, level in DURATION_EFFECTS.items()}


def duration_predictions(trips: DataFrame, train_before: dt.datetime = TRAIN_BEFORE) -> DataFrame:
    """Every timed trip with ``predicted_minutes``, learned from the trips before ``train_before``.

    An origin, destination or hour that training never saw adds nothing.
    """
    features = duration_features(trips).checkpoint()
    train = features.where(_before(train_before))
    overall = train.agg(_median()).first()[0]
    if overall is None:
        return features.select("bid", "uid", "start_t", F.lit(None).cast("double").alias("predicted_minutes"))
    predicted = features
    for effect, table in fit_duration_effects(train, overall).items():
        predicted = predicted.join(table, DURATION_EFFECTS[effect], "left")
    minutes = sum((F.coalesce(effect, F.lit(0.0)) for effect in DURATION_EFFECTS), F.lit(overall))
    return predicted.select("bid", "uid", "start_t", minutes.alias("predicted_minutes"))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted minutes of every timed trip between docks."""
    use_utc(spark)
    docked = unique_trips(read_table(spark, data_dir, "dock_trips"), ["origin", "dest", "end_t"])
    return duration_predictions(docked)


def destination_predictions(trips: DataFrame, train_before: dt.datetime = TRAIN_BEFORE) -> DataFrame:
    """Every trip with a readable start and the station where it will probably end.

    The guess is the most frequent destination of earlier trips in the most telling context that
    has enough of them: the rider at that part of the day, the rider, the part of the day, or all
    trips. Ties go to the smallest name. Trips are counted before anything is ranked, so a busy
    rider brings one row for each destination.
    """
    starts = with_times(trips, end=False).where("start is not null")
    known = starts.select(
        "bid", "uid", "start_t", "dest", "start", F.floor(F.hour("start") / 6).alias("part_of_day")
    ).checkpoint()
    counts = known.where(_before(train_before)).groupBy("uid", "part_of_day", "dest").count().checkpoint()
    guesses, predicted = [], known
    for i, context in enumerate(DESTINATION_CONTEXTS):
        summed = counts.groupBy(*context, "dest").agg(F.sum("count").alias("n"))
        best = summed.groupBy(*context).agg(
            F.min(F.struct(-F.col("n"), "dest")).alias("best"), F.sum("n").alias("total")
        )
        guess = f"guess_{i}"
        if not context:
            top = best.first()
            guesses.append(F.lit(top.best.dest if top and top.best else None).cast("string"))
            continue
        table = best.where(F.col("total") >= CONTEXT_TRIPS).select(*context, F.col("best.dest").alias(guess))
        predicted = predicted.join(table, context, "left")
        guesses.append(F.col(guess))
    return predicted.select("bid", "uid", "start_t", F.coalesce(*guesses).alias("predicted_dest"))


def trip_destination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted destination of every trip, to see where bikes will be needed."""
    return destination_predictions(load_unique_trips(spark, data_dir, ["dest"]))


def demand_forecast(
    trips: DataFrame, span: tuple[dt.date, dt.date], days: int = FORECAST_DAYS
) -> DataFrame:
    """Expected departures per station for every hour of the ``days`` after the data ends.

    ``span`` is the data's first and last day; trips outside it are left out. The forecast for an
    hour is the station's mean departures in the same hour of all past weeks, where a week counts
    half as much as one ``HALF_LIFE_WEEKS`` later. Hours that never had departures get zero.
    """
    first, last = span
    begin = F.to_timestamp(F.lit(last + dt.timedelta(days=1)))
    past_hours = 24 * ((last - first).days + 1)
    starts = with_times(trips, end=False)
    ago = F.timestamp_diff("HOUR", F.date_trunc("hour", "start"), begin)
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    # An hour `ago` hours back falls on the same hour of the week as hour `slot` of the forecast.
    slots = (
        starts.select("origin", ago.alias("ago"))
        .where(F.col("ago").between(1, past_hours))
        .groupBy("origin", F.pmod(-F.col("ago"), F.lit(WEEK_HOURS)).alias("slot"))
        .agg(F.sum(F.pow(F.lit(decay), F.floor((F.col("ago") - 1) / WEEK_HOURS))).alias("weighted"))
    )
    # At most one entry for each hour of the week.
    stations = slots.groupBy("origin").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "weighted"))).alias("weights")
    )
    hours = stations.select("origin", "weights", F.explode(F.sequence(F.lit(0), F.lit(24 * days - 1))).alias("hour"))
    slot = F.pmod("hour", F.lit(WEEK_HOURS)).cast("long")
    weeks = F.greatest(F.floor((slot + past_hours) / WEEK_HOURS), F.lit(1))
    total = (1 - F.pow(F.lit(decay), weeks)) / (1 - decay)
    expected = F.coalesce(F.try_element_at("weights", slot), F.lit(0.0)) / total
    return hours.select(
        "origin",
        F.timestamp_add("HOUR", F.col("hour"), begin).alias("forecast_hour"),
        expected.alias("expected_departures"),
    )


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures to expect per station and hour in the coming week, to plan bikes."""
    trips = load_unique_trips(spark, data_dir, ["origin"])
    span = trip_days(read_table(spark, data_dir, "trip_record"))
    return demand_forecast(trips, span or (dt.date.min, dt.date.min))
