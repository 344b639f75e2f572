"""Wallets: settling rental charges against wallet money, and wallet checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.functions.money import money, read_money
from spokewise.operators.ordered import running_total, time_bucket
from spokewise.plans.fares import RENTAL_FARES_SQL, refare_rentals
from spokewise.plans.riders import MONEY_SQL
from spokewise.session import use_utc
from spokewise.sources.store import TableStore
from spokewise.sources.tables import read_table


def charge_totals(rent: DataFrame) -> DataFrame:
    """Per uid: the sum of charges, repeated rows each counted; null if all are null."""
    return rent.groupBy("uid").agg(F.sum("charge").cast("long").alias("total"))


def settle(wallets: DataFrame, totals: DataFrame) -> DataFrame:
    """Subtract each uid's total from every wallet row of that uid, once per row.

    Rows without rentals keep their money; a null on either side gives null. There is no
    floor at zero.
    """
    matched = totals.select("uid", "total", F.lit(True).alias("__matched"))
    joined = wallets.join(matched, "uid", "left")
    settled = F.when(
        F.col("__matched").isNotNull(), money(F.col("money") - F.col("total"))
    ).otherwise(F.col("money"))
    return joined.select("uid", settled.alias("money"))


def settle_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wallet table settled against each rider's billed rental charges."""
    rent = read_table(spark, data_dir, "rent").select("uid", "charge")
    settled = settle(read_table(spark, data_dir, "user_money"), charge_totals(rent))
    return TableStore.fresh(spark, "settle").write("user", settled)


def rent_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write re-fared rentals, then the wallets settled with the new charges."""
    use_utc(spark)
    store = TableStore.fresh(spark, "rent-settlement")
    fares = store.write("rent", refare_rentals(read_table(spark, data_dir, "rent")))
    settled = settle(read_table(spark, data_dir, "user_money"), charge_totals(fares))
    return store.write("user", settled)


def overdrawn_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wallet rows that go below zero after re-faring and settling every rental."""
    use_utc(spark)
    totals = charge_totals(refare_rentals(read_table(spark, data_dir, "rent")))
    wallets = read_table(spark, data_dir, "user_money").where(F.col("money").isNotNull())
    settled = wallets.join(totals, "uid", "inner").withColumn(
        "settled", money(F.col("money") - F.col("total"))
    )
    return settled.where(F.col("settled") < 0).select("uid", "money", "total", "settled")


def wallet_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uids on several wallet rows and how many distinct amounts (null counts as one)."""
    wallets = read_table(spark, data_dir, "user_money")
    return (
        wallets.groupBy("uid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.count_distinct("money") + F.max(F.col("money").isNull().cast("int"))).alias("amounts"),
        )
        .where(F.col("rows") > 1)
    )


def balance_mismatches(user_info: DataFrame, wallets: DataFrame) -> DataFrame:
    riders = user_info.select("uid", read_money("balance").alias("balance"), F.lit(True).alias("__r"))
    money_rows = wallets.select("uid", "money", F.lit(True).alias("__w"))
    both = riders.join(money_rows, "uid", "full_outer")
    status = (
        F.when(F.col("__w").isNull(), F.lit("no_wallet"))
        .when(F.col("__r").isNull(), F.lit("no_rider"))
        .when(~F.col("balance").eqNullSafe(F.col("money")), F.lit("differs"))
    )
    return both.select("uid", "balance", "money", status.alias("status")).where(
        F.col("status").isNotNull()
    )


def wallet_balance_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_mismatches(
        read_table(spark, data_dir, "user_info"), read_table(spark, data_dir, "user_money")
    )


def statement(wallets: DataFrame, rent: DataFrame) -> DataFrame:
    """Every billed rental of every wallet with the money left after it.

    Rentals that start at the same instant show the same money. Charges are first added up for each
    instant, and the running total goes over those, split by hour, so a busy rider's rentals are
    never sorted in one task.
    """
    billed = rent.where("charge is not null").select("uid", "start_time", "end_time", "charge").checkpoint()
    instants = billed.groupBy("uid", "start_time").agg(F.sum("charge").alias("spent"))
    hour = time_bucket(F.col("start_time").cast("timestamp"))
    totals = running_total(instants, ["uid"], ["start_time"], hour, "spent", "total")
    rentals = billed.join(totals.select("uid", "start_time", "total"), ["uid", "start_time"])
    left = money(F.col("money") - F.col("total"))
    return wallets.select("uid", "money").join(rentals, "uid").select(
        "uid", "start_time", "end_time", "charge", left.alias("money_left")
    )


def wallet_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account statements of all wallets."""
    use_utc(spark)
    return statement(read_table(spark, data_dir, "user_money"), read_table(spark, data_dir, "rent"))


# -- Reference SQL (DuckDB) -------------------------------------------------------------

_REFARED_TOTALS = f"""
SELECT uid, CAST(sum(charge) AS BIGINT) AS total FROM ({RENTAL_FARES_SQL}) GROUP BY uid
"""

SETTLE_BALANCES_SQL = """
SELECT m.uid, CASE WHEN t.uid IS NULL THEN m.money ELSE CAST(m.money - t.total AS DECIMAL(18,2)) END AS money
FROM user_money m LEFT JOIN (SELECT uid, sum(charge) AS total FROM rent GROUP BY uid) t ON m.uid = t.uid
"""

RENT_SETTLEMENT_SQL = f"""
SELECT m.uid, CASE WHEN t.uid IS NULL THEN m.money ELSE CAST(m.money - t.total AS DECIMAL(18,2)) END AS money
FROM user_money m LEFT JOIN ({_REFARED_TOTALS}) t ON m.uid = t.uid
"""

OVERDRAWN_WALLETS_SQL = f"""
SELECT m.uid, m.money, t.total, CAST(m.money - t.total AS DECIMAL(18,2)) AS settled
FROM user_money m JOIN ({_REFARED_TOTALS}) t ON m.uid = t.uid
WHERE m.money IS NOT NULL AND m.money - t.total < 0
"""

WALLET_KEY_VIOLATIONS_SQL = """
SELECT uid, count(*) AS rows, count(DISTINCT coalesce(CAST(money AS VARCHAR), 'null')) AS amounts
FROM user_money GROUP BY uid HAVING count(*) > 1
"""

WALLET_BALANCE_MISMATCH_SQL = f"""
WITH r AS (SELECT uid, {MONEY_SQL.format(c='balance')} AS balance FROM user_info)
SELECT r.uid, r.balance, CAST(NULL AS DECIMAL(18,2)) AS money, 'no_wallet' AS status FROM r
WHERE NOT EXISTS (SELECT 1 FROM user_money m WHERE m.uid = r.uid)
UNION ALL
SELECT m.uid, CAST(NULL AS DECIMAL(18,2)), m.money, 'no_rider' FROM user_money m
WHERE NOT EXISTS (SELECT 1 FROM user_info u WHERE u.uid = m.uid)
UNION ALL
SELECT r.uid, r.balance, m.money, 'differs' FROM r JOIN user_money m ON r.uid = m.uid
WHERE r.balance IS DISTINCT FROM m.money
"""

WALLET_STATEMENT_SQL = """
SELECT m.uid, start_time, end_time, charge,
       CAST(money - (SELECT sum(charge) FROM rent e WHERE e.uid = r.uid AND e.start_time <= r.start_time) AS DECIMAL(18,2)) AS money_left
FROM user_money m JOIN rent r ON m.uid = r.uid WHERE charge IS NOT NULL
"""
