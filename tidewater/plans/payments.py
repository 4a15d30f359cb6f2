"""Payments, currency conversion and their reconciliation with ride fares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.rides import dedupe_messages
from tidewater.operators.exact import merged_means, partial_sums
from tidewater.operators.joins import cogroup, convert_currency
from tidewater.operators.windows import utc_day
from tidewater.plans.rides import is_dropoff, rides
from tidewater.sources.tables import EXCHANGE_RATES, PAYMENTS, RATE_TICKS, read_table

# Currencies of the rate table, in the order of the converted columns.
RATE_CURRENCIES = ("USD", "EUR", "CHF", "GBP", "SEK")


def payments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct payments (exact repeats share a payment id), restricted to ``columns``."""
    cols = ["payment_id", *[c for c in columns if c != "payment_id"]] if columns else []
    df = read_table(spark, data_dir, PAYMENTS, *cols)
    return dedupe_messages(df, "payment_id")


def payments_per_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, total and refunds of payments per currency code exactly as sent."""
    pays = payments(spark, data_dir, "currency", "amount")
    return pays.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("amount") < 0).alias("n_refunds"),
    )


def payment_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of USD payment amounts (refunds included), independent of partitioning."""
    usd = payments(spark, data_dir, "currency", "amount").where(
        (F.col("currency") == "USD") & F.col("amount").isNotNull())
    return merged_means(partial_sums(usd, "amount"), count="n_payments", mean="mean_amount")


def payment_conversions(spark: SparkSession, data_dir: str,
                        targets: Sequence[str] = RATE_CURRENCIES) -> tuple[DataFrame, DataFrame]:
    """Every payment in each target currency, and the dead letters.

    Returns ``(converted, rejected)``.  The currency code must equal a source
    currency of the rate table exactly; others are rejected with an error.
    """
    pays = payments(spark, data_dir, "currency", "amount")
    rates = read_table(spark, data_dir, EXCHANGE_RATES)
    joined = convert_currency(pays, F.col("currency"), rates, targets, how="left")
    known = rates.select(F.col("src").alias("_known")).distinct()
    tagged = joined.join(known, joined["currency"] == F.col("_known"), "left")
    converted = tagged.where(F.col("_known").isNotNull()).select(
        "payment_id", F.col("currency").alias("Original"),
        *[(F.col("amount") * F.col(f"_rate_{t}")).alias(t) for t in targets])
    rejected = tagged.where(F.col("_known").isNull()).select(
        "payment_id", "currency", "amount",
        F.format_string("unknown currency %s", F.coalesce(F.col("currency"), F.lit("null"))).alias("error"))
    return converted, rejected


def payment_currency_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment in each currency of the rate table; unknown currencies are left out."""
    return payment_conversions(spark, data_dir)[0]


def payment_currency_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead letters of the conversion: payments whose currency is not in the rate table."""
    return payment_conversions(spark, data_dir)[1]


def usd_rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(src, usd_rate)``: one row per currency convertible to USD."""
    rates = read_table(spark, data_dir, EXCHANGE_RATES)
    return (rates.where(F.col("dst") == "USD")
            .groupBy("src").agg(F.max("rate").alias("usd_rate")))


def payments_in_usd(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Payments with their USD rate (null if unconvertible) and converted amount."""
    pays = payments(spark, data_dir, "currency", "amount", *columns)
    usd = usd_rate_table(spark, data_dir)
    joined = pays.join(usd, pays["currency"] == usd["src"], "left").drop("src")
    return joined.withColumn("convertible", F.col("usd_rate").isNotNull() & F.col("amount").isNotNull()) \
        .withColumn("amount_usd", F.when(F.col("convertible"), F.col("amount") * F.col("usd_rate")))


def payment_daily_totals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Daily totals per currency in the currency and in USD, and the dead letters."""
    pays = payments_in_usd(spark, data_dir, "paid_at")
    ok = pays.where(F.col("convertible"))
    totals = ok.groupBy(utc_day(F.col("paid_at")).alias("day"), "currency").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("amount").alias("total_amount"),
        F.sum("amount_usd").alias("total_usd"),
    )
    rejected = pays.where(~F.col("convertible")).select(
        "payment_id", "currency", "amount", "paid_at",
        F.when(F.col("amount").isNull(), F.lit("amount is null"))
        .otherwise(F.lit("no USD rate for currency")).alias("error"))
    return totals, rejected


def payment_daily_totals_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment totals per UTC day and currency, in the currency and in USD."""
    return payment_daily_totals(spark, data_dir)[0]


def payment_windowed_rates(spark: SparkSession, data_dir: str, currency: str = "EUR",
                           main_seconds: int = 50, rate_seconds: int = 100) -> tuple[DataFrame, DataFrame]:
    """Convert USD payments with the single tick of the covering rate window.

    A payment's main window is ``[s, s + main_seconds)``; its rate window is
    the ``rate_seconds`` window holding the main window's last instant.  A
    rate covers its whole window and is never carried forward.  Returns
    ``(converted, rejected)``; payments whose rate window has no tick or
    several are rejected.
    """
    pays = payments(spark, data_dir, "currency", "amount", "paid_at").where(
        (F.col("currency") == "USD") & F.col("amount").isNotNull())
    main_us, rate_us = main_seconds * 1_000_000, rate_seconds * 1_000_000
    main_start = F.floor(F.unix_micros("paid_at") / main_us).cast("bigint") * main_us
    last_instant = main_start + main_us - 1
    pays = pays.withColumn("_rate_window", F.floor(last_instant / rate_us).cast("bigint"))
    ticks = read_table(spark, data_dir, RATE_TICKS, "currency", "rate", "tick_time").where(
        F.col("currency") == currency)
    per_window = ticks.groupBy(F.floor(F.unix_micros("tick_time") / rate_us).cast("bigint").alias("_rate_window")).agg(
        F.count(F.lit(1)).alias("_ticks"), F.first("rate").alias("rate"))
    joined = pays.join(per_window, "_rate_window", "left")
    single = F.coalesce(F.col("_ticks"), F.lit(0)) == 1
    converted = joined.where(single).select(
        "payment_id", "paid_at", "amount", "rate", (F.col("amount") * F.col("rate")).alias("amount_converted"))
    rejected = joined.where(~single).select(
        "payment_id", "paid_at", "amount",
        F.format_string("rate window holds %d ticks", F.coalesce(F.col("_ticks"), F.lit(0))).alias("error"))
    return converted, rejected


def payment_windowed_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD payments converted with the single rate tick of their covering rate window."""
    return payment_windowed_rates(spark, data_dir)[0]


# -- rides and payments -------------------------------------------------------

def ride_payment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (drop-off message, payment) pair of the same ride.

    A shuffled equi-join: adaptive execution splits the partition of a hot
    ride into several tasks (skew join), so a ride with many drop-offs and
    payments is neither truncated nor handled by one task.
    """
    drops = rides(spark, data_dir, "ride_id", "meter_reading",
                  where=is_dropoff() & F.col("ride_id").isNotNull(), statuses=("dropoff",))
    pays = payments(spark, data_dir, "ride_id", "currency", "amount")
    return drops.join(pays, "ride_id", "inner").select(
        "ride_id", "message_id", "meter_reading", "payment_id", "currency", "amount")


def ride_payment_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ride, its drop-off fares and its payment ids side by side."""
    drops = rides(spark, data_dir, "ride_id", "meter_reading",
                  where=is_dropoff() & F.col("ride_id").isNotNull(), statuses=("dropoff",))
    pays = payments(spark, data_dir, "ride_id")
    return cogroup({"fares": drops, "payment_ids": pays}, "ride_id",
                   {"fares": "meter_reading", "payment_ids": "payment_id"})


def ride_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ride's metered drop-off fare against what was paid for it in USD.

    Both sides are first reduced to one row per ride (partial aggregation
    absorbs a hot ride), then joined with a full outer join on ride id.
    """
    drops = rides(spark, data_dir, "ride_id", "meter_reading",
                  where=is_dropoff() & F.col("ride_id").isNotNull(), statuses=("dropoff",))
    fares = drops.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("n_dropoffs"), F.sum("meter_reading").alias("fare"))
    pays = payments_in_usd(spark, data_dir, "ride_id")
    paid = pays.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("amount_usd").alias("paid_usd"),
        F.count_if(~F.col("convertible")).alias("n_unconvertible"),
    )
    both = fares.join(paid, "ride_id", "full_outer")
    return both.select(
        "ride_id",
        F.coalesce("n_dropoffs", F.lit(0)).alias("n_dropoffs"),
        "fare",
        F.coalesce("n_payments", F.lit(0)).alias("n_payments"),
        "paid_usd",
        F.coalesce("n_unconvertible", F.lit(0)).alias("n_unconvertible"),
        (F.col("paid_usd") - F.col("fare")).alias("balance"),
    )
