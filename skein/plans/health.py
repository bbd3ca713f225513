"""Fetch health across the rate and routing services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.plans.rates import classify_rate_fetches, load_rate_docs
from skein.plans.routes import distinct_outcomes, enriched_log, load_requests


def fetch_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch counts per (source, outcome, HTTP status) for rate fetches and
    distinct route requests; status is null for transport errors."""
    rates = classify_rate_fetches(load_rate_docs(spark, tables_dir)).select(
        F.lit("rates").alias("source"), "outcome", "status")
    routes = distinct_outcomes(load_requests(spark, tables_dir)).select(
        F.lit("routes").alias("source"), "outcome", "status")
    return (rates.unionByName(routes).groupBy("source", "outcome", "status")
            .agg(F.count(F.lit(1)).alias("fetches")))


def cache_hit_ratio_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day, how many distinct route requests the cache served and how
    many were fetched."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    return (enriched_log(spark, tables_dir).groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("source") == "cache").alias("from_cache"),
                 F.count_if(F.col("source") == "fetch").alias("fetched"))
            .withColumn("hit_ratio", F.col("from_cache") / F.col("requests")))
