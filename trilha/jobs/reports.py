"""Report jobs over a warehouse built from the raw feeds in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trilha.jobs.warehouse import warehouse_from
from trilha.plans import reports as R


def top_spending_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_spending_agencies(warehouse_from(spark, data_dir))


def top_spending_agencies_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_spending_agencies_intended(warehouse_from(spark, data_dir))


def top_urgent_agencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_urgent_agencies(warehouse_from(spark, data_dir))


def top_urgent_agencies_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_urgent_agencies_intended(warehouse_from(spark, data_dir))


def top_travellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_travellers(warehouse_from(spark, data_dir))


def top_travellers_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_travellers_intended(warehouse_from(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_destinations(warehouse_from(spark, data_dir))


def average_fare_from_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.average_fare_from_place(warehouse_from(spark, data_dir))


def average_fare_to_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.average_fare_to_place(warehouse_from(spark, data_dir))


def trip_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trip_details(warehouse_from(spark, data_dir))


def trip_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trip_payments(warehouse_from(spark, data_dir), trip_id=1)


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.payment_type_mix(warehouse_from(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_from(spark, data_dir)
    return R.payment_reconciliation(wh, wh.parsed["trip"].rows)


def monthly_urgency(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_urgency(warehouse_from(spark, data_dir))


def leg_per_diem_days(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_from(spark, data_dir)
    return R.leg_per_diem_days(wh, wh.parsed["leg"].rows)


def urgency_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_from(spark, data_dir)
    return R.urgency_by_agency(wh, wh.parsed["trip"].rows)


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.overlapping_trips(warehouse_from(spark, data_dir))
