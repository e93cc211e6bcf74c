"""Data-quality jobs over the raw feeds in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trilha.jobs.warehouse import warehouse_from
from trilha.plans import quality as Q


def missing_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.missing_required_values(warehouse_from(spark, data_dir).parsed)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_from(spark, data_dir)
    return Q.duplicate_keys(wh.feeds, wh.parsed["trip"].rows)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_from(spark, data_dir)
    return Q.orphan_references(wh.parsed, wh.viagem)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.domain_violations(warehouse_from(spark, data_dir).parsed)


def agency_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.agency_key_profile(warehouse_from(spark, data_dir).feeds)


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.data_quality_summary(warehouse_from(spark, data_dir).feeds)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.load_rejects(warehouse_from(spark, data_dir))
