"""Queries that train ML models on the stays in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.analyses import models
from wardbook.plans.query import get_marts, query, score_stays_once


@query
def readmission_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict readmission probability for stays from 2023 onward, training on earlier stays."""
    return models.readmission_model(score_stays_once(spark, data_dir))


@query
def risk_weight_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the weights of the risk score's seven terms to the data."""
    return models.risk_weight_refit(score_stays_once(spark, data_dir))


@query
def charge_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and predicted charges per stay from 2023 onward, training on earlier stays."""
    return models.charge_model(score_stays_once(spark, data_dir))


@query
def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by hospital utilisation."""
    return models.patient_segments(get_marts(spark, data_dir).patients)
