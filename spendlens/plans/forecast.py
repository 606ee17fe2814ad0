"""Forecast jobs over the baseline forecast table built from daily campaigns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import forecast as FC
from spendlens.operators import seasonal
from spendlens.operators.campaigns import daily_rollup
from spendlens.sources.tables import read_table


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline forecast table (mean plus drift, 30 days per campaign)."""
    return FC.trend_baseline(daily_rollup(read_table(spark, data_dir, "campaign_reports")))


def trend_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day mean-plus-drift forecast of sales and ROAS per campaign."""
    return baseline_forecast(spark, data_dir)


def declining_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts whose least-squares slope is below -0.01."""
    return FC.declining_campaigns(baseline_forecast(spark, data_dir))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast total, mean and change between the first and last five days."""
    return FC.forecast_summary(baseline_forecast(spark, data_dir))


def forecast_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volatility, 5% value at risk and central 95% band."""
    return FC.forecast_risk(baseline_forecast(spark, data_dir))


def forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast direction from its first and last fifteen days, and growth."""
    return FC.forecast_trend(baseline_forecast(spark, data_dir))


def weekend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether weekend forecasts differ from weekday ones by over ten percent."""
    return FC.weekend_effect(baseline_forecast(spark, data_dir))


def forecast_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatile, declining, growing and stable flags per forecast."""
    return FC.forecast_signals(baseline_forecast(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the baseline forecast would have missed each campaign's last 30 days."""
    lines = read_table(spark, data_dir, "campaign_reports")
    latest = lines.agg(F.max("date")).first()[0] or dt.date.min + dt.timedelta(days=FC.HORIZON)
    return FC.forecast_backtest(daily_rollup(lines), latest)


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next 30 days of sales and ROAS by trend and weekly cycle, with a band that holds 95%."""
    return seasonal.seasonal_forecast(read_table(spark, data_dir, "campaign_reports"))
