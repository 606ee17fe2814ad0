"""Explicit schemas of the raw input tables and their required columns."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, F, TS = (T.StringType(), T.DateType(), T.LongType(), T.DoubleType(),
                  T.TimestampNTZType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CAMPAIGN_REPORTS = _schema(
    ("campaign_id", S), ("platform", S), ("campaign_type", S), ("date", D),
    ("impressions", L), ("clicks", L), ("spend", F), ("sales", F), ("orders", L),
    ("acos", F), ("roas", F), ("cpc", F), ("ctr", F), ("conversion_rate", F),
    ("ad_group_id", L), ("asin", S), ("portfolio_id", L), ("ingested_at", TS))

KEYWORD_REPORTS = _schema(
    ("keyword_id", S), ("campaign_id", S), ("keyword", S), ("match_type", S),
    ("impressions", L), ("clicks", L), ("spend", F), ("sales", F), ("orders", L),
    ("date", D), ("bid", F), ("avg_position", F))

PRODUCT_SALES = _schema(
    ("asin", S), ("sku", S), ("platform", S), ("date", D), ("organic_sales", F),
    ("paid_sales", F), ("total_sales", F), ("units_sold", L), ("cost_per_unit", F),
    ("selling_price", F), ("margin_per_unit", F), ("inventory_value", F),
    ("days_of_supply", L))

PRODUCT_COSTS = _schema(
    ("asin", S), ("date", D), ("cost_of_goods_sold", F), ("platform_fees", F),
    ("fulfillment_fees", F), ("storage_fees", F), ("payment_terms_days", L),
    ("currency_rate", F), ("carrying_cost_rate", F))

TOUCHPOINTS = _schema(
    ("customer_id", S), ("touchpoint_id", S), ("platform", S), ("touchpoint_type", S),
    ("timestamp", TS), ("campaign_id", S), ("keyword_id", S),
    ("conversion_timestamp", TS), ("conversion_value", F), ("attribution_weight", F),
    ("ingested_at", TS))

API_EXPORTS = _schema(
    ("export_id", L), ("platform", S), ("endpoint", S), ("fetched_at", TS), ("payload", S))

EXPERIMENTS = _schema(
    ("experiment_id", S), ("campaign_id", S), ("arm", S), ("date", D),
    ("revenue", F), ("spend", F))

CASH_FLOWS = _schema(("flow_id", L), ("campaign_id", S), ("date", D), ("amount", F))

BUDGET_BOUNDS = _schema(
    ("campaign_id", S), ("portfolio_id", L), ("min_share", F), ("max_share", F),
    ("min_budget", F), ("max_budget", F), ("updated_at", TS))

REWARD_EVENTS = _schema(
    ("event_id", L), ("campaign_id", S), ("reward", F), ("event_ts", TS),
    ("ingested_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "campaign_reports": CAMPAIGN_REPORTS,
    "keyword_reports": KEYWORD_REPORTS,
    "product_sales": PRODUCT_SALES,
    "product_costs": PRODUCT_COSTS,
    "touchpoints": TOUCHPOINTS,
    "api_exports": API_EXPORTS,
    "experiments": EXPERIMENTS,
    "cash_flows": CASH_FLOWS,
    "budget_bounds": BUDGET_BOUNDS,
    "reward_events": REWARD_EVENTS,
}

# Columns each loaded table must carry; a missing one fails the load.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "campaign_reports": ("campaign_id", "platform", "date", "spend", "sales"),
    "keyword_reports": ("keyword_id", "campaign_id", "keyword", "spend", "sales"),
    "product_sales": ("asin", "platform", "date", "total_sales"),
    "product_costs": ("asin", "date", "cost_of_goods_sold"),
    "touchpoints": ("customer_id", "touchpoint_id", "platform", "timestamp"),
}

# The five tables of the warehouse, in load order.
WAREHOUSE_TABLES = ("campaign_reports", "keyword_reports", "product_sales",
                    "product_costs", "touchpoints")


def numeric_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.NumericType)]
