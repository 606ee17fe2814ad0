"""Per campaign-day financial features.

All features are added as columns to one daily campaign table in a fixed
chain (product map -> resolved costs -> margins -> working capital -> cash
timing -> platform fees -> risk -> drawdown -> lifetime value -> efficiency
-> health), so every output keeps the daily table's row count and no
feature table is joined back to another.

Cost resolution per row: the product's own cost row for that date when it
exists, else the mean over all cost rows of the date, else a fixed default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions import clip, d1, ranks_overall
from spendlens.operators.campaigns import campaign_window

# Default costs when neither a matched nor a same-date cost row exists.
DEFAULT_COGS_RATE = 0.4            # of sales
DEFAULT_PLATFORM_FEE_RATE = 0.12   # of sales
DEFAULT_FULFILLMENT_PER_ORDER = 3.5
DEFAULT_STORAGE_FEE = 2.0
DEFAULT_PAYMENT_TERMS = 30
DEFAULT_CARRYING_RATE = 0.15
INVENTORY_DAYS = 45
PAYABLE_DAYS = 30
INVENTORY_SHARE_OF_SPEND = 0.3
ANNUAL_DISCOUNT_RATE = 0.12
DAILY_DISCOUNT_RATE = ANNUAL_DISCOUNT_RATE / 365.0

# Platform fee schedule: (share of sales, per order, per row); others use "other".
PLATFORM_FEES = {
    "amazon": (0.15, 3.5, 0.85),
    "walmart": (0.12, 3.00, 0.65),
    "other": (0.13, 3.25, 0.75),
}

RISK_WINDOW = 30
VAR_Z = 1.65
SHARPE_CLIP = 5.0

DEFAULT_CAMPAIGN_CLV = 250.0
DEFAULT_CLV_SALES_MULTIPLE = 1.2


# ---------------------------------------------------------------- product map

def campaign_product_map(campaign_ids: DataFrame, products: DataFrame) -> DataFrame:
    """Assign the i-th campaign (ascending id) the product at position i mod m.

    ``campaign_ids`` and ``products`` are single-column tables of campaign_id
    and asin.  Both are dimension tables (one row per campaign or product).
    With no products, asin = 'B' + the id without 'CAMP-', left-padded with
    '0' to 8 characters (longer ids are cut to 8).
    """
    camps = campaign_ids.select("campaign_id").where(F.col("campaign_id").isNotNull()).distinct()
    prods = products.select("asin").where(F.col("asin").isNotNull()).distinct()
    m = prods.count()
    if m == 0:
        return camps.select("campaign_id", F.concat(
            F.lit("B"), F.lpad(F.replace(F.col("campaign_id"), F.lit("CAMP-"), F.lit("")), 8, "0")
        ).alias("asin"))
    numbered_c = ranks_overall(camps, ["campaign_id"], "_slot").withColumn(
        "_slot", F.pmod(F.col("_slot") - 1, F.lit(m)))
    numbered_p = ranks_overall(prods, ["asin"], "_slot").withColumn("_slot", F.col("_slot") - 1)
    return numbered_c.join(numbered_p, "_slot").select("campaign_id", "asin")


# ------------------------------------------------------------- resolved costs

def cost_lookups(costs_clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(matched cost rows by (asin, date), per-date means of the cost columns).

    Cleaned cost rows hold one row per (asin, date): rows equal in those keys
    are copies, counted once by the cleaning.
    """
    matched = costs_clean.select(
        "asin", "date",
        *[F.col(c).alias(f"_m_{c}") for c in (
            "cost_of_goods_sold", "platform_fees", "fulfillment_fees", "storage_fees",
            "payment_terms_days", "carrying_cost_rate")])
    means = costs_clean.groupBy("date").agg(
        F.avg("cost_of_goods_sold").alias("_d_cost_of_goods_sold"),
        F.avg("platform_fees").alias("_d_platform_fees"),
        F.avg("fulfillment_fees").alias("_d_fulfillment_fees"),
        F.avg("payment_terms_days").alias("_d_payment_terms_days"),
        F.avg("carrying_cost_rate").alias("_d_carrying_cost_rate"))
    return matched, means


def with_resolved_costs(daily: DataFrame, product_map: DataFrame,
                        costs_clean: DataFrame) -> DataFrame:
    """Attach asin and the resolved cost columns to each daily row.

    Both lookups are left joins that keep the daily row count: the product
    map has one row per campaign, matched costs one per (asin, date) and the
    means one per date.
    """
    matched, means = cost_lookups(costs_clean)
    out = (daily.join(product_map, "campaign_id", "left")
           .join(matched, ["asin", "date"], "left")
           .join(means, "date", "left"))
    sales, orders = F.col("sales"), F.col("orders")
    return out.withColumns({
        "cost_of_goods_sold": F.coalesce("_m_cost_of_goods_sold", "_d_cost_of_goods_sold",
                                         DEFAULT_COGS_RATE * sales),
        "platform_fees": F.coalesce("_m_platform_fees", "_d_platform_fees",
                                    DEFAULT_PLATFORM_FEE_RATE * sales),
        "fulfillment_fees": F.coalesce("_m_fulfillment_fees", "_d_fulfillment_fees",
                                       DEFAULT_FULFILLMENT_PER_ORDER * orders),
        "storage_fees": F.coalesce("_m_storage_fees", F.lit(DEFAULT_STORAGE_FEE)),
        "payment_terms_days": F.coalesce(
            F.col("_m_payment_terms_days"),
            F.floor("_d_payment_terms_days").cast("bigint"),
            F.lit(DEFAULT_PAYMENT_TERMS).cast("bigint")).cast("bigint"),
        "carrying_cost_rate": F.coalesce("_m_carrying_cost_rate", "_d_carrying_cost_rate",
                                         F.lit(DEFAULT_CARRYING_RATE)),
    }).drop(*[c for c in out.columns if c.startswith("_m_") or c.startswith("_d_")])


# ---------------------------------------------------------------- margins etc.

def with_true_margins(df: DataFrame) -> DataFrame:
    """Net revenue, variable costs, contribution margin and margin-based returns.

    true_roas here divides the contribution margin (spend included in the
    costs) by spend; ratios divide by 1 on a zero divisor.
    """
    sales, spend = F.col("sales"), F.col("spend")
    out = df.withColumns({
        "net_revenue": sales - F.col("platform_fees"),
        "total_variable_costs": F.col("cost_of_goods_sold") + F.col("fulfillment_fees")
        + F.col("storage_fees") + spend,
    }).withColumn("contribution_margin", F.col("net_revenue") - F.col("total_variable_costs"))
    margin = F.col("contribution_margin")
    return out.withColumns({
        "contribution_margin_rate": d1(margin, sales),
        "breakeven_acos": d1(margin, sales),
        "true_roas": d1(margin, spend),
        "basic_roas": d1(sales, spend),
    })


def with_working_capital(df: DataFrame) -> DataFrame:
    """Receivables, inventory and payables on a 30-day basis and their cost."""
    sales, spend, terms = F.col("sales"), F.col("spend"), F.col("payment_terms_days")
    out = df.withColumns({
        "accounts_receivable": sales * terms / F.lit(30.0),
        "inventory_investment": F.lit(INVENTORY_SHARE_OF_SPEND) * spend
        * F.lit(INVENTORY_DAYS / 30.0),
        "accounts_payable": spend * F.lit(PAYABLE_DAYS / 30.0),
    }).withColumn("net_working_capital", F.col("accounts_receivable")
                  + F.col("inventory_investment") - F.col("accounts_payable"))
    out = out.withColumn("wc_carrying_cost", F.col("net_working_capital")
                         * (F.col("carrying_cost_rate") / F.lit(365.0)) * terms)
    return out.withColumn("wc_adjusted_roas", d1(sales - F.col("wc_carrying_cost"), spend))


def with_cash_flow_timing(df: DataFrame) -> DataFrame:
    """When sales turn into cash under the payment terms, and their present value."""
    days = F.col("payment_terms_days")
    out = df.withColumns({
        "days_to_payment": days.cast("bigint"),
        "cash_inflow_date": F.date_add(F.col("date"), days.cast("int")),
        "discount_factor": F.pow(F.lit(1.0 + DAILY_DISCOUNT_RATE), -days.cast("double")),
    }).withColumn("npv_sales", F.col("sales") * F.col("discount_factor"))
    return out.withColumns({
        "npv_roas": d1(F.col("npv_sales"), F.col("spend")),
        "cash_flow_impact": F.col("sales") - F.col("npv_sales"),
    })


def _fee(platform: Column, index: int) -> Column:
    expr = F.when(platform == "amazon", PLATFORM_FEES["amazon"][index])
    expr = expr.when(platform == "walmart", PLATFORM_FEES["walmart"][index])
    return expr.otherwise(PLATFORM_FEES["other"][index])


def with_platform_profitability(df: DataFrame) -> DataFrame:
    """Fees by the platform's schedule (by platform alone) and what is left."""
    p = F.col("platform")
    costs = _fee(p, 0) * F.col("sales") + _fee(p, 1) * F.col("orders") + _fee(p, 2)
    out = df.withColumn("total_platform_costs", costs)
    out = out.withColumn("platform_adjusted_revenue",
                         F.col("sales") - F.col("total_platform_costs"))
    adj = F.col("platform_adjusted_revenue")
    return out.withColumns({
        "platform_adjusted_roas": d1(adj, F.col("spend")),
        "platform_margin_rate": d1(adj, F.col("sales")),
        "platform_profit": adj - F.col("spend"),
    })


def with_rolling_risk(df: DataFrame, table_roas_sd: float | None) -> DataFrame:
    """Trailing 30-row ROAS mean and volatility, Sharpe-style ratio, 95% VaR.

    A one-row frame has no sample deviation and takes ``table_roas_sd`` (the
    deviation of roas over the whole daily table); a zero deviation becomes
    0.1.
    """
    frame = campaign_window().rowsBetween(1 - RISK_WINDOW, 0)
    out = df.withColumns({
        "roas_rolling_mean": F.avg("roas").over(frame),
        "_sd": F.stddev_samp("roas").over(frame),
    })
    sd = F.coalesce(F.col("_sd"), F.lit(table_roas_sd).cast("double"))
    out = out.withColumn("roas_rolling_std", F.when(sd == 0, F.lit(0.1)).otherwise(sd))
    std = F.col("roas_rolling_std")
    out = out.withColumn("excess_roas", F.col("roas") - F.lit(1.0 + DAILY_DISCOUNT_RATE))
    ratio = F.when(std.isNotNull() & (std != 0), F.col("excess_roas") / F.when(std != 0, std))
    return out.withColumns({
        "sharpe_ratio": F.coalesce(clip(ratio, -SHARPE_CLIP, SHARPE_CLIP), F.lit(0.0)),
        "roas_var_95": F.col("roas_rolling_mean") - F.lit(VAR_Z) * std,
    }).drop("_sd")


def with_drawdown(df: DataFrame) -> DataFrame:
    """Running ROAS peak, drawdown from it, worst drawdown so far, risk score."""
    running = campaign_window().rowsBetween(Window.unboundedPreceding, 0)
    out = df.withColumn("roas_cummax", F.max("roas").over(running))
    out = out.withColumn("drawdown", d1(F.col("roas") - F.col("roas_cummax"),
                                        F.col("roas_cummax")))
    out = out.withColumn("max_drawdown", F.min("drawdown").over(running))
    score = (F.lit(50.0) + F.lit(10.0) * clip(F.col("sharpe_ratio"), -2.0, 2.0)
             + F.lit(50.0) * clip(F.col("max_drawdown"), -0.5, 0.0))
    return out.withColumn("risk_score", clip(score, 0.0, 100.0))


def with_campaign_clv(df: DataFrame, campaign_clv: DataFrame | None) -> DataFrame:
    """campaign_clv and clv_adjusted_attribution per (campaign_id, date).

    Unmatched rows (or no touchpoints at all) take 250 and 1.2 x sales.
    """
    if campaign_clv is None:
        return df.withColumns({
            "campaign_clv": F.lit(DEFAULT_CAMPAIGN_CLV),
            "clv_adjusted_attribution": F.lit(DEFAULT_CLV_SALES_MULTIPLE) * F.col("sales")})
    right = campaign_clv.select(
        "campaign_id", "date", F.col("clv").alias("_clv"),
        F.col("clv_adjusted_attribution").alias("_clv_adj"), F.lit(True).alias("_clv_hit"))
    out = df.join(right, ["campaign_id", "date"], "left")
    hit = F.coalesce(F.col("_clv_hit"), F.lit(False))
    return out.withColumns({
        "campaign_clv": F.when(hit, F.col("_clv")).otherwise(F.lit(DEFAULT_CAMPAIGN_CLV)),
        "clv_adjusted_attribution": F.when(hit, F.col("_clv_adj"))
        .otherwise(F.lit(DEFAULT_CLV_SALES_MULTIPLE) * F.col("sales")),
    }).drop("_clv", "_clv_adj", "_clv_hit")


def with_efficiency(df: DataFrame) -> DataFrame:
    """Efficiency ratios (divide by 1 on a zero divisor)."""
    out = df.withColumns({
        "cost_efficiency": d1(F.col("contribution_margin"), F.col("total_variable_costs")),
        "advertising_efficiency": d1(F.col("sales"), F.col("spend")),
        "platform_cost_efficiency": d1(F.col("sales"), F.col("total_platform_costs")),
        "wc_efficiency": d1(F.col("sales"), F.abs(F.col("net_working_capital"))),
    })
    return out.withColumn("margin_efficiency",
                          F.col("contribution_margin_rate") * F.col("advertising_efficiency"))


def _score(x: Column, target: float) -> Column:
    return clip(x / F.lit(target), 0.0, 2.0) / F.lit(2.0)


def with_financial_health(df: DataFrame) -> DataFrame:
    """0-100 health score from true ROAS, margin rate, Sharpe and efficiency."""
    raw = (0.3 * _score(F.col("true_roas"), 3.0)
           + 0.25 * _score(F.col("contribution_margin_rate"), 0.3)
           + 0.25 * _score(F.col("sharpe_ratio"), 1.0)
           + 0.2 * _score(F.col("margin_efficiency"), 1.0))
    return df.withColumn("financial_health_score", clip(F.lit(100.0) * raw, 0.0, 100.0))


def with_portfolio_beta(df: DataFrame, beta_min_rows: int = 5) -> DataFrame:
    """Daily spend-weighted portfolio ROAS and each campaign's correlation with it.

    portfolio_roas = sum(true_roas x spend) / total spend of the date (divide
    by 1 on a zero total), so one aggregate per date (a small table, one row
    per date) is joined back; the correlation is a window over one
    campaign's rows, bounded by the days it ran.
    """
    daily = df.groupBy("date").agg(
        F.sum("spend").alias("total_daily_spend"),
        F.sum(F.col("true_roas") * F.col("spend")).alias("_weighted"))
    out = df.join(daily, "date", "left")
    out = out.withColumns({
        "portfolio_weight": d1(F.col("spend"), F.col("total_daily_spend")),
        "portfolio_roas": d1(F.col("_weighted"), F.col("total_daily_spend")),
    }).drop("_weighted")
    camp = Window.partitionBy("campaign_id")
    x, y = F.col("true_roas"), F.col("portfolio_roas")
    n = F.count(F.lit(1)).over(camp)
    defined = ((F.min(x).over(camp) < F.max(x).over(camp))
               & (F.min(y).over(camp) < F.max(y).over(camp)))
    denom = F.stddev_samp(x).over(camp) * F.stddev_samp(y).over(camp)
    corr = F.covar_samp(x, y).over(camp) / F.when(denom > 0, denom)
    beta = F.when((n > beta_min_rows) & defined & (denom > 0), corr)
    return out.withColumn("campaign_beta", F.coalesce(beta, F.lit(1.0)))


# ------------------------------------------------------------ column lists

TRUE_MARGIN_COLUMNS = (
    "campaign_id", "platform", "date", "asin", "sales", "spend", "orders",
    "cost_of_goods_sold", "platform_fees", "fulfillment_fees", "storage_fees", "net_revenue",
    "total_variable_costs", "contribution_margin", "contribution_margin_rate",
    "breakeven_acos", "true_roas", "basic_roas")
WORKING_CAPITAL_COLUMNS = (
    "campaign_id", "platform", "date", "payment_terms_days", "accounts_receivable",
    "inventory_investment", "accounts_payable", "net_working_capital", "wc_carrying_cost",
    "wc_adjusted_roas")
CASH_FLOW_COLUMNS = (
    "campaign_id", "platform", "date", "days_to_payment", "cash_inflow_date",
    "discount_factor", "npv_sales", "npv_roas", "cash_flow_impact")
PLATFORM_COLUMNS = (
    "campaign_id", "platform", "date", "total_platform_costs", "platform_adjusted_revenue",
    "platform_adjusted_roas", "platform_margin_rate", "platform_profit")
RISK_COLUMNS = (
    "campaign_id", "platform", "date", "roas", "roas_rolling_mean", "roas_rolling_std",
    "excess_roas", "sharpe_ratio", "roas_var_95")
DRAWDOWN_COLUMNS = (
    "campaign_id", "platform", "date", "roas_cummax", "drawdown", "max_drawdown", "risk_score")
MATRIX_COLUMNS = (
    "campaign_id", "platform", "date", "campaign_clv", "clv_adjusted_attribution",
    "cost_efficiency", "advertising_efficiency", "platform_cost_efficiency", "wc_efficiency",
    "margin_efficiency", "financial_health_score")
BETA_COLUMNS = (
    "campaign_id", "platform", "date", "total_daily_spend", "portfolio_weight",
    "portfolio_roas", "campaign_beta")
