"""Tables that people review: keywords, products, restated lines, alerts, return breakdowns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.functions.expr import d0, d1
from spendlens.operators import roi

MEASURES = ("impressions", "clicks", "spend", "sales", "orders")


def _plain_text(text: Column) -> Column:
    """Lower case, with every run of white space of any kind as one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)[\s\p{Z}]+", " "))


def keyword_efficiency(keyword_rows: DataFrame) -> DataFrame:
    """Spend and its returns per campaign, match type and keyword text."""
    keys = ["campaign_id", "match_type", "keyword_text"]
    rows = (keyword_rows.dropDuplicates().fillna(0, list(MEASURES))
            .withColumn("keyword_text", _plain_text(F.col("keyword")))
            .withColumn("match_type", _plain_text(F.col("match_type"))))
    per = rows.groupBy(*keys).agg(*(F.sum(m).alias(m) for m in MEASURES), F.avg("bid").alias("avg_bid"))
    total = per.groupBy(F.col("campaign_id").alias("c"), F.col("match_type").alias("m")).agg(
        F.sum("spend").alias("total"))
    return per.join(total, F.col("campaign_id").eqNullSafe(F.col("c"))
                    & F.col("match_type").eqNullSafe(F.col("m"))).select(
        *keys, *MEASURES, d1("sales", "spend").alias("roas"), d1("spend", "sales").alias("acos"),
        d1("spend", "clicks").alias("cpc"), "avg_bid", d0("spend", "total").alias("spend_share"))


def restated_lines(lines: DataFrame) -> DataFrame:
    """Each later version of a report line with the change from the version before."""
    line = ["campaign_id", "ad_group_id", "date"]
    versions = (lines.dropDuplicates().groupBy(*line, "ingested_at")
                .agg(*(F.sum(F.coalesce(m, F.lit(0.0))).alias(m) for m in ("spend", "sales"))))
    order = Window.partitionBy(*line).orderBy("ingested_at")
    before = versions.withColumns({
        "version": F.row_number().over(order),
        **{f"previous_{c}": F.lag(c).over(order) for c in ("ingested_at", "spend", "sales")}})
    return before.where("version > 1").select(
        *line, "ingested_at", "previous_ingested_at",
        "previous_spend", "spend", (F.col("spend") - F.col("previous_spend")).alias("spend_change"),
        "previous_sales", "sales", (F.col("sales") - F.col("previous_sales")).alias("sales_change"))


def return_breakdown(lines_clean: DataFrame) -> DataFrame:
    """The amounts behind each campaign's lifetime, working-capital and tax-adjusted returns."""
    per = lines_clean.groupBy("campaign_id").agg(
        F.sum("sales").cast("double").alias("revenue"), F.sum("spend").cast("double").alias("spend"),
        F.sum("orders").alias("orders"))
    revenue, spend = F.col("revenue"), F.col("spend")
    value = revenue / F.greatest("orders", F.lit(1)).cast("double")
    monthly = value * (roi.GROSS_MARGIN * roi.ORDER_FREQUENCY / 12)
    income = revenue - spend
    tax = F.greatest(F.lit(0.0), roi.TAX_RATE * income)
    receivable = revenue * roi.RECEIVABLE_DAYS / 365
    inventory = roi.INVENTORY_SHARE * spend * roi.INVENTORY_DAYS / 365
    payable = spend * roi.PAYABLE_DAYS / 365
    carrying = roi.working_capital_cost(revenue, spend)
    amounts = {
        "customer_lifetime_value": roi.clv_value(value),
        "clv_multiple": d0(roi.clv_value(value), value),
        "payback_period_months": F.when(value > 0, spend / F.when(value > 0, monthly)),
        "accounts_receivable": receivable,
        "inventory_investment": inventory,
        "accounts_payable": payable,
        "net_working_capital": receivable + inventory - payable,
        "wc_carrying_cost": carrying,
        "wc_impact_percentage": 100 * d0(carrying, revenue),
        "taxable_income": income,
        "tax_liability": tax,
        "after_tax_profit": income - tax,
        "tax_shield_value": roi.TAX_RATE * spend,
        "effective_ad_cost": spend - roi.TAX_RATE * spend,
    }
    return per.select("campaign_id", *(amount.alias(name) for name, amount in amounts.items()))


def product_profitability(product_sales: DataFrame, product_costs: DataFrame, lines: DataFrame) -> DataFrame:
    """What is left of a product's daily sales after costs, fees and advertising."""
    def total(column: str) -> Column:
        return F.sum(F.coalesce(column, F.lit(0))).alias(column)

    key = ["asin", "date"]
    sold = product_sales.dropDuplicates().groupBy(*key).agg(
        total("total_sales"), total("units_sold"),
        *(F.avg(c).alias(c) for c in ("selling_price", "cost_per_unit", "margin_per_unit")))
    advertised = lines.where("asin is not null").dropDuplicates().groupBy(*key).agg(
        total("spend"), total("sales")).withColumnsRenamed({"spend": "ad_spend", "sales": "ad_sales"})
    fees = ["cost_of_goods_sold", "platform_fees", "fulfillment_fees", "storage_fees"]
    costs = product_costs.dropDuplicates().groupBy(*key).agg(*(total(c) for c in fees)).withColumn(
        "known", reduce(lambda a, b: a + b, map(F.col, fees)))
    rows = (sold.join(advertised, key, "full").fillna(0, ["total_sales", "units_sold", "ad_spend", "ad_sales"])
            .join(costs.select(*key, "known"), key, "left"))
    sales = F.col("total_sales")
    usual = (0.4 + 0.12) * sales + 3.5 * F.col("units_sold") + 2
    return rows.withColumn("total_costs", F.coalesce("known", usual)).select(
        *key, "total_sales", "units_sold", "selling_price", "cost_per_unit", "margin_per_unit", "ad_spend",
        "ad_sales", "total_costs", (sales - F.col("total_costs") - F.col("ad_spend")).alias("profit"),
        F.when(sales != 0, F.col("ad_spend") / F.when(sales != 0, sales)).alias("total_acos"))


def performance_alerts(daily: DataFrame, bounds: DataFrame) -> DataFrame:
    """Campaigns whose last eight days sold or returned much less, or overran their budget."""
    last = daily.agg(F.max("date")).first()[0]
    age = F.datediff(F.lit(last).cast("date"), "date")

    def within(first: int, measure: str) -> Column:
        return F.sum(F.when(age.between(first, first + 7), F.col(measure)).otherwise(0.0))

    per = daily.where(age < 16).groupBy("campaign_id").agg(
        *(within(first, m).alias(f"{m}_{name}") for m in ("sales", "spend")
          for first, name in ((0, "now"), (8, "before"))))
    limits = bounds.groupBy("campaign_id").agg(F.max("max_budget").alias("max_budget"))
    spent = (F.col("spend_now") > 0) & (F.col("spend_before") > 0)
    alerts = {
        "performance_decline": (F.col("sales_before"), F.col("sales_now"), -0.15),
        "roas_decline": (F.when(spent, d0("sales_before", "spend_before")), d0("sales_now", "spend_now"), -0.2),
        "budget_overrun": (F.col("max_budget"), F.col("spend_now"), 0.1),
    }
    rows = per.join(limits, "campaign_id", "left").select("campaign_id", F.explode(F.array(*(
        F.struct(F.lit(name).alias("alert"), baseline.cast("double").alias("baseline"),
                 observed.cast("double").alias("observed"), F.lit(limit).alias("limit"))
        for name, (baseline, observed, limit) in alerts.items()))).alias("a")).select("campaign_id", "a.*")
    beyond = F.col("baseline") * (1 + F.col("limit"))
    raised = F.when(F.col("limit") < 0, F.col("observed") < beyond).otherwise(F.col("observed") > beyond)
    return rows.where((F.col("baseline") > 0) & raised).select(
        "campaign_id", "alert", "baseline", "observed",
        (F.col("observed") / F.when(F.col("baseline") > 0, F.col("baseline")) - 1).alias("change"))


def recommendations_by_category(recommendations: DataFrame) -> DataFrame:
    """The recommendations of each category, counted by priority."""
    return recommendations.groupBy(F.coalesce("category", F.lit("Other")).alias("category")).agg(
        F.count(F.lit(1)).alias("recommendations"),
        *(F.count_if(F.col("priority") == p).alias(p.lower()) for p in ("High", "Medium", "Low")),
        F.array_sort(F.collect_list("rule")).alias("rules"))


def beside_attribution(attributed: DataFrame, reported: DataFrame, keys: list[str]) -> DataFrame:
    """Totals of two sources side by side, matched on ``keys`` with NULL equal to NULL."""
    rows = attributed.unionByName(reported, allowMissingColumns=True)
    measures = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures))


PRODUCT_COST_COLUMNS = ("cost_of_goods_sold", "platform_fees", "fulfillment_fees", "storage_fees",
                        "payment_terms_days", "carrying_cost_rate")


def campaign_product_days(lines: DataFrame, sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Ad results per campaign, platform, day and product, beside the product's own figures.

    Products are brought to one row a day before they are joined, so none
    multiplies a campaign's row.  What is unknown stays NULL.
    """
    day = ["asin", "date"]
    ads = lines.dropDuplicates().groupBy("campaign_id", "platform", "date", "asin").agg(
        *(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("spend", "sales", "orders")))
    sold = sales.dropDuplicates().groupBy(*day).agg(
        F.sum("total_sales").alias("total_sales"), F.sum("units_sold").alias("units_sold"),
        *(F.avg(c).alias(c) for c in ("cost_per_unit", "selling_price", "margin_per_unit")))
    cost = costs.dropDuplicates(day).select(*day, *PRODUCT_COST_COLUMNS)
    return ads.join(sold, day, "left").join(cost, day, "left").select(
        "campaign_id", "platform", "date", "asin", "spend", "sales", "orders", "total_sales", "units_sold",
        "cost_per_unit", "selling_price", "margin_per_unit", *PRODUCT_COST_COLUMNS)


def keyword_phrases(keywords: DataFrame, longest: int = 3) -> DataFrame:
    """Spend and sales per phrase of up to ``longest`` neighbouring words of all keywords.

    Rows are first added up per keyword text, with case and white space made
    equal, so each text is cut into phrases once.
    """
    text = F.trim(F.regexp_replace(F.lower("keyword"), r"(?U)\s+", " "))
    sums = ("clicks", "orders", "spend", "sales")
    texts = (keywords.dropDuplicates().withColumn("text", text).where(F.col("text") != "").groupBy("text")
             .agg(*(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in sums)).withColumn("all", F.split("text", " ")))

    def phrases(size: int) -> Column:
        starts = F.when(F.size("all") >= size, F.sequence(F.lit(1), F.size("all") - size + 1)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda k: F.struct(
            F.array_join(F.slice("all", k, size), " ").alias("phrase"), F.lit(size).alias("words")))

    held = texts.select(*sums, F.inline(F.array_distinct(F.concat(*map(phrases, range(1, longest + 1))))))
    return held.groupBy("phrase", "words").agg(
        F.count(F.lit(1)).alias("keywords"), *(F.sum(c).alias(c) for c in sums)).withColumn(
        "roas", d1("sales", "spend"))


def audience_overlap(touchpoints: DataFrame) -> DataFrame:
    """How many customers each pair of campaigns shares; only pairs that share one are formed."""
    reached = touchpoints.where(F.col("campaign_id").isNotNull()).select("campaign_id", "customer_id").distinct()
    sizes = reached.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("customers"))
    a, b = (reached.withColumnRenamed("campaign_id", name) for name in ("campaign_a", "campaign_b"))
    shared = a.join(b, "customer_id").where("campaign_a < campaign_b").groupBy("campaign_a", "campaign_b").agg(
        F.count(F.lit(1)).alias("shared"))
    for side in "ab":
        shared = shared.join(sizes.select(F.col("campaign_id").alias(f"campaign_{side}"),
                                          F.col("customers").alias(f"customers_{side}")), f"campaign_{side}")
    return shared.select("campaign_a", "campaign_b", "customers_a", "customers_b", "shared",
                         (F.col("shared") / F.least("customers_a", "customers_b")).alias("overlap"))
