"""Hand-worked values of the budget, summary and report tables."""

from __future__ import annotations

import datetime as dt

import pytest

from spendlens.operators import budget, finance, report, summaries
from spendlens.plans import report as jobs

ALLOCATION = ("portfolio_id long, campaign_id string, share double, allocation double, "
              "expected_return double, expected_risk double, sharpe double")


@pytest.fixture(scope="module")
def allocation(spark):
    return spark.createDataFrame([
        (1, "a", 0.75, 750.0, 3.0, 1.5, 2.0), (1, "b", 0.25, 250.0, 3.0, 1.5, 2.0),
        (2, "c", 1.0, 1000.0, 5.0, 0.5, 10.0)], ALLOCATION)


@pytest.fixture(scope="module")
def current(spark):
    return spark.createDataFrame([(1, "a", 500.0), (1, "b", 240.0), (1, "gone", 60.0)],
                                 "portfolio_id long, campaign_id string, current_spend double")


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_allocation_comparison_and_reallocation(allocation, current):
    comparison = budget.allocation_comparison(current, allocation)
    found = by(comparison, "campaign_id")
    assert (found["a"]["difference"], found["a"]["change_pct"]) == (250.0, 50.0)
    assert (found["c"]["difference"], found["c"]["change_pct"]) == (1000.0, 0.0)
    assert (found["gone"]["difference"], found["gone"]["change_pct"]) == (-60.0, -100.0)
    moves = by(budget.reallocation(comparison, allocation), "campaign_id")
    assert set(moves) == {"a", "c"}  # b moves by 4 percent, and "gone" has no optimal share
    assert (moves["a"]["rank"], moves["a"]["top_3"], moves["a"]["total_abs_change"]) == (1, True, 250.0)
    assert moves["a"]["improvement_potential"] == 2.0


def test_reallocation_ranks_ties_by_campaign(spark):
    rows = [(1, c, 0.2, 100.0, 1.0, 1.0, 1.0) for c in "edcba"]
    allocation = spark.createDataFrame(rows, ALLOCATION)
    nothing = spark.createDataFrame([], "portfolio_id long, campaign_id string, current_spend double")
    moves = by(budget.reallocation(budget.allocation_comparison(nothing, allocation), allocation), "campaign_id")
    assert [moves[c]["rank"] for c in "abcde"] == [1, 2, 3, 4, 5]
    assert [moves[c]["top_3"] for c in "abcde"] == [True] * 3 + [False] * 2


def test_expected_performance(spark, allocation, current):
    returns = spark.createDataFrame([(1, "a", 4.0), (1, "b", 2.0)],
                                    "portfolio_id long, campaign_id string, mu double")
    found = by(budget.expected_performance(allocation, returns, current), "portfolio_id")
    one, two = found[1], found[2]
    assert (one["spend"], one["revenue"], one["roas"], one["profit"]) == (1000.0, 3500.0, 3.5, 2500.0)
    assert one["current_roas"] == pytest.approx((2000 + 480 + 60) / 800)
    assert one["gap_pct"] == pytest.approx(100 * (3.5 - 3.175) / 3.175)
    # a campaign without an expected return counts with 1, a portfolio without spend with 0
    assert (two["revenue"], two["current_roas"], two["gap_pct"]) == (1000.0, 0.0, 0.0)


def test_diversification_and_scenarios(allocation):
    spread = by(budget.diversification(allocation), "portfolio_id")
    assert spread[1]["concentration"] == 0.625 and spread[1]["diversification_score"] == 0.375
    assert [spread[k]["effective_campaigns"] for k in (1, 2)] == [1, 1]
    found = by(budget.budget_scenarios(allocation), "portfolio_id", "scenario")
    assert len(found) == 8
    assert {s: found[1, s]["budget"] for s in ("Conservative", "Current", "Aggressive", "Expansion")} == {
        "Conservative": 80_000.0, "Current": 100_000.0, "Aggressive": 120_000.0, "Expansion": 150_000.0}
    assert found[1, "Expansion"]["expected_return"] == pytest.approx(3 * 1.5 ** 0.8)
    assert found[1, "Conservative"]["expected_risk"] == pytest.approx(1.5 * 0.8 ** 0.5)


def test_efficiency_and_health_score(spark):
    rows = spark.createDataFrame(
        [("a", 60.0, 30.0, 200.0, 50.0, 20.0, -40.0, 0.3, 3.0, 0.5), ("zero", 5.0, 0.0, 7.0, 0.0, 0.0, 0.0, -1.0, 0.0, 9.0)],
        "campaign_id string, contribution_margin double, total_variable_costs double, sales double, spend double, "
        "total_platform_costs double, net_working_capital double, contribution_margin_rate double, "
        "true_roas double, sharpe_ratio double")
    found = by(finance.with_financial_health(finance.with_efficiency(rows)), "campaign_id")
    a, zero = found["a"], found["zero"]
    assert (a["cost_efficiency"], a["advertising_efficiency"], a["platform_cost_efficiency"], a["wc_efficiency"]) == (
        2.0, 4.0, 10.0, 5.0)
    assert a["margin_efficiency"] == pytest.approx(1.2)
    assert a["financial_health_score"] == pytest.approx(100 * (0.3 * 0.5 + 0.25 * 0.5 + 0.25 * 0.25 + 0.2 * 0.6))
    assert (zero["cost_efficiency"], zero["advertising_efficiency"], zero["wc_efficiency"]) == (5.0, 7.0, 7.0)
    assert zero["financial_health_score"] == pytest.approx(25.0)  # only the capped Sharpe ratio counts


def test_platform_summary_rounds_half_to_even(spark):
    rows = spark.createDataFrame([("amazon", 1.0, 0.5, 10.0), ("amazon", 1.125, 0.25, 20.0), ("Amazon", 2.0, 0.0, 1.0)],
                                 "platform string, true_roas double, contribution_margin_rate double, "
                                 "financial_health_score double")
    found = by(summaries.platform_summary(rows), "platform")
    assert tuple(found["amazon"])[1:] == (1.062, 0.375, 15.0)
    assert found["Amazon"]["mean_true_roas"] == 2.0


def test_portfolio_risk(spark):
    rows = spark.createDataFrame([(0.2, 5.0, 1.0, -0.5, 2.0), (0.4, 7.0, 3.0, -0.1, 1.0)],
                                 "contribution_margin_rate double, wc_carrying_cost double, roas_rolling_std double, "
                                 "max_drawdown double, sharpe_ratio double")
    assert tuple(summaries.portfolio_risk(rows).first()) == pytest.approx((0.3, 12.0, 2.0, -0.5, 1.5))


def test_efficiency_volatility_trend(spark):
    day = dt.date(2025, 6, 1)
    rows = [("c", day + dt.timedelta(days=k), "amazon", float(k), float(k * k)) for k in range(12)]
    kind = "campaign_id string, date date, platform string, margin_efficiency double, roas_rolling_std double"
    found = summaries.efficiency_volatility_trend(spark.createDataFrame(rows[::-1], kind)).first()
    assert tuple(found) == pytest.approx((5.5, 2.0, 506 / 12, 121.0, (505 - 285) / 10))
    few = summaries.efficiency_volatility_trend(spark.createDataFrame(rows[:4], kind)).first()
    assert (few["efficiency_trend"], few["volatility_trend"]) == (0.0, 0.0)


def test_campaign_ranking_breaks_ties_by_campaign(spark):
    rows = [("b", 2.0), ("a", 2.0), ("c", 1.0), ("c", 4.0), ("d", 0.5), ("none", None), ("e", 0.4)]
    found = by(summaries.campaign_ranking(spark.createDataFrame(
        rows, "campaign_id string, composite_roi_score double")), "campaign_id")
    assert sorted(found, key=lambda c: found[c]["rank"]) == ["c", "a", "b", "d", "e", "none"]
    assert [found[c]["top_5"] for c in ("e", "none")] == [True, False]
    assert found["d"]["underperforming"] and not found["a"]["underperforming"]


def test_recommendations_and_rollup(spark):
    table = report.recommendations(spark, {"weak_touchpoints": 4, "underperforming_campaigns": 0,
                                           "budget_reallocation": 2, "declining_forecast": 1})
    found = by(table, "rule")
    assert {r: found[r]["evidence"] for r in found} == {
        "weak_touchpoints": 4, "budget_reallocation": 2, "declining_forecast": 1,
        "data_quality": None, "model_retraining": None}
    rollup = report.recommendation_rollup(table).first()
    assert (rollup["high"], rollup["medium"], rollup["low"]) == (1, 3, 1)
    assert rollup["short_term"] == ["budget_reallocation", "data_quality", "declining_forecast"]
    assert (rollup["confidence"], rollup["impact_tier"], rollup["timeline"]) == ("medium", "medium", "60-90 days")


@pytest.fixture(scope="module")
def roi(spark):
    return spark.createDataFrame(
        [(100.0, 300.0, 2.0, 1.0, 4.0, 1.5, 5, 50.0), (300.0, 500.0, 4.0, 2.0, 6.0, 2.5, 3, 70.0)],
        "spend double, sales double, true_roas double, contribution_roas double, clv_roas double, "
        "composite_roi_score double, orders long, customer_lifetime_value double")


def test_executive_summary(spark, roi, allocation):
    table = report.recommendations(spark, {"weak_touchpoints": 4, "underperforming_campaigns": 3})
    found = report.executive_summary(spark, roi, allocation, table).first()
    # each portfolio counts once, however many campaigns it has
    assert tuple(found)[:6] == (3.0, 1.5, 800.0, 400.0, 4.0, 1.0)
    assert (found["issues"], found["opportunities"], found["status"]) == (2, 1, "moderate_risk")
    assert sorted(found["next_actions"]) == ["underperforming_campaigns", "weak_touchpoints"]


def test_kpis(spark, roi, allocation):
    carrying = spark.createDataFrame([(3.0,), (4.0,)], "wc_carrying_cost double")
    touches = spark.createDataFrame([("x", "amazon", 10.0), ("x", "walmart", 20.0), ("y", "walmart", 10.0)],
                                    "customer_id string, platform string, attributed_revenue double")
    matrix = spark.createDataFrame([(1.0,), (2.0,)], "margin_efficiency double")
    found = {(r["section"], r["kpi"]): r["value"] for r in report.kpi_table(
        spark, roi, carrying, touches, allocation, matrix).collect()}
    assert found == pytest.approx({
        ("financial", "total_spend"): 400, ("financial", "total_revenue"): 800,
        ("financial", "total_carrying_cost"): 7, ("financial", "total_tax_shield"): 100,
        ("financial", "mean_true_roas"): 3, ("financial", "mean_contribution_roas"): 1.5,
        ("financial", "mean_clv_roas"): 5, ("financial", "mean_composite_score"): 2,
        ("attribution", "mean_journey_length"): 1.5, ("attribution", "total_attributed_revenue"): 40,
        ("attribution", "attribution_efficiency"): 2 / 3, ("attribution", "channel_synergy"): 0.5,
        ("portfolio", "expected_return"): 4, ("portfolio", "expected_risk"): 1, ("portfolio", "sharpe"): 6,
        ("portfolio", "campaigns"): 3, ("portfolio", "improvement"): 3,
        ("efficiency", "cost_per_order"): 50, ("efficiency", "mean_clv"): 60,
        ("efficiency", "mean_margin_efficiency"): 1.5})


@pytest.mark.parametrize(("roas", "length", "model", "points", "score"), [
    (3.5, 2.0, 0.8, (20, 10, 15), 95.0), (2.5, 3.0, 0.6, (10, 0, 5), 65.0),
    (1.0, 9.0, 0.1, (-15, 0, 0), 35.0), (1.5, 3.0, 0.5, (0, 0, 0), 50.0), (None, None, None, (0, 0, 0), 50.0)])
def test_health_score(spark, roas, length, model, points, score):
    found = report.health_score(spark, roas, length, model).first()
    assert tuple(found)[3:] == (*points, score)


def test_full_analysis_succeeds_in_every_section(spark, small_dir):
    found = by(jobs.full_analysis(spark, small_dir), "section")
    assert {name: row["status"] for name, row in found.items()} == dict.fromkeys(
        ("attribution", "financial", "forecast", "budget", "recommendations", "summary"), "success")
    assert found["summary"]["rows"] == 1 and all(row["rows"] > 0 for row in found.values())
