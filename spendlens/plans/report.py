"""Report jobs: recommendations, summary, KPIs, health score and the full analysis.

``run_full_analysis`` runs the attribution, finance, forecast and budget
branches once each, writes every branch's table, and builds the report
sections from those written tables, so no branch is computed twice.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.operators import attribution_insights as I
from spendlens.operators import finance as FN
from spendlens.operators import report as RP
from spendlens.operators import summaries as G
from spendlens.operators.attribution import distinct_touchpoints
from spendlens.operators.campaigns import period_filter
from spendlens.plans import attribution as attribution_jobs
from spendlens.plans import budget as budget_jobs
from spendlens.plans import finance as finance_jobs
from spendlens.plans import forecast as forecast_jobs
from spendlens.plans import ingest
from spendlens.plans import models as model_jobs
from spendlens.session import materialize, scratch_path
from spendlens.sources import sinks
from spendlens.sources.tables import read_table

START, END = finance_jobs.ANALYSIS_START, finance_jobs.ANALYSIS_END


def evidence_counts(spark: SparkSession, data_dir: str, weak: DataFrame | None = None,
                    ranking: DataFrame | None = None, realloc: DataFrame | None = None,
                    declining: DataFrame | None = None) -> dict[str, int]:
    """Rows behind each data-driven recommendation rule."""
    weak = weak if weak is not None else attribution_jobs.weak_touchpoints(spark, data_dir)
    ranking = ranking if ranking is not None else finance_jobs.campaign_ranking(spark, data_dir)
    realloc = realloc if realloc is not None else budget_jobs.reallocation(spark, data_dir)
    declining = declining if declining is not None else \
        forecast_jobs.declining_campaigns(spark, data_dir)
    return {
        "weak_touchpoints": weak.count(),
        "underperforming_campaigns": ranking.where(F.col("underperforming")).count(),
        "budget_reallocation": realloc.count(),
        "declining_forecast": declining.where(F.col("declining")).count(),
    }


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritized recommendations with the number of rows behind each."""
    return RP.recommendations(spark, evidence_counts(spark, data_dir))


def recommendation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation counts by priority, a roadmap and the overall confidence."""
    return RP.recommendation_rollup(recommendations(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of returns, spend, portfolio return and risk, and status."""
    return RP.executive_summary(spark, finance_jobs.roi_rows(spark, data_dir),
                                budget_jobs.mean_variance_allocation(spark, data_dir),
                                recommendations(spark, data_dir))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's KPIs in four sections as (section, kpi, value) rows."""
    costed = materialize(finance_jobs.costed_rows(spark, data_dir))
    return kpi_rows(spark, data_dir, costed, finance_jobs.roi_rows(spark, data_dir, START, END, costed),
                    finance_jobs.feature_matrix(spark, data_dir, costed),
                    materialize(budget_jobs.mean_variance_allocation(spark, data_dir)))


def kpi_rows(spark: SparkSession, data_dir: str, costed: DataFrame, roi: DataFrame, matrix: DataFrame,
             allocation: DataFrame) -> DataFrame:
    """The KPIs from tables that the caller has already."""
    return RP.kpi_table(spark, roi, period_filter(FN.with_working_capital(costed), START, END),
                        attribution_jobs.attribution_run(spark, data_dir), allocation,
                        period_filter(matrix, START, END))


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account health from mean true ROAS, journey length and model quality."""
    roi = finance_jobs.roi_rows(spark, data_dir)
    mean_roas = roi.agg(F.avg("true_roas").alias("m")).first()["m"]
    journeys = (distinct_touchpoints(read_table(spark, data_dir, "touchpoints"), ("customer_id", "touchpoint_id"))
                .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    mean_len = journeys.agg(F.avg("n").alias("m")).first()["m"]
    score = model_jobs.model_reliability(spark, data_dir).first()["mean_score"]
    return RP.health_score(spark, mean_roas, mean_len, score)


@dataclass
class FullAnalysis:
    """Every section of a full analysis, each table read back from its write."""
    path: str
    status: dict[str, str]
    tables: dict[str, DataFrame] = field(default_factory=dict)


def _branch(status: dict, name: str, run):
    try:
        result = run()
        status[name] = getattr(result, "status", "success")
        return result
    except Exception as exc:  # a failed branch is reported, the others still run
        status[name] = f"error: {type(exc).__name__}: {exc}"
        return None


def run_full_analysis(spark: SparkSession, data_dir: str, output_path: str | None = None,
                      budget: float | None = budget_jobs.B.DEFAULT_BUDGET) -> FullAnalysis:
    """Attribution, finance, forecast and budget branches, then recommendations.

    Each branch writes its tables under ``output_path`` and reports its own
    status; a failing branch does not stop the others.
    """
    base = (output_path or scratch_path(spark, "full-analysis")).rstrip("/")
    status: dict[str, str] = {}
    out = FullAnalysis(base, status)
    branches = {
        "attribution": lambda: attribution_jobs.run_attribution_analysis(
            spark, data_dir, START, END, f"{base}/attribution"),
        "financial": lambda: finance_jobs.run_financial_analysis(
            spark, data_dir, START, END, f"{base}/roi"),
        "forecast": lambda: model_jobs.run_forecast(
            spark, data_dir, output_path=f"{base}/forecast"),
    }
    if budget is not None:
        branches["budget"] = lambda: budget_jobs.run_budget_optimization(
            spark, data_dir, budget, history_path=f"{base}/allocation_history")
    # The branches are independent, so their jobs run concurrently and share
    # the executors; each branch still reports its own status.
    with ThreadPoolExecutor(max_workers=len(branches)) as pool:
        futures = {name: pool.submit(_branch, status, name, run)
                   for name, run in branches.items()}
        results = {name: f.result() for name, f in futures.items()}
    attr, fin, fc = results["attribution"], results["financial"], results["forecast"]
    bud = results.get("budget")
    if attr is not None:
        out.tables["attribution"] = attr.attribution
    if fin is not None:
        out.tables["roi"] = fin.roi
    if fc is not None:
        out.tables["forecast"] = fc.forecast
    if bud is not None:
        out.tables["budget"] = bud.plan

    def recs():
        ev = evidence_counts(
            spark, data_dir,
            weak=attr.weak_touchpoints if attr is not None and attr.status == "success" else None,
            ranking=fin.campaign_ranking if fin is not None and fin.status == "success" else None,
            realloc=bud.reallocation if bud is not None else None,
            declining=fc.declining if fc is not None else None)
        table = RP.recommendations(spark, ev)
        table.write.parquet(f"{base}/recommendations")
        out.tables["recommendations"] = spark.read.parquet(f"{base}/recommendations")
        return table
    rec = _branch(status, "recommendations", recs)
    if rec is not None and fin is not None and bud is not None:
        alloc = bud.plan.select("portfolio_id", "campaign_id", "expected_return",
                                "expected_risk")
        _branch(status, "summary", lambda: out.tables.__setitem__(
            "summary", RP.executive_summary(spark, fin.roi, alloc,
                                            out.tables["recommendations"])))
    return out


def full_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report section with its status and row count."""
    fa = run_full_analysis(spark, data_dir)
    rows = []
    for section in ("attribution", "financial", "forecast", "budget", "recommendations",
                    "summary"):
        key = {"financial": "roi"}.get(section, section)
        table = fa.tables.get(key)
        rows.append((section, fa.status.get(section, "skipped"),
                     None if table is None else table.count(), fa.path))
    return spark.createDataFrame(rows, "section string, status string, rows bigint, path string")


def _json_rows(df: DataFrame) -> list[dict]:
    return [json.loads(s) for s in df.toJSON().collect()]


def export_report(spark: SparkSession, kpi_rows: DataFrame, recs: DataFrame,
                  summary: DataFrame, rollup: DataFrame, output_path: str,
                  sections: dict[str, DataFrame] | None = None,
                  large_sections: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write the JSON report, the KPI row with dotted headers and the recommendations.

    ``sections`` adds further small report tables (name -> DataFrame) to the
    JSON report.  ``large_sections`` may have a row for each campaign: Spark
    writes them as JSON lines to folders beside the report, which names them.
    Returns the KPIs read back from the written CSV as (name, value) rows.
    """
    base = output_path.rstrip("/")
    kpi_list = kpi_rows.collect()
    names = [f"{r['section']}.{r['kpi']}" for r in kpi_list]
    flat = spark.createDataFrame([tuple(r["value"] for r in kpi_list)],
                                 ", ".join(f"`{n}` double" for n in names))
    sinks.write_csv(flat.coalesce(1), f"{base}/kpis_csv")
    sinks.write_csv(recs.coalesce(1), f"{base}/recommendations_csv")
    report = {
        "executive_summary": _json_rows(summary),
        "kpis": {s: {r["kpi"]: r["value"] for r in kpi_list if r["section"] == s}
                 for s in dict.fromkeys(r["section"] for r in kpi_list)},
        "recommendations": _json_rows(recs),
        "roadmap": _json_rows(rollup),
    }
    for name, table in (sections or {}).items():
        report[name] = _json_rows(table)
    for name, table in (large_sections or {}).items():
        table.write.json(f"{base}/{name}_json")
        report[name] = {"folder": f"{name}_json"}
    spark.createDataFrame([(json.dumps(report, default=str),)], "value string") \
        .coalesce(1).write.text(f"{base}/report_json")
    back = sinks.read_csv(spark, f"{base}/kpis_csv", flat.schema).first()
    return spark.createDataFrame([(n, back[i]) for i, n in enumerate(names)],
                                 "name string, value double")


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report files (JSON, KPI CSV row, recommendations CSV).

    Recommendations, KPIs, summary and sections read the same few tables; each
    of these is computed and stored once.
    """
    costed = materialize(finance_jobs.costed_rows(spark, data_dir))
    roi = materialize(finance_jobs.roi_rows(spark, data_dir, START, END, costed))
    matrix = materialize(finance_jobs.feature_matrix(spark, data_dir, costed))
    ranking = materialize(G.campaign_ranking(roi))
    inputs = budget_jobs.budget_inputs(spark, data_dir)
    allocation = materialize(budget_jobs.optimal_allocation(inputs))
    declining = materialize(forecast_jobs.declining_campaigns(spark, data_dir))
    attributed = attribution_jobs.stored_journey_attribution(spark, data_dir, *I.WEAK_COLUMNS, "platform")
    recs = RP.recommendations(spark, evidence_counts(
        spark, data_dir, I.weak_touchpoints(attributed), ranking,
        budget_jobs.reallocation_of(inputs, allocation), declining))
    sections = {
        "attribution_by_channel": I.revenue_by_channel(attributed),
        "touchpoint_efficiency": I.touchpoint_efficiency(attributed),
        "campaign_ranking": ranking.where(F.col("top_10") | F.col("underperforming")),
        "platform_summary": G.platform_summary(matrix),
        "data_quality": ingest.quality_report(spark, data_dir),
    }
    campaign_sections = {"allocation": allocation, "declining_forecasts": declining.where(F.col("declining"))}
    return export_report(
        spark, kpi_rows(spark, data_dir, costed, roi, matrix, allocation), recs,
        RP.executive_summary(spark, roi, allocation, recs), RP.recommendation_rollup(recs),
        scratch_path(spark, "report"), sections, campaign_sections)
