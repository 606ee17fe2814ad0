"""Laws the jobs must keep on the test tables, including the odd copy."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.functions import exact_quantiles
from spendlens.operators import attribution as A
from spendlens.plans import attribution, budget, finance
from spendlens.schemas import CAMPAIGN_REPORTS, REWARD_EVENTS, TOUCHPOINTS
from spendlens.sources import sinks, warehouse
from spendlens.sources.tables import read_table
from spendlens.streaming.bandit import run_bandit_stream
from spendlens.streaming.campaign_daily import run_campaign_daily_stream
from tests.conftest import sf_dir

DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("basis", ["row", "journey"])
def test_weights_sum_to_one_per_journey(spark, dataset, basis):
    tp = read_table(spark, sf_dir(dataset), "touchpoints")
    out = A.ensemble_attribution(tp, basis=basis)
    sums = out.groupBy("customer_id").agg(
        F.sum("ensemble_weight_normalized").alias("e"), F.sum("normalized_weight").alias("d"),
        F.sum("markov_weight_normalized").alias("m"), F.sum("shapley_value").alias("s"))
    bad = sums.where((F.abs(F.col("e") - 1) > 1e-9) | (F.abs(F.col("d") - 1) > 1e-9)
                     | (F.abs(F.col("m") - 1) > 1e-9) | (F.abs(F.col("s") - 1) > 1e-9))
    assert bad.count() == 0
    assert out.count() == tp.dropDuplicates().count()


@pytest.mark.parametrize("dataset", DATASETS)
def test_journey_revenue_is_conserved(spark, dataset):
    tp = read_table(spark, sf_dir(dataset), "touchpoints").dropDuplicates()
    total = tp.agg(F.sum(F.coalesce("conversion_value", F.lit(0.0)))).first()[0]
    channel = attribution.revenue_by_channel(spark, sf_dir(dataset))
    for dim in ("touchpoint_type", "platform"):
        got = channel.where(F.col("dimension") == dim).agg(F.sum("attributed_revenue")).first()[0]
        assert got == pytest.approx(total, rel=1e-9)


def test_exact_quantiles_match_percentile(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=3000), np.zeros(700), np.full(300, 2.5)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    probs = [0.0, 0.025, 0.25, 0.5, 0.8, 0.975, 1.0]
    want = df.agg(F.percentile("x", probs)).first()[0]
    got = exact_quantiles(df, "x", probs)
    assert got == pytest.approx(want, rel=1e-12, abs=1e-12)
    assert exact_quantiles(df.where("x > 1e9"), "x", [0.5, 0.1]) == [None, None]
    assert exact_quantiles(df.where("x = 2.5").limit(1), "x", [0.0, 0.3]) == [2.5, 2.5]


def test_weak_touchpoints_approx_threshold_band(spark, small_dir):
    attributed = attribution.journey_attribution(spark, small_dir)
    q24, q26 = exact_quantiles(attributed, "attributed_revenue", [0.24, 0.26])
    approx_rows = attribution.weak_touchpoints_approx(spark, small_dir)
    exact_below_q24 = attributed.where(F.col("attributed_revenue") < q24).count()
    exact_below_q26 = attributed.where(F.col("attributed_revenue") <= q26).count()
    assert exact_below_q24 <= approx_rows.count() <= exact_below_q26


@pytest.mark.parametrize("dataset", DATASETS)
def test_feature_matrix_keeps_row_count(spark, dataset):
    d = sf_dir(dataset)
    assert finance.financial_matrix(spark, d).count() == finance.daily_campaigns(spark, d).count()


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(attribution.revenue_by_channel(spark, small_dir).collect(),
                     key=lambda r: (r[0], str(r[1])))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(attribution.revenue_by_channel(spark, small_dir).collect(),
                      key=lambda r: (r[0], str(r[1])))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r[:2] for r in one] == [r[:2] for r in many]
    assert [r[2] for r in one] == pytest.approx([r[2] for r in many], rel=1e-9)


def test_efficient_frontier_is_monotone(spark):
    out = budget.efficient_frontier(spark, sf_dir("sf0.01")).toPandas()
    for _, grp in out[out["status"] == "optimal"].groupby("portfolio_id"):
        grp = grp.sort_values("risk_aversion")
        assert np.all(np.diff(grp["expected_return"]) <= 1e-7)
        assert np.all(np.diff(grp["expected_risk"]) <= 1e-7)


def test_batch_append_is_idempotent(spark, small_dir):
    tp = read_table(spark, small_dir, "touchpoints")
    key = warehouse.ingestion_month()
    path_a = tempfile.mkdtemp(prefix="store-a-") + "/t"
    path_b = tempfile.mkdtemp(prefix="store-b-") + "/t"
    months = F.date_format(F.col("ingested_at"), "yyyy-MM")
    a = warehouse.append_in_batches(spark, tp, path_a, key, months)
    # Replay one month after a pretend stop: nothing may be added.
    first_month = sorted(r[0] for r in tp.select(months).distinct().collect())[0]
    warehouse.append_touchpoints(spark, tp.where(months == first_month), path_a)
    a = spark.read.parquet(path_a).drop(warehouse.BATCH_COLUMN)
    b = warehouse.append_in_batches(spark, tp, path_b, key, F.lit("all"))
    want = warehouse.clean_touchpoint_batch(tp).dropDuplicates()
    assert a.count() == b.count() == want.count()
    assert a.exceptAll(want.select(*a.columns)).count() == 0


def _land_in_order(df, path, parts=4):
    cuts = df.select(F.unix_micros(F.col("ingested_at").cast("timestamp")).alias("t")) \
        .approxQuantile("t", [i / parts for i in range(1, parts)], 0.0)
    t = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    lower = None
    chunks = []
    for c in list(cuts) + [None]:
        cond = F.lit(True)
        if lower is not None:
            cond = cond & (t > F.lit(int(lower)))
        if c is not None:
            cond = cond & (t <= F.lit(int(c)))
        chunks.append(df.where(cond))
        lower = c
    return chunks


def test_daily_stream_equals_batch_across_restart(spark, odd_dir):
    lines = read_table(spark, odd_dir, "campaign_reports")
    root = tempfile.mkdtemp(prefix="stream-")
    # The oldest lines land last, and some lines land twice.
    chunks = _land_in_order(lines, root)[::-1]
    chunks.append(chunks[1])
    src = f"{root}/src"
    for c in chunks[:2]:
        c.coalesce(1).write.mode("append").parquet(src)
    run_campaign_daily_stream(spark, src, f"{root}/ckpt", f"{root}/sink")
    # What a batch left behind that stopped while it wrote is never read.
    for table in ("groups",):
        half = spark.read.parquet(f"{root}/sink/{table}").where("batch_id = 1").drop("batch_id", "attempt")
        half.limit(3).write.parquet(f"{root}/sink/{table}/batch_id=1/attempt=a0")
    for c in chunks[2:]:
        c.coalesce(1).write.mode("append").parquet(src)
    streamed = run_campaign_daily_stream(spark, src, f"{root}/ckpt", f"{root}/sink")
    batch = finance.daily_campaigns(spark, odd_dir)
    s = {tuple(r[:3]): r for r in streamed.collect()}
    b = {tuple(r[:3]): r for r in batch.collect()}
    assert s.keys() == b.keys()
    for k in b:
        assert list(s[k][3:]) == pytest.approx(list(b[k][3:]), rel=1e-9)
    assert CAMPAIGN_REPORTS is not None


def test_bandit_stream_equals_batch(spark, odd_dir):
    events = read_table(spark, odd_dir, "reward_events")
    root = tempfile.mkdtemp(prefix="bandit-")
    src = f"{root}/src"
    for c in _land_in_order(events, root, 3):
        c.coalesce(1).write.mode("append").parquet(src)
    ports = finance.read_table(spark, odd_dir, "campaign_reports")
    from spendlens.operators.campaigns import campaign_portfolios
    got = run_bandit_stream(spark, src, f"{root}/ckpt", f"{root}/sink",
                            campaign_portfolios(ports), read_table(spark, odd_dir, "budget_bounds"),
                            files_per_trigger=2)
    want = budget.bandit_allocation(spark, odd_dir)
    g = {r["campaign_id"]: r for r in got.collect()}
    w = {r["campaign_id"]: r for r in want.collect()}
    assert g.keys() == w.keys()
    for k in w:
        assert g[k]["rewards"] == w[k]["rewards"]
        assert g[k]["allocation"] == pytest.approx(w[k]["allocation"], rel=1e-9)
    assert REWARD_EVENTS is not None


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up rows with awkward text: quotes, commas, newlines, spaces, Unicode, empty vs NULL.
    rows = [("  lead and trail  ", 'say "hi", then\nleave', dt.date(2025, 6, 1),
             dt.datetime(2025, 6, 1, 1, 2, 3, 456789), 1.0000000000000002),
            ("", None, None, None, None),
            ("Crème brûlée ÑÜÖ", "a\\b", dt.date(2025, 11, 30), dt.datetime(2025, 1, 1), -0.0)]
    df = spark.createDataFrame(rows, "a string, b string, d date, t timestamp_ntz, x double")
    path = tempfile.mkdtemp(prefix="csv-") + "/t"
    sinks.write_csv(df, path)
    back = sinks.read_csv(spark, path, df.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_missing_columns_and_unknown_tables_are_refused(spark, small_dir):
    from spendlens.sources.tables import require_columns
    folder = tempfile.mkdtemp(prefix="short-")
    lines = read_table(spark, small_dir, "campaign_reports")
    lines.drop("sales").write.parquet(f"{folder}/campaign_reports.parquet")
    with pytest.raises(ValueError, match="sales"):
        read_table(spark, folder, "campaign_reports")
    with pytest.raises(ValueError, match="unknown table"):
        require_columns(lines, "campaign_report")


def test_budget_runs_return_their_own_plan(spark, small_dir):
    """Runs that differ by 1 in the budget share a history and keep apart."""
    path = tempfile.mkdtemp(prefix="runs-") + "/history"
    totals = [budget.run_budget_optimization(spark, small_dir, amount, history_path=path)
              .plan.groupBy("portfolio_id").agg(F.sum("allocation").alias("a")).agg(F.max("a")).first()[0]
              for amount in (1_234_567, 1_234_568)]
    assert totals[1] - totals[0] == pytest.approx(1, abs=1e-3)


def test_attribution_reads_the_needed_columns_only(spark, small_dir):
    from spendlens.operators import attribution as operators
    tp = read_table(spark, small_dir, "touchpoints")
    plan = operators.valued_touchpoints(tp)._jdf.queryExecution().executedPlan().toString()
    assert "ingested_at" not in plan and "keyword_id" not in plan and "attribution_weight" not in plan


def test_plans_push_filters_and_prune_columns(spark, small_dir):
    tp = attribution.period_touchpoints(spark, small_dir, "2025-09-01", "2025-11-30")
    plan = tp.select("customer_id")._jdf.queryExecution().executedPlan().toString()
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(timestamp" in pushed or "LessThan" in pushed
    pruned = finance.daily_campaigns(spark, small_dir).select("campaign_id", "spend")
    text = pruned._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in text and "ad_group_id" not in text.split("ReadSchema")[1][:400]


def test_tables_are_built_without_python(spark, small_dir):
    plans = [attribution.journey_attribution(spark, small_dir),
             finance.feature_matrix(spark, small_dir),
             budget.expected_returns(spark, small_dir)]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert "FlatMapGroupsInPandas" not in text


def test_touchpoints_schema_reads_ntz(spark, small_dir):
    tp = read_table(spark, small_dir, "touchpoints")
    assert tp.schema == TOUCHPOINTS


def test_ranks_within_matches_row_number_under_skew(spark):
    # Made-up table where one group holds a third of all rows.
    from pyspark.sql import Window
    from spendlens.functions import ranks_within
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .otherwise(F.concat(F.lit("g"), (F.col("id") % 500).cast("string"))).alias("g"),
        F.rand(5).alias("t"), F.col("id"))
    ranked = ranks_within(df, "g", ["t", "id"], "r", partitions=7)
    want = df.withColumn("r2", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")))
    joined = ranked.join(want, ["g", "t", "id"])
    assert ranked.count() == 30000
    assert joined.where(F.col("r") != F.col("r2")).count() == 0


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_tables_read_back_from_csv_and_json(spark, odd_dir, fmt):
    import os
    base = tempfile.mkdtemp(prefix=f"tables-{fmt}-")
    for name in ("campaign_reports", "touchpoints"):
        df = read_table(spark, odd_dir, name)
        if fmt == "csv":
            sinks.write_csv(df, os.path.join(base, name))
        else:
            df.write.mode("overwrite").option(
                "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(os.path.join(base, name))
        back = read_table(spark, base, name, fmt)
        assert back.schema == df.schema
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_report_export_round_trip(spark, small_dir):
    import glob
    import json
    import os
    from spendlens.operators import report as RP
    from spendlens.plans import report
    from spendlens.session import local_path
    out = tempfile.mkdtemp(prefix="report-")
    recs = report.recommendations(spark, small_dir)
    kpi_rows = spark.createDataFrame([("financial", "total_spend", 12.5),
                                      ("portfolio", "sharpe", None)], RP.KPI_SCHEMA)
    summary = spark.createDataFrame([], RP.SUMMARY_SCHEMA)
    back = report.export_report(spark, kpi_rows, recs, summary, RP.recommendation_rollup(recs),
                                out, {"extra": recs.select("rule")}, {"campaigns": recs.select("rule")})
    assert {r[0]: r[1] for r in back.collect()} == {"financial.total_spend": 12.5,
                                                    "portfolio.sharpe": None}
    text = open(glob.glob(os.path.join(local_path(out), "report_json", "part-*"))[0]).read()
    doc = json.loads(text)
    assert doc["kpis"]["financial"]["total_spend"] == 12.5
    assert len(doc["recommendations"]) == recs.count() == len(doc["extra"])
    assert spark.read.json(os.path.join(out, doc["campaigns"]["folder"])).count() == recs.count()
    rec_back = sinks.read_csv(spark, os.path.join(out, "recommendations_csv"), recs.schema)
    assert rec_back.exceptAll(recs).count() == 0 and recs.exceptAll(rec_back).count() == 0


def test_attribution_with_one_huge_journey(spark):
    # Made-up touchpoints: one customer holds a third of all rows, with copies.
    from spendlens.operators import attribution_insights as I
    base = dt.datetime(2025, 9, 1)
    ing = dt.datetime(2025, 12, 1)
    rows = []
    for i in range(3000):
        cust = "hot" if i % 3 == 0 else f"c{i % 400}"
        conv = base + dt.timedelta(days=30) if i in (0, 3) or i % 97 == 1 else None
        rows.append((cust, f"t{i:05d}", ["amazon", "walmart", "Target"][i % 3],
                     ["click", "view", "impression", None][i % 4],
                     base + dt.timedelta(minutes=i), None, None, conv,
                     50.0 if conv else 0.0, None, ing))
    rows += rows[:30]
    tp = spark.createDataFrame(rows, TOUCHPOINTS).repartition(5)
    out = A.ensemble_attribution(tp, basis="journey")
    sums = out.groupBy("customer_id").agg(F.sum("ensemble_weight_normalized").alias("w"),
                                         F.sum("attributed_revenue").alias("r"),
                                         F.max("conversion_value").alias("v"))
    assert sums.where(F.abs(F.col("w") - 1) > 1e-9).count() == 0
    assert sums.where(F.abs(F.col("r") - F.col("v")) > 1e-6).count() == 0
    feats = A.attribution_features(tp)
    hot = feats.where(F.col("customer_id") == "hot").orderBy("touchpoint_position")
    positions = [r[0] for r in hot.select("touchpoint_position").collect()]
    assert positions == list(range(1, 1001))
    paths = I.customer_paths(tp.dropDuplicates()).where(F.col("customer_id") == "hot").first()
    assert paths["path"].count(" -> ") == 999


def test_journey_attribution_scans_the_table_once(spark, small_dir):
    # The distinct rows are checkpointed once; the weights then read only the checkpoint.
    out = attribution.journey_attribution(spark, small_dir)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 0
    assert "FlatMapGroupsInPandas" not in plan and "BatchEvalPython" not in plan
