-- Pooled ROAS, spend-weighted volatility and risk ratios per portfolio.
WITH l AS (SELECT DISTINCT * FROM campaign_reports),
lc AS (
  SELECT campaign_id, platform, date, coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks,
         coalesce(spend, 0) AS spend, coalesce(sales, 0) AS sales, coalesce(orders, 0) AS orders
  FROM l),
dsum AS (
  SELECT campaign_id, platform, date, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
         sum(spend)::DOUBLE AS spend, sum(sales)::DOUBLE AS sales, sum(orders)::BIGINT AS orders
  FROM lc GROUP BY campaign_id, platform, date),
daily AS (
  SELECT *, spend / CASE WHEN clicks = 0 THEN 1 ELSE clicks END AS cpc,
         clicks / CASE WHEN impressions = 0 THEN 1 ELSE impressions END AS ctr,
         orders / CASE WHEN clicks = 0 THEN 1 ELSE clicks END AS conversion_rate,
         spend / CASE WHEN sales = 0 THEN 1 ELSE sales END AS acos,
         sales / CASE WHEN spend = 0 THEN 1 ELSE spend END AS roas
  FROM dsum),
mx AS (SELECT max(date) AS m FROM daily),
pf AS (SELECT campaign_id, min(portfolio_id) AS portfolio_id FROM campaign_reports WHERE portfolio_id IS NOT NULL GROUP BY campaign_id),
er0 AS (SELECT campaign_id, avg(roas) * (1 + 0.1 * 1.0) AS mu, count(*) AS days FROM daily, mx WHERE date >= m - 30 GROUP BY campaign_id),
er AS (SELECT pf.portfolio_id, er0.campaign_id, mu, days FROM er0 JOIN pf USING (campaign_id)),
pdv AS (SELECT er.portfolio_id, d.campaign_id, d.date, avg(d.roas) AS v FROM daily d JOIN er USING (campaign_id), mx
        WHERE d.date >= m - 60 GROUP BY er.portfolio_id, d.campaign_id, d.date),
dts AS (SELECT DISTINCT portfolio_id, date FROM pdv),
grid AS (SELECT dts.portfolio_id, er.campaign_id, dts.date FROM dts JOIN er USING (portfolio_id)),
g AS (SELECT grid.*, coalesce(pdv.v, 3.0) AS v FROM grid LEFT JOIN pdv USING (portfolio_id, campaign_id, date)),
st AS (SELECT portfolio_id, count(DISTINCT date) AS t, count(DISTINCT campaign_id) AS n FROM g GROUP BY portfolio_id),
cst AS (SELECT portfolio_id, bool_or(mn = mxv) AS anyc
        FROM (SELECT portfolio_id, campaign_id, min(v) AS mn, max(v) AS mxv FROM g GROUP BY portfolio_id, campaign_id) GROUP BY portfolio_id),
pr AS (SELECT a.portfolio_id, a.campaign_id AS ca, b.campaign_id AS cb, covar_samp(a.v, b.v) AS c
       FROM g a JOIN g b ON a.portfolio_id = b.portfolio_id AND a.date = b.date GROUP BY a.portfolio_id, a.campaign_id, b.campaign_id),
cv AS (SELECT pr.portfolio_id, ca AS campaign_a, cb AS campaign_b,
              CASE WHEN n = 1 THEN 0.01 ELSE coalesce(CASE WHEN t >= 2 THEN c END, 0.01)
                   + CASE WHEN ca = cb AND (t <= n OR anyc) THEN 0.01 ELSE 0 END END AS cov
       FROM pr JOIN st USING (portfolio_id) JOIN cst USING (portfolio_id)),
per AS (SELECT campaign_id, sum(coalesce(sales, 0)) AS r, sum(coalesce(spend, 0)) AS s FROM l GROUP BY campaign_id),
pp AS (SELECT pf.portfolio_id, per.* FROM per JOIN pf USING (campaign_id)),
wt AS (SELECT *, CASE WHEN sum(s) OVER p <> 0 THEN s / sum(s) OVER p ELSE 1.0 / count(*) OVER p END AS w
       FROM pp WINDOW p AS (PARTITION BY portfolio_id)),
vr AS (SELECT cv.portfolio_id, sum(wa.w * wb.w * cv.cov) AS var FROM cv
       JOIN wt wa ON wa.portfolio_id = cv.portfolio_id AND wa.campaign_id = cv.campaign_a
       JOIN wt wb ON wb.portfolio_id = cv.portfolio_id AND wb.campaign_id = cv.campaign_b GROUP BY cv.portfolio_id),
h AS (SELECT portfolio_id, count(*) AS campaigns, CASE WHEN sum(s) > 0 THEN sum(r) / sum(s) ELSE 0 END AS roas FROM pp GROUP BY portfolio_id),
o AS (SELECT h.*, sqrt(greatest(coalesce(var, 0), 0)) AS std FROM h LEFT JOIN vr USING (portfolio_id)),
o2 AS (SELECT *, CASE WHEN std > 0 THEN (roas - 0.12) / std ELSE 0 END AS sharpe FROM o)
SELECT portfolio_id, campaigns, roas, std AS portfolio_std, sharpe AS sharpe_ratio, roas * (1 + 0.1 * sharpe) AS risk_adjusted_roas,
       campaigns / (1 + std) AS diversification_ratio FROM o2
