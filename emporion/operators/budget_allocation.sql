SELECT channel, CAST(round(CAST((spend_) AS DECIMAL(38,12)), 2) AS DOUBLE) AS total_spend, CAST(round(CAST((rev_) AS DECIMAL(38,12)), 2) AS DOUBLE) AS total_revenue, CAST(round(CAST(((CAST(rev_ AS DOUBLE) / NULLIF(CAST(spend_ AS DOUBLE), 0))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS blended_roas,
  CAST(round(CAST(((CAST(spend_ AS DOUBLE) / NULLIF(CAST(conv AS DOUBLE), 0))) AS DECIMAL(38,12)), 2) AS DOUBLE) AS blended_cpa, CAST(RANK() OVER (ORDER BY (CAST(rev_ AS DOUBLE) / NULLIF(CAST(spend_ AS DOUBLE), 0)) DESC NULLS LAST) AS INTEGER) AS efficiency_rank,
  CAST(round(CAST(((CAST(spend_ AS DOUBLE) * 100 / NULLIF(CAST(SUM(spend_) OVER () AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE) AS budget_share_pct, CAST(round(CAST(((CAST(rev_ AS DOUBLE) * 100 / NULLIF(CAST(SUM(rev_) OVER () AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE) AS revenue_share_pct,
  CAST(round(CAST(((CAST(rev_ AS DOUBLE) * 100 / NULLIF(CAST(SUM(rev_) OVER () AS DOUBLE), 0)) - (CAST(spend_ AS DOUBLE) * 100 / NULLIF(CAST(SUM(spend_) OVER () AS DOUBLE), 0))) AS DECIMAL(38,12)), 1) AS DOUBLE) AS efficiency_delta FROM (SELECT channel, COUNT(*) AS rows_, SUM(CAST(spend AS DECIMAL(18,2))) AS spend_, SUM(CAST(revenue_attributed AS DECIMAL(18,2))) AS rev_, SUM(impressions) AS imp, SUM(clicks) AS clk,
  SUM(conversions) AS conv, AVG(roas) AS avg_roas, AVG(ctr) AS avg_ctr, AVG(cpa) AS avg_cpa, SUM(roas) AS sum_roas, MIN(cpa) AS min_cpa, MAX(cpa) AS max_cpa FROM (SELECT *, CASE WHEN spend = 0 THEN NULL ELSE CAST(round(CAST((CAST(revenue_attributed AS DECIMAL(18,2)) / CAST(spend AS DECIMAL(18,2))) AS DECIMAL(38,12)), 2) AS DOUBLE) END AS roas,
  CAST(round(CAST((CAST(spend AS DECIMAL(18,2)) / greatest(conversions, 1)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS cpa,
  CASE WHEN impressions = 0 THEN NULL ELSE CAST(round(CAST((CAST(clicks AS DECIMAL(20,0)) * 100 / impressions) AS DECIMAL(38,12)), 2) AS DOUBLE) END AS ctr
  FROM campaigns) GROUP BY channel)
