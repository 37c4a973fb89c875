SELECT CAST(campaign_month AS DATE) AS campaign_month, channel, spend, revenue_attributed, roas, cpa, conversions, CASE WHEN roas >= 4.0 THEN 'high_performance' WHEN roas >= 2.5 THEN 'mid_performance' ELSE 'low_performance' END AS performance_tier,
  LAG(roas) OVER w AS prev_month_roas, CAST(round(CAST((roas - LAG(roas) OVER w) AS DECIMAL(38,12)), 2) AS DOUBLE) AS roas_change,
  CAST(SUM(CAST(spend AS DECIMAL(18,2))) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_spend,
  CAST(RANK() OVER (PARTITION BY campaign_month ORDER BY roas DESC NULLS LAST) AS INTEGER) AS monthly_roas_rank
FROM (SELECT *, CASE WHEN spend = 0 THEN NULL ELSE CAST(round(CAST((CAST(revenue_attributed AS DECIMAL(18,2)) / CAST(spend AS DECIMAL(18,2))) AS DECIMAL(38,12)), 2) AS DOUBLE) END AS roas,
  CAST(round(CAST((CAST(spend AS DECIMAL(18,2)) / greatest(conversions, 1)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS cpa,
  CASE WHEN impressions = 0 THEN NULL ELSE CAST(round(CAST((CAST(clicks AS DECIMAL(20,0)) * 100 / impressions) AS DECIMAL(38,12)), 2) AS DOUBLE) END AS ctr
  FROM campaigns) WINDOW w AS (PARTITION BY channel ORDER BY campaign_month)
