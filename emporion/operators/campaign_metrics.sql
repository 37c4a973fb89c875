SELECT campaign_month, channel, spend, impressions, clicks, conversions, revenue_attributed, roas, cpa, ctr FROM (SELECT *, CASE WHEN spend = 0 THEN NULL ELSE CAST(round(CAST((CAST(revenue_attributed AS DECIMAL(18,2)) / CAST(spend AS DECIMAL(18,2))) AS DECIMAL(38,12)), 2) AS DOUBLE) END AS roas,
  CAST(round(CAST((CAST(spend AS DECIMAL(18,2)) / greatest(conversions, 1)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS cpa,
  CASE WHEN impressions = 0 THEN NULL ELSE CAST(round(CAST((CAST(clicks AS DECIMAL(20,0)) * 100 / impressions) AS DECIMAL(38,12)), 2) AS DOUBLE) END AS ctr
  FROM campaigns)
