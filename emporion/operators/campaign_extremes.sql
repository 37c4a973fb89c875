WITH c AS (SELECT campaign_month, channel, roas, channel || ' — ' || campaign_month AS campaign_label FROM (SELECT *, CASE WHEN spend = 0 THEN NULL ELSE CAST(round(CAST((CAST(revenue_attributed AS DECIMAL(18,2)) / CAST(spend AS DECIMAL(18,2))) AS DECIMAL(38,12)), 2) AS DOUBLE) END AS roas,
  CAST(round(CAST((CAST(spend AS DECIMAL(18,2)) / greatest(conversions, 1)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS cpa,
  CASE WHEN impressions = 0 THEN NULL ELSE CAST(round(CAST((CAST(clicks AS DECIMAL(20,0)) * 100 / impressions) AS DECIMAL(38,12)), 2) AS DOUBLE) END AS ctr
  FROM campaigns) WHERE roas IS NOT NULL),
o AS (SELECT *, ROW_NUMBER() OVER (ORDER BY roas DESC, campaign_label) AS rn, COUNT(*) OVER () AS n FROM c)
SELECT 'best' AS extreme, CAST(rn AS INTEGER) AS position, campaign_month, channel, roas, campaign_label FROM o WHERE rn <= 5
UNION ALL SELECT 'worst', CAST(n - rn + 1 AS INTEGER), campaign_month, channel, roas, campaign_label FROM o WHERE rn > n - 5
