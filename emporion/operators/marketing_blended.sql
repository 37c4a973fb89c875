SELECT CAST(SUM(CAST(spend AS DECIMAL(18,2))) AS DOUBLE) AS total_spend, CAST(SUM(CAST(revenue_attributed AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue, CAST(SUM(conversions) AS BIGINT) AS total_conversions,
  (CAST(SUM(CAST(revenue_attributed AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(CAST(SUM(CAST(spend AS DECIMAL(18,2))) AS DOUBLE), 0)) AS blended_roas, (CAST(SUM(CAST(spend AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(CAST(SUM(conversions) AS DOUBLE), 0)) AS blended_cpa FROM campaigns
