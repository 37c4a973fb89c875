SELECT channel, CAST(round(CAST((avg_cpa) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_cpa, CAST(round(CAST((min_cpa) AS DECIMAL(38,12)), 2) AS DOUBLE) AS min_cpa, CAST(round(CAST((max_cpa) AS DECIMAL(38,12)), 2) AS DOUBLE) AS max_cpa, CAST(rows_ AS BIGINT) AS campaigns FROM (SELECT channel, COUNT(*) AS rows_, SUM(CAST(spend AS DECIMAL(18,2))) AS spend_, SUM(CAST(revenue_attributed AS DECIMAL(18,2))) AS rev_, SUM(impressions) AS imp, SUM(clicks) AS clk,
  SUM(conversions) AS conv, AVG(roas) AS avg_roas, AVG(ctr) AS avg_ctr, AVG(cpa) AS avg_cpa, SUM(roas) AS sum_roas, MIN(cpa) AS min_cpa, MAX(cpa) AS max_cpa FROM (SELECT *, CASE WHEN spend = 0 THEN NULL ELSE CAST(round(CAST((CAST(revenue_attributed AS DECIMAL(18,2)) / CAST(spend AS DECIMAL(18,2))) AS DECIMAL(38,12)), 2) AS DOUBLE) END AS roas,
  CAST(round(CAST((CAST(spend AS DECIMAL(18,2)) / greatest(conversions, 1)) AS DECIMAL(38,12)), 2) AS DOUBLE) AS cpa,
  CASE WHEN impressions = 0 THEN NULL ELSE CAST(round(CAST((CAST(clicks AS DECIMAL(20,0)) * 100 / impressions) AS DECIMAL(38,12)), 2) AS DOUBLE) END AS ctr
  FROM campaigns) GROUP BY channel)
