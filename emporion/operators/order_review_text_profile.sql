WITH r AS (
    SELECT review_score,
           coalesce(regexp_matches(review_comment_message, '[^\s\x{85}\p{Z}]'), false) AS has_comment,
           length(review_comment_message) AS len
    FROM order_reviews
), c AS (SELECT review_score, has_comment, CASE WHEN has_comment THEN len END AS len FROM r)
SELECT has_comment,
       count(*) AS reviews,
       count(*) * 100.0::DOUBLE / (SELECT count(*) FROM order_reviews) AS review_share_pct,
       avg(review_score) AS avg_review_score,
       avg(len) AS avg_length,
       min(len) AS min_length,
       quantile_disc(len, 0.25) AS p25_length,
       quantile_disc(len, 0.5) AS median_length,
       quantile_disc(len, 0.75) AS p75_length,
       quantile_disc(len, 0.95) AS p95_length,
       max(len) AS max_length
FROM c GROUP BY has_comment
