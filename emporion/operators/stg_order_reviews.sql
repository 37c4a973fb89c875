SELECT review_id, order_id, review_score, review_comment_message, TRY_CAST(review_answer_timestamp AS TIMESTAMP) AS review_answer_timestamp FROM order_reviews
