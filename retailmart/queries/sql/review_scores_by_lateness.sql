SELECT
    CASE
        WHEN days_late IS NULL THEN 'undelivered'
        WHEN days_late <= 0 THEN 'on_time'
        WHEN days_late <= 3 THEN 'late_1_3'
        WHEN days_late <= 7 THEN 'late_4_7'
        ELSE 'late_8_plus'
    END AS lateness_band,
    count(*) AS review_count, avg(review_score) AS avg_score,
    count(*) FILTER (review_score <= 2) / count(*) AS low_share,
    count(review_comment_message) AS commented_count
FROM clean_order_reviews JOIN timed_orders USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY ALL
