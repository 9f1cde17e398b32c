SELECT * REPLACE (
    coalesce(review_score, 0) AS review_score,
    if(review_comment_title SIMILAR TO ' *', NULL, review_comment_title) AS review_comment_title,
    if(review_comment_message SIMILAR TO ' *', NULL, review_comment_message)
        AS review_comment_message
)
FROM (
    SELECT DISTINCT ON (review_id) *
    FROM stg_order_reviews
    WHERE COLUMNS(['review_id', 'order_id', 'review_creation_date']) IS NOT NULL
    ORDER BY review_creation_date DESC, order_id, review_score NULLS FIRST,
        review_comment_title NULLS FIRST, review_comment_message NULLS FIRST,
        review_answer_timestamp NULLS FIRST
)
