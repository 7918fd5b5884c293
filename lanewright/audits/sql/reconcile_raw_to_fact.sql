WITH fates AS (
    SELECT *,
        CASE WHEN coalesce(id, '') = '' THEN 'blank_id'
            WHEN place > 1 THEN 'surplus_copy'
            WHEN pickup_date > delivery_date AND lane_format_invalid_flag THEN 'both_reasons'
            WHEN pickup_date > delivery_date THEN 'pickup_after_delivery'
            WHEN lane_format_invalid_flag THEN 'lane_format_invalid'
            ELSE 'in_fact'
        END AS outcome
    FROM ranked_copies
),
outcomes(outcome) AS (
    VALUES ('blank_id'), ('surplus_copy'), ('both_reasons'), ('pickup_after_delivery'), ('lane_format_invalid'),
        ('in_fact')
)
SELECT outcome, count(place) AS row_count, coalesce(sum(book_price), 0) AS total_book_price,
    coalesce(sum(source_price), 0) AS total_source_price, coalesce(sum(pnl), 0) AS total_pnl
FROM outcomes LEFT JOIN fates USING (outcome)
GROUP BY outcome
