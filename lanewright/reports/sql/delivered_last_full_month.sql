WITH anchors AS (
    SELECT min(day) AS first_delivery, max(day) AS last_delivery,
        (max(start) - to_months(if(last_delivery = last_day(last_delivery), 0, 1)))::DATE AS month_start,
        (month_start + INTERVAL 1 MONTH)::DATE AS next_month_start
    FROM deliveries
)
SELECT *, (SELECT count(*) FROM deliveries WHERE start = month_start) AS loads FROM anchors
