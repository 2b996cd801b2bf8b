-- uses: shared/people
SELECT user_id, row_number() OVER ranking AS revenue_rank, paid AS revenue,
    (sum(paid) OVER ranking)::DECIMAL(28, 6) AS cumulative_revenue,
    cume_dist() OVER ranking AS user_share,
    (sum(paid) OVER ranking)::DOUBLE / (sum(paid) OVER ())::DOUBLE AS revenue_share
FROM people WHERE paid > 0
WINDOW ranking AS (ORDER BY paid DESC, user_id)
