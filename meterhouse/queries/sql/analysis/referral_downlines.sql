-- uses: shared/chains, shared/people
SELECT reached AS user_id, count(*) FILTER (depth = 1) AS direct_invitees, count(*) AS downline_users,
    count(*) FILTER (paid > 0) AS downline_payers, coalesce(sum(paid), 0)::DECIMAL(28, 6) AS downline_revenue
FROM chains LEFT JOIN people USING (user_id) WHERE depth > 0 GROUP BY reached
