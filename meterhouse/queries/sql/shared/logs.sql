-- The logs that have a user, a type and a time, with the amount of each top-up.
-- uses: shared/raw_logs, detail/topup_amounts
SELECT r.*, t.topup_amount AS amount, coalesce(prompt_tokens, 0)::BIGINT + coalesce(completion_tokens, 0) AS tokens
FROM raw_logs r LEFT JOIN topup_amounts t ON t.log_id = r.id
WHERE r.user_id IS NOT NULL AND type IS NOT NULL AND created_at IS NOT NULL
