-- uses: shared/logs
FROM logs WHERE type = 2
