"""Pipeline jobs. Each reads and writes warehouse tables and is safe to rerun after an interruption."""
