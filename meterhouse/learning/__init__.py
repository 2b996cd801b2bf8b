"""ML models trained on the logs: churn, conversion, behaviour clustering, demand and sync failure detection."""
