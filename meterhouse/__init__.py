"""A usage and revenue warehouse for a metered model-API gateway, built on Spark."""

from meterhouse.days import ALL_DAYS, Days
from meterhouse.sources.landing import Landing, LiveSource
from meterhouse.warehouse import Warehouse

__all__ = ["ALL_DAYS", "Days", "Landing", "LiveSource", "Warehouse"]
