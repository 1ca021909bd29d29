"""Ad spend and install attribution on Apache Spark, without duplicates or gaps."""

from adtally.days import ALL_DAYS, DayRange
from adtally.session import build_session
from adtally.sources.feeds import Feeds
from adtally.storage.warehouse import Warehouse

__all__ = ["ALL_DAYS", "DayRange", "Feeds", "Warehouse", "build_session"]
