"""Credit-card portfolio analytics on Apache Spark."""

from cardscope.operators.filters import Slice
from cardscope.periods import ReportWindow
from cardscope.sources.readers import Portfolio, Source
from cardscope.storage.store import Batch, Store

__all__ = ["Batch", "Portfolio", "ReportWindow", "Slice", "Source", "Store"]
