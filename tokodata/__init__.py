"""Spark analytics for an e-commerce sales warehouse.

Reports, listings, data-quality audits, bulk table maintenance from a change
log, sales-feed ingest, exports and streaming jobs, all as DataFrame plans.
"""

from tokodata.sources.warehouse import Warehouse

__all__ = ["Warehouse"]
