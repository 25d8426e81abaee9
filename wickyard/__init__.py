"""Spark pipelines that load market candles from exchange responses into a star schema and run analytics on it."""

from wickyard.plans.end_to_end import load_responses
from wickyard.plans.fetch import coin_list, fetch_latest, pair_list
from wickyard.session import build_session
from wickyard.sources.exchange import Exchange
from wickyard.sources.store import TableStore
from wickyard.warehouse.star import Star

__all__ = [
    "Exchange",
    "Star",
    "TableStore",
    "build_session",
    "coin_list",
    "fetch_latest",
    "load_responses",
    "pair_list",
]
