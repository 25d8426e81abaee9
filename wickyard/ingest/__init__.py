"""Ingest exchange responses, JSON snapshots and CSV batches into staging."""
