"""End-to-end jobs that chain the ingest and warehouse steps and publish their results."""
