"""The star schema: staging rules, dimensions, the candle fact table and its integrity checks."""
