"""Reports and indicators over the stored candles."""
