SELECT DISTINCT * EXCLUDE (market_data) FROM candle_snapshots WHERE len(market_data) > 0
