SELECT kind, batch_id, seq, id, tickers FROM observations
