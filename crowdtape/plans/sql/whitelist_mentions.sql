SELECT kind, id, ticker FROM mentions SEMI JOIN whitelist USING (ticker)
