SELECT * FROM daily SEMI JOIN whitelist USING (ticker) ANTI JOIN stop_list USING (ticker)
