SELECT kind, id, ticker FROM mentions
