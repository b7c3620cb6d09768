SELECT id, ticker, date, s, weight FROM scored WHERE kind = 'comment'
