SELECT kind, id, text, date, weight FROM items
