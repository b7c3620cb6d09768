SELECT kind, id, score, created_at, text FROM items WHERE date >= DATE '2024-02-16'
