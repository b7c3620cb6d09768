SELECT id, score, created_at, text FROM items ANTI JOIN scores USING (kind, id) WHERE kind = 'comment'
