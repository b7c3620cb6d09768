WITH recent AS (SELECT kind, id FROM items WHERE date >= DATE '2024-02-16')
SELECT * FROM scores ANTI JOIN recent USING (kind, id)
UNION ALL BY NAME
SELECT * FROM fresh_scores SEMI JOIN recent USING (kind, id)
