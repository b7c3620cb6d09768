SELECT * FROM scores
UNION ALL BY NAME
SELECT * FROM fresh_scores ANTI JOIN scores USING (kind, id)
