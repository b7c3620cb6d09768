SELECT line_id, outcome, if(outcome IN ('malformed', 'bad_id'), NULL, doc ->> 'id') AS id FROM archive
