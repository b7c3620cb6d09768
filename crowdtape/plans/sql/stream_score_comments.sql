SELECT id, text AS body, model_label, model_conf, model_signed
FROM (SELECT DISTINCT id, text FROM sightings WHERE kind = 'comment') JOIN classifier_results USING (text)
