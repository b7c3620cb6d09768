SELECT id, model_label, model_conf, model_signed
FROM items JOIN classifier_results USING (text)
WHERE kind = 'post'
