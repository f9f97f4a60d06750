-- Labels with -100 replaced by the id of [PAD].
WITH v AS (SELECT max(id) FILTER (WHERE token = '[PAD]') AS pad FROM vocab)
SELECT utt_id, list_transform(labels, lambda x: CASE WHEN x = -100 THEN v.pad ELSE x END) AS labels
FROM predictions, v
