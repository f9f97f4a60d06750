-- Sentences cut to 100 code points with '...' appended when longer.
SELECT utt_id,
  CASE WHEN length(sentence) > 100 THEN substring(sentence, 1, 100) || '...' ELSE sentence END AS preview
FROM (SELECT DISTINCT * FROM utterances)
