-- Lowercased, then the ligature and the digraph rewritten in order.
SELECT utt_id, replace(replace(lower(sentence), 'և', 'եվ'), 'ու', 'ւ') AS text
FROM (SELECT DISTINCT * FROM utterances)
