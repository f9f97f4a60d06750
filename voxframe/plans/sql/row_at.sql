-- The clip at position 10 in ascending id order.
SELECT utt_id, split, path, sentence FROM (SELECT DISTINCT * FROM utterances) ORDER BY utt_id LIMIT 1 OFFSET 10
