-- 100 clips ranked by md5 of seed and id.
SELECT utt_id, split, sentence FROM (SELECT DISTINCT * FROM utterances)
ORDER BY md5('42:' || CAST(utt_id AS VARCHAR)), utt_id LIMIT 100
