-- Test references paired with one run's single hypothesis; duplicated keys left out.
WITH r AS (SELECT DISTINCT utt_id, sentence FROM utterances WHERE split = 'test' AND locale = 'hy-AM'),
     t AS (SELECT DISTINCT utt_id, hyp FROM transcripts WHERE run = 'ctc-ft-s6000'),
     k AS (SELECT utt_id, count(*) AS versions, min(hyp) AS hyp FROM t GROUP BY utt_id)
SELECT r.utt_id, coalesce(r.sentence, '') AS ref, coalesce(k.hyp, '') AS hyp
FROM r LEFT JOIN k ON r.utt_id = k.utt_id
WHERE k.versions IS NULL OR k.versions = 1
