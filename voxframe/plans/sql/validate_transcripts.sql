-- Rejected transcript keys: conflicting hypotheses first, then clips without an utterance.
WITH t AS (SELECT DISTINCT utt_id, run, hyp FROM transcripts),
     k AS (SELECT utt_id, run, count(*) AS versions FROM t GROUP BY utt_id, run)
SELECT utt_id, run,
  CASE WHEN versions > 1 THEN 'conflict' ELSE 'orphan' END AS reason, versions
FROM k
WHERE versions > 1 OR utt_id NOT IN (SELECT utt_id FROM utterances)
