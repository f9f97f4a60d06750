-- Validation clips when there are any, otherwise test clips.
WITH u AS (SELECT DISTINCT utt_id, split FROM utterances WHERE locale = 'hy-AM')
SELECT utt_id, split FROM u
WHERE split = 'validation'
   OR (split = 'test' AND NOT EXISTS (SELECT 1 FROM u WHERE split = 'validation'))
