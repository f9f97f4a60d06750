-- Stored rows, distinct clips and the repeats that removing copies drops.
SELECT count(*) AS rows, count(DISTINCT utt_id) AS distinct_rows,
       count(*) - count(DISTINCT utt_id) AS removed
FROM utterances
