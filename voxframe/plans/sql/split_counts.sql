-- Distinct clips and stored rows per split.
SELECT split, count(DISTINCT utt_id) AS clips, count(*) AS rows FROM utterances GROUP BY split
