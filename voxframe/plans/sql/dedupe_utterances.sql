-- The utterance export, each clip once.
SELECT DISTINCT * FROM utterances
