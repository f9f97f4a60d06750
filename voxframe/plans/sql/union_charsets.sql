-- Characters of sentences and of hypotheses, flagged by side.
WITH s AS (SELECT DISTINCT unnest(string_split(sentence, '')) AS ch FROM utterances WHERE sentence IS NOT NULL),
     h AS (SELECT DISTINCT unnest(string_split(hyp, '')) AS ch FROM transcripts WHERE hyp IS NOT NULL)
SELECT coalesce(s.ch, h.ch) AS ch, s.ch IS NOT NULL AS in_sentences, h.ch IS NOT NULL AS in_hypotheses
FROM (SELECT * FROM s WHERE ch <> '') s FULL OUTER JOIN (SELECT * FROM h WHERE ch <> '') h ON s.ch = h.ch
