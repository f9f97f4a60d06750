-- hy-AM test clips whose hypotheses in run ctc-ft-s6000 take two or more different values (null is one value).
WITH h AS (SELECT utt_id, count(*) AS versions
           FROM (SELECT DISTINCT utt_id, hyp FROM transcripts WHERE run = 'ctc-ft-s6000')
           GROUP BY utt_id HAVING count(*) > 1)
SELECT utt_id, versions FROM h
WHERE utt_id IN (SELECT utt_id FROM utterances WHERE split = 'test' AND locale = 'hy-AM')
