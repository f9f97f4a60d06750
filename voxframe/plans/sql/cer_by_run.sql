-- Character error rate per run against the raw sentences after the scoring normalisation only.
-- Keys with two or more different hypotheses (null is one value) and hypotheses without an
-- utterance are left out.
-- Edit distances come from a Levenshtein recursion over the anti-diagonals of the edit
-- matrix (each diagonal needs only the two before it), over words and over code points.
WITH RECURSIVE
  keys AS (SELECT utt_id, run, count(*) AS versions, any_value(hyp) AS hyp
           FROM (SELECT DISTINCT utt_id, run, hyp FROM transcripts) GROUP BY utt_id, run),
  refs AS (SELECT DISTINCT utt_id, sentence FROM utterances),
  texts AS (SELECT k.run, trim(regexp_replace(coalesce(r.sentence, ''), '[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS ref, trim(regexp_replace(coalesce(k.hyp, ''), '[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS hyp
            FROM keys k JOIN refs r USING (utt_id) WHERE k.versions = 1),
  p AS (SELECT row_number() OVER () AS id, run,
          CASE WHEN ref = '' THEN []::VARCHAR[] ELSE string_split(ref, '') END AS a,
          CASE WHEN hyp = '' THEN []::VARCHAR[] ELSE string_split(hyp, '') END AS b
        FROM texts),
  dp(id, d, n, m, a, b, p2, p1) USING KEY (id) AS (
    SELECT id, 0, len(a), len(b), a, b, []::INTEGER[], [0] FROM p
    UNION
    SELECT id, d + 1, n, m, a, b, p1,
      list_transform(range(greatest(0, d + 1 - m), least(d + 1, n) + 1),
        lambda i: CASE WHEN i = 0 THEN (d + 1)::INTEGER WHEN i = d + 1 THEN i::INTEGER
             ELSE least(p1[i - 1 - greatest(0, d - m) + 1] + 1,
                        p1[i - greatest(0, d - m) + 1] + 1,
                        p2[i - 1 - greatest(0, d - 1 - m) + 1]
                          + CASE WHEN a[i] = b[d + 1 - i] THEN 0 ELSE 1 END)::INTEGER END)
    FROM dp WHERE d < n + m)
SELECT p.run, count(*) AS pairs, sum(dp.p1[1])::BIGINT AS char_edits, sum(dp.n)::BIGINT AS ref_chars,
       sum(dp.p1[1])::DOUBLE / nullif(sum(dp.n), 0) AS cer
FROM p JOIN dp USING (id) GROUP BY p.run
