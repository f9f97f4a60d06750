-- Corpus WER and CER of greedy CTC decoding against the reference label ids: argmax per frame
-- (first on ties), collapse runs, drop the blank; references keep repeats and drop -100 and
-- the blank; '|' prints as a space and unknown ids as [UNK]; sums over all rows, then divide.
-- Edit distances come from a Levenshtein recursion over the anti-diagonals of the edit
-- matrix (each diagonal needs only the two before it), over words and over code points.
WITH RECURSIVE
  v AS (SELECT list(CASE WHEN token = '|' THEN ' ' ELSE token END ORDER BY id) AS toks,
               max(id) FILTER (WHERE token = '[PAD]') AS blank FROM vocab),
  a0 AS (SELECT utt_id, labels, list_transform(logits, lambda f: list_position(f, list_max(f)) - 1) AS ids
         FROM predictions),
  c0 AS (SELECT utt_id, labels,
                list_filter(list_filter(ids, lambda x, i: i = 1 OR x <> ids[i - 1]), lambda x: x <> v.blank) AS ids
         FROM a0, v),
  decoded AS (SELECT utt_id,
      trim(array_to_string(list_transform(ids, lambda x: coalesce(v.toks[x + 1], '[UNK]')), ''), ' ') AS hyp,
      trim(array_to_string(list_transform(list_filter(labels, lambda x: x <> -100 AND x <> v.blank),
                                          lambda x: coalesce(v.toks[x + 1], '[UNK]')), ''), ' ') AS ref
    FROM c0, v),
  texts AS (SELECT utt_id, trim(regexp_replace(coalesce(ref, ''), '[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS ref, trim(regexp_replace(coalesce(hyp, ''), '[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' ') AS hyp FROM decoded),
  p AS (SELECT row_number() OVER () AS id, * FROM (
          SELECT  'w' AS kind, CASE WHEN ref = '' THEN []::VARCHAR[] ELSE string_split(ref, ' ') END AS a,
                 CASE WHEN hyp = '' THEN []::VARCHAR[] ELSE string_split(hyp, ' ') END AS b FROM texts
          UNION ALL
          SELECT  'c', CASE WHEN ref = '' THEN []::VARCHAR[] ELSE string_split(ref, '') END,
                 CASE WHEN hyp = '' THEN []::VARCHAR[] ELSE string_split(hyp, '') END FROM texts)),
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
SELECT count(*) FILTER (WHERE kind = 'w') AS rows,
       sum(dp.p1[1]) FILTER (WHERE kind = 'w')::BIGINT AS word_edits,
       sum(dp.n) FILTER (WHERE kind = 'w')::BIGINT AS ref_words,
       sum(dp.p1[1]) FILTER (WHERE kind = 'c')::BIGINT AS char_edits,
       sum(dp.n) FILTER (WHERE kind = 'c')::BIGINT AS ref_chars,
       (sum(dp.p1[1]) FILTER (WHERE kind = 'w'))::DOUBLE / nullif(sum(dp.n) FILTER (WHERE kind = 'w'), 0) AS wer,
       (sum(dp.p1[1]) FILTER (WHERE kind = 'c'))::DOUBLE / nullif(sum(dp.n) FILTER (WHERE kind = 'c'), 0) AS cer
FROM p JOIN dp USING (id)
