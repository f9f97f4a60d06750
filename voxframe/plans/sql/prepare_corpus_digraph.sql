-- Digraph profile: wide strip, lowercase, sequence rewrites; train and validation merged.
SELECT utt_id, CASE WHEN split = 'test' THEN 'test' ELSE 'train+validation' END AS split, path,
  replace(replace(lower(regexp_replace(sentence, '[\x{27}\x{60}\x{28}\x{29}\x{2c}\x{2d}\x{2e}\x{3a}\x{ab}\x{b4}\x{bb}\x{55a}-\x{55e}\x{589}\x{58a}\x{2019}\x{2026}\x{3f}\x{21}\x{3b}\x{22}\x{25}]', '', 'g')), 'և', 'եվ'), 'ու', 'ւ') AS sentence
FROM (SELECT DISTINCT * FROM utterances)
WHERE locale = 'hy-AM' AND split IN ('train', 'validation', 'test')
