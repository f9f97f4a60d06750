-- Phonetic-cleaned hy-AM transcripts encoded one id per code point.
WITH v AS (SELECT list(token ORDER BY id) AS toks, max(id) FILTER (WHERE token = '[UNK]') AS unk FROM vocab),
     c AS (SELECT utt_id, regexp_replace(translate(replace(replace(lower(regexp_replace(sentence, '[\x{27}\x{60}\x{28}\x{29}\x{2c}\x{2d}\x{2e}\x{3a}\x{ab}\x{b4}\x{bb}\x{55a}-\x{55e}\x{589}\x{58a}\x{2019}\x{2026}\x{3f}\x{21}\x{3b}\x{22}\x{25}]', '', 'g')), 'և', 'եվ'), 'ու', 'ւ'), 'ոեցժչռը', 'օէծշճր'), '[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS s FROM (SELECT DISTINCT * FROM utterances)
           WHERE locale = 'hy-AM' AND split IN ('train', 'validation', 'test'))
SELECT utt_id,
  CASE WHEN s = '' THEN []::INTEGER[] ELSE list_transform(string_split(s, ''),
    lambda ch: coalesce(list_position(v.toks, CASE WHEN ch = ' ' THEN '|' ELSE ch END) - 1, v.unk)::INTEGER) END AS labels
FROM c, v
