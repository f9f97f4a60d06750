-- Characters after digraph and after phonetic cleaning (a literal delimiter counts as a space).
WITH u AS (SELECT replace(replace(lower(regexp_replace(sentence, '[\x{27}\x{60}\x{28}\x{29}\x{2c}\x{2d}\x{2e}\x{3a}\x{ab}\x{b4}\x{bb}\x{55a}-\x{55e}\x{589}\x{58a}\x{2019}\x{2026}\x{3f}\x{21}\x{3b}\x{22}\x{25}]', '', 'g')), 'և', 'եվ'), 'ու', 'ւ') AS d
           FROM utterances WHERE locale = 'hy-AM' AND split IN ('train', 'validation', 'test') AND sentence IS NOT NULL),
     b AS (SELECT DISTINCT unnest(string_split(replace(d, '|', ' '), '')) AS ch FROM u),
     a AS (SELECT DISTINCT unnest(string_split(replace(
             regexp_replace(translate(d, 'ոեցժչռը', 'օէծշճր'), '[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), '|', ' '), '')) AS ch FROM u)
SELECT coalesce(b.ch, a.ch) AS ch, b.ch IS NOT NULL AS in_before, a.ch IS NOT NULL AS in_after
FROM (SELECT * FROM b WHERE ch <> '') b FULL OUTER JOIN (SELECT * FROM a WHERE ch <> '') a ON b.ch = a.ch
