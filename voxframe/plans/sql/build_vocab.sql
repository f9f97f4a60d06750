-- Vocabulary of the basic-cleaned hy-AM corpus: characters by code point, then [UNK] and [PAD].
WITH t AS (SELECT lower(regexp_replace(sentence, '[\x{27}\x{60}\x{28}\x{29}\x{2c}\x{2d}\x{2e}\x{3a}\x{ab}\x{b4}\x{bb}\x{55a}-\x{55e}\x{589}\x{58a}\x{2019}\x{2026}]', '', 'g')) AS s
           FROM utterances WHERE locale = 'hy-AM' AND split IN ('train', 'validation', 'test')),
     c AS (SELECT DISTINCT ch FROM (SELECT unnest(string_split(replace(s, '|', ' '), '')) AS ch
                                    FROM t WHERE regexp_matches(s, '[^\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]'))
           WHERE ch <> '' UNION SELECT ' '),
     n AS (SELECT count(*) AS n FROM c)
SELECT CASE WHEN ch = ' ' THEN '|' ELSE ch END AS token, (row_number() OVER (ORDER BY unicode(ch)) - 1)::INTEGER AS id FROM c
UNION ALL SELECT '[UNK]', n::INTEGER FROM n
UNION ALL SELECT '[PAD]', (n + 1)::INTEGER FROM n
