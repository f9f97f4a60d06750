-- Per split, hy-AM clips before and after basic cleaning and the blank filter.
SELECT split, count(*) AS before,
  count(*) FILTER (WHERE regexp_matches(lower(regexp_replace(sentence, '[\x{27}\x{60}\x{28}\x{29}\x{2c}\x{2d}\x{2e}\x{3a}\x{ab}\x{b4}\x{bb}\x{55a}-\x{55e}\x{589}\x{58a}\x{2019}\x{2026}]', '', 'g')), '[^\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')) AS after,
  count(*) - count(*) FILTER (WHERE regexp_matches(lower(regexp_replace(sentence, '[\x{27}\x{60}\x{28}\x{29}\x{2c}\x{2d}\x{2e}\x{3a}\x{ab}\x{b4}\x{bb}\x{55a}-\x{55e}\x{589}\x{58a}\x{2019}\x{2026}]', '', 'g')), '[^\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]')) AS dropped
FROM (SELECT DISTINCT * FROM utterances) WHERE locale = 'hy-AM'
GROUP BY split
