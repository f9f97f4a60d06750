-- Each whitespace run turned into one space.
SELECT utt_id, regexp_replace(sentence, '[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g') AS text
FROM (SELECT DISTINCT * FROM utterances)
