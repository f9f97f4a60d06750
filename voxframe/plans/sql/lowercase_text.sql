-- Basic punctuation deleted, then lowercased.
SELECT utt_id, lower(regexp_replace(sentence, '[\x{27}\x{60}\x{28}\x{29}\x{2c}\x{2d}\x{2e}\x{3a}\x{ab}\x{b4}\x{bb}\x{55a}-\x{55e}\x{589}\x{58a}\x{2019}\x{2026}]', '', 'g')) AS text
FROM (SELECT DISTINCT * FROM utterances)
