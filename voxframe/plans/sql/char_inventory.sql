-- Distinct code points of the raw sentences of each split.
SELECT DISTINCT split, ch, unicode(ch)::INTEGER AS code_point
FROM (SELECT split, unnest(string_split(sentence, '')) AS ch FROM utterances WHERE sentence IS NOT NULL)
WHERE ch <> ''
