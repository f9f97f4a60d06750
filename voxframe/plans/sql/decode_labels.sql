-- Reference ids to text: drop -100 and the padding id, keep repeats, map ids to tokens, trim spaces.
WITH v AS (SELECT list(CASE WHEN token = '|' THEN ' ' ELSE token END ORDER BY id) AS toks,
                  max(id) FILTER (WHERE token = '[PAD]') AS pad FROM vocab)
SELECT utt_id, trim(array_to_string(list_transform(
         list_filter(labels, lambda x: x <> -100 AND x <> v.pad),
         lambda x: coalesce(v.toks[x + 1], '[UNK]')), ''), ' ') AS text
FROM predictions, v
