-- Greedy CTC decoding: argmax per frame, collapse runs, drop the blank, map ids to tokens, trim spaces.
WITH v AS (SELECT list(CASE WHEN token = '|' THEN ' ' ELSE token END ORDER BY id) AS toks,
                  max(id) FILTER (WHERE token = '[PAD]') AS blank FROM vocab),
     a AS (SELECT utt_id, list_transform(logits, lambda f: list_position(f, list_max(f)) - 1) AS ids FROM predictions),
     c AS (SELECT utt_id, list_filter(list_filter(ids, lambda x, i: i = 1 OR x <> ids[i - 1]), lambda x: x <> v.blank) AS ids
           FROM a, v)
SELECT utt_id, trim(array_to_string(list_transform(ids, lambda x: coalesce(v.toks[x + 1], '[UNK]')), ''), ' ') AS text
FROM c, v
