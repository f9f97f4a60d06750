-- Lowercased, then word-final devoicing (the following character is consumed and put back).
SELECT utt_id,
  regexp_replace(regexp_replace(regexp_replace(lower(sentence),
    'բ([^\p{L}\p{N}_]|$)', 'պ\1', 'g'),
    'դ([^\p{L}\p{N}_]|$)', 'տ\1', 'g'),
    'գ([^\p{L}\p{N}_]|$)', 'կ\1', 'g') AS text
FROM (SELECT DISTINCT * FROM utterances)
