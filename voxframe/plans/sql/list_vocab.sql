-- The vocabulary in id order with special tokens flagged.
SELECT id, token, token IN ('[UNK]', '[PAD]') AS is_special FROM vocab ORDER BY id
