-- Train and validation relabelled as one split, test kept, repeats kept.
SELECT utt_id, CASE WHEN split IN ('train', 'validation') THEN 'train+validation' ELSE split END AS split, sentence
FROM utterances
WHERE locale = 'hy-AM' AND split IN ('train', 'validation', 'test')
