-- Best id per frame, first position on ties.
SELECT utt_id, list_transform(logits, lambda f: (list_position(f, list_max(f)) - 1)::INTEGER) AS ids FROM predictions
