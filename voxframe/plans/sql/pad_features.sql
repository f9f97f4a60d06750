-- Predictions batched by ascending id, eight per batch; frame counts, batch maxima and masks.
WITH b AS (SELECT utt_id, ((row_number() OVER (ORDER BY utt_id) - 1) // 8)::INTEGER AS batch,
                  len(logits)::INTEGER AS frames FROM predictions),
     p AS (SELECT *, (max(frames) OVER (PARTITION BY batch))::INTEGER AS padded_frames FROM b)
SELECT utt_id, batch, frames, padded_frames,
  list_transform(range(padded_frames), lambda i: CASE WHEN i < frames THEN 1 ELSE 0 END)::INTEGER[] AS mask
FROM p
