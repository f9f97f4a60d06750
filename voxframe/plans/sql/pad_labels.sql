-- Predictions batched by ascending id; labels without trailing -100, right-padded with -100 per batch.
WITH b AS (SELECT utt_id, ((row_number() OVER (ORDER BY utt_id) - 1) // 8)::INTEGER AS batch, labels,
                  coalesce(list_position(list_reverse(list_transform(labels, lambda x: x <> -100)), true), 0) AS p
           FROM predictions),
     s AS (SELECT utt_id, batch,
             list_slice(labels, 1, len(labels) - CASE WHEN p = 0 THEN len(labels) ELSE p - 1 END) AS lab FROM b),
     m AS (SELECT *, max(len(lab)) OVER (PARTITION BY batch) AS longest FROM s)
SELECT utt_id, batch, list_concat(lab, list_transform(range(longest - len(lab)), lambda i: -100))::INTEGER[] AS labels FROM m
