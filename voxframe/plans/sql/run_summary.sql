-- Split sizes, vocabulary size and effective batch size of a training run.
SELECT count(*) FILTER (WHERE split IN ('train', 'validation')) AS train_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows,
       (SELECT count(*) FROM vocab) AS vocab_size,
       (64 * 1024)::BIGINT AS effective_batch
FROM (SELECT DISTINCT * FROM utterances) WHERE locale = 'hy-AM'
