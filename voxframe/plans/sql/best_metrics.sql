-- Per run, lowest WER and lowest CER with the earliest step reaching them, latest record per step.
WITH r AS (SELECT run, step, arg_max(struct_pack(wer, cer), evaluated_at) AS r
           FROM (SELECT DISTINCT * FROM eval_history) GROUP BY run, step),
     l AS (SELECT run, step, r.wer AS wer, r.cer AS cer FROM r),
     w AS (SELECT run, min(wer) AS best_wer FROM l GROUP BY run),
     c AS (SELECT run, min(cer) AS best_cer FROM l WHERE cer IS NOT NULL GROUP BY run)
SELECT w.run, w.best_wer,
  (SELECT min(step) FROM l WHERE l.run = w.run AND l.wer = w.best_wer) AS wer_step,
  c.best_cer,
  (SELECT min(step) FROM l WHERE l.run = w.run AND l.cer = c.best_cer) AS cer_step,
  (SELECT count(*) FROM l WHERE l.run = w.run) AS steps
FROM w LEFT JOIN c ON w.run = c.run
