-- CTC negative log-likelihood of each row's labels (without -100) under the log-softmax of
-- its frame scores, blank = the [PAD] id: the forward recursion of Graves et al. (2006) over
-- the frames, keeping one vector of log-probabilities over the extended label sequence.
-- Infinity when the frames are fewer than the labels plus their adjacent repeats.
WITH RECURSIVE
  v AS (SELECT max(id) FILTER (WHERE token = '[PAD]') AS blank FROM vocab),
  rows_ AS (SELECT utt_id, logits, list_filter(labels, lambda x: x <> -100) AS lab FROM predictions),
  prep AS (
    SELECT utt_id, lab, len(logits) AS t_n,
      -- extended labels: blank, l1, blank, l2, ..., blank
      list_transform(range(1, 2 * len(lab) + 2), lambda s: CASE WHEN s % 2 = 1 THEN v.blank ELSE lab[s // 2] END) AS ext,
      list_transform(logits, lambda f: list_transform(f, lambda x: x::DOUBLE - (list_max(f)::DOUBLE
        + ln(list_sum(list_transform(f, lambda y: exp(y::DOUBLE - list_max(f)::DOUBLE))))))) AS logp,
      len(lab) + len(list_filter(range(2, len(lab) + 1), lambda i: lab[i] = lab[i - 1])) AS need
    FROM rows_, v),
  ok AS (SELECT * FROM prep WHERE t_n >= need AND t_n > 0),
  fw(utt_id, t, t_n, ext, logp, alpha) USING KEY (utt_id) AS (
    SELECT utt_id, 1, t_n, ext, logp,
      list_transform(range(1, len(ext) + 1), lambda s: CASE WHEN s <= 2 THEN logp[1][ext[s] + 1] ELSE '-inf'::DOUBLE END)
    FROM ok
    UNION
    SELECT utt_id, t + 1, t_n, ext, logp,
      list_transform(range(1, len(ext) + 1), lambda s:
        CASE WHEN greatest(alpha[s], CASE WHEN s > 1 THEN alpha[s - 1] ELSE '-inf'::DOUBLE END,
                           CASE WHEN s > 2 AND ext[s] <> ext[s - 2] THEN alpha[s - 2] ELSE '-inf'::DOUBLE END) = '-inf'::DOUBLE
             THEN '-inf'::DOUBLE
             ELSE greatest(alpha[s], CASE WHEN s > 1 THEN alpha[s - 1] ELSE '-inf'::DOUBLE END,
                           CASE WHEN s > 2 AND ext[s] <> ext[s - 2] THEN alpha[s - 2] ELSE '-inf'::DOUBLE END)
               + ln(exp(alpha[s] - greatest(alpha[s], CASE WHEN s > 1 THEN alpha[s - 1] ELSE '-inf'::DOUBLE END,
                           CASE WHEN s > 2 AND ext[s] <> ext[s - 2] THEN alpha[s - 2] ELSE '-inf'::DOUBLE END))
                    + exp(CASE WHEN s > 1 THEN alpha[s - 1] ELSE '-inf'::DOUBLE END - greatest(alpha[s], CASE WHEN s > 1 THEN alpha[s - 1] ELSE '-inf'::DOUBLE END,
                           CASE WHEN s > 2 AND ext[s] <> ext[s - 2] THEN alpha[s - 2] ELSE '-inf'::DOUBLE END))
                    + exp(CASE WHEN s > 2 AND ext[s] <> ext[s - 2] THEN alpha[s - 2] ELSE '-inf'::DOUBLE END - greatest(alpha[s], CASE WHEN s > 1 THEN alpha[s - 1] ELSE '-inf'::DOUBLE END,
                           CASE WHEN s > 2 AND ext[s] <> ext[s - 2] THEN alpha[s - 2] ELSE '-inf'::DOUBLE END)))
             END + logp[t + 1][ext[s] + 1])
    FROM fw WHERE t < t_n),
  ends AS (SELECT utt_id, CASE WHEN len(alpha) = 1 THEN alpha[1]
                               ELSE greatest(alpha[len(alpha)], alpha[len(alpha) - 1])
                                    + ln(exp(alpha[len(alpha)] - greatest(alpha[len(alpha)], alpha[len(alpha) - 1]))
                                         + exp(alpha[len(alpha) - 1] - greatest(alpha[len(alpha)], alpha[len(alpha) - 1]))) END AS ll
           FROM fw)
SELECT p.utt_id,
       CASE WHEN p.t_n < p.need THEN 'inf'::DOUBLE WHEN p.t_n = 0 THEN 0.0 ELSE -e.ll END AS loss,
       len(p.lab)::INTEGER AS label_count
FROM prep p LEFT JOIN ends e USING (utt_id)
