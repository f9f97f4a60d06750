-- Decoded audio per sampling rate: clips, sample counts, total seconds and largest absolute sample.
WITH a AS (SELECT audio.sampling_rate AS sampling_rate, coalesce(len(audio.array), 0)::BIGINT AS n,
                  list_max(list_transform(audio.array, lambda v: abs(v)))::DOUBLE AS peak
           FROM waveforms WHERE audio IS NOT NULL)
SELECT sampling_rate, count(*) AS clips, min(n) AS min_samples, max(n) AS max_samples,
  sum(n)::BIGINT AS total_samples, sum(n) / sampling_rate AS total_seconds, max(peak) AS max_abs
FROM a GROUP BY sampling_rate
