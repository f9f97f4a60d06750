-- Decoded clips lasting at most one second.
SELECT utt_id, n_samples, sampling_rate, n_samples / sampling_rate AS seconds FROM (
  SELECT utt_id, coalesce(len(audio.array), 0)::INTEGER AS n_samples, audio.sampling_rate AS sampling_rate
  FROM waveforms WHERE audio IS NOT NULL)
WHERE n_samples / sampling_rate <= 1.0
