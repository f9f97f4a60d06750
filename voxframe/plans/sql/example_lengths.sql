-- Samples at 16 kHz, feature frames and stacked frame pairs of each decoded clip.
WITH s AS (SELECT utt_id, CASE WHEN audio.sampling_rate = 16000 THEN coalesce(len(audio.array), 0)
                  ELSE (coalesce(len(audio.array), 0) * 16000 + audio.sampling_rate - 1) // audio.sampling_rate
                  END::BIGINT AS samples_16k
           FROM waveforms WHERE audio IS NOT NULL),
     f AS (SELECT *, (CASE WHEN samples_16k >= 400 THEN 1 + (samples_16k - 400) // 160 ELSE 0 END)::INTEGER AS frames FROM s)
SELECT utt_id, samples_16k, frames, ((frames + 1) // 2)::INTEGER AS input_length FROM f
