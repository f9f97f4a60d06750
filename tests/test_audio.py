"""Audio decoding, resampling and features: byte-level cases and tone tests."""

from __future__ import annotations

import io
import struct
import wave

import numpy as np
import pytest

from voxframe.operators import audio as A


def wav_bytes(samples, rate=16000, channels=1, width=2):
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(width)
        w.setframerate(rate)
        w.writeframes(samples)
    return buf.getvalue()


def test_pcm16_scaling():
    data = wav_bytes(np.array([0, 16384, -32768], dtype="<i2").tobytes())
    x, rate, ch = A.parse_wav(data)
    assert rate == 16000 and ch == 1 and list(x) == [0.0, 0.5, -1.0]


def test_pcm8_and_pcm24_and_stereo():
    x, _, _ = A.parse_wav(wav_bytes(bytes([128, 255, 0]), width=1))
    assert list(x) == [0.0, 127 / 128, -1.0]
    raw24 = b"".join(int(v).to_bytes(3, "little", signed=True) for v in (0, 4194304, -8388608))
    x, _, _ = A.parse_wav(wav_bytes(raw24, width=3))
    assert list(x) == [0.0, 0.5, -1.0]
    stereo = np.array([16384, 0, -32768, -32768], dtype="<i2").tobytes()
    x, _, ch = A.parse_wav(wav_bytes(stereo, channels=2))
    assert ch == 2 and list(x) == [0.25, -1.0]


def test_short_data_chunk_keeps_complete_frames():
    data = bytearray(wav_bytes(np.arange(10, dtype="<i2").tobytes()))
    cut = bytes(data[:-3])
    x, _, _ = A.parse_wav(cut)
    assert len(x) == 8


# Deliberately corrupted clip bytes, made up for the test.
@pytest.mark.parametrize("blob,reason", [
    (b"", "empty content"), (b"RIFF\x00\x00", "truncated header"),
    (b"ID3\x03" + bytes(40), "not a RIFF/WAVE file"),
    (b"RIFF\x24\x00\x00\x00WAVEfmt \x10\x00\x00\x00\x01\x00", "truncated header"),
])
def test_bad_clips_raise(blob, reason):
    with pytest.raises(A.WavError, match=reason):
        A.parse_wav(blob)


def test_decode_job_keeps_failures(spark):
    good = wav_bytes(np.array([0, 16384, -32768], dtype="<i2").tobytes(), rate=8000)
    df = spark.createDataFrame([("a", good), ("b", b""), ("c", b"junk")], "name string, content binary")
    rows = {r.name: r for r in A.decode_audio(df).collect()}
    assert rows["a"].n_samples == 3 and rows["a"].audio.sampling_rate == 8000 and rows["a"].error is None
    assert rows["a"].sample_sum == -0.5 and rows["a"].peak == 1.0
    assert rows["b"].audio is None and rows["b"].error == "empty content"
    assert rows["c"].audio is None and rows["c"].error


def tone(freq, rate, seconds=1.0):
    t = np.arange(int(rate * seconds)) / rate
    return 0.5 * np.sin(2 * np.pi * freq * t)


def peak_freq(x, rate):
    spec = np.abs(np.fft.rfft(x * np.hanning(len(x))))
    return np.argmax(spec) * rate / len(x)


def test_resampled_tone_keeps_pitch_and_level():
    y = A.resample(tone(440, 48000), 48000, 16000)
    assert len(y) == 16000
    assert abs(peak_freq(y, 16000) - 440) < 2
    assert abs(np.sqrt(np.mean(y[200:-200] ** 2)) - 0.5 / np.sqrt(2)) < 0.01


def test_tone_above_new_nyquist_is_removed():
    y = A.resample(tone(10000, 48000), 48000, 16000)
    assert np.sqrt(np.mean(y[200:-200] ** 2)) < 1e-3


def test_upsampling_and_lengths():
    assert A.resampled_length(7, 3, 16000) == -(-7 * 16000 // 3)
    y = A.resample(tone(1000, 8000), 8000, 16000)
    assert len(y) == 16000 and abs(peak_freq(y, 16000) - 1000) < 2
    x = tone(300, 16000)
    assert np.array_equal(A.resample(x, 16000, 16000), x)


def test_top_band_is_kept_when_raising_the_rate():
    y = A.resample(tone(3800, 8000), 8000, 16000)[2000:-2000]
    x = tone(3800, 8000)[1000:-1000]
    assert abs(np.sqrt(np.mean(y ** 2)) / np.sqrt(np.mean(x ** 2)) - 1) < 0.1
    # Its mirror image at 4.2 kHz is removed.
    spectrum = np.abs(np.fft.rfft(y * np.hanning(len(y))))
    image = int(4200 * len(y) / 16000)
    assert spectrum[image - 5: image + 6].max() < 1e-3 * spectrum.max()


def test_feature_shapes_and_mel_peak():
    f = A.log_mel_features(tone(440, 16000))
    assert f.shape == (49, 160)
    assert A.log_mel_features(np.zeros(399)).shape == (0, 160)
    assert np.isfinite(A.log_mel_features(np.zeros(16000))).all()
    bank = A.mel_filterbank()
    freqs = np.arange(257) * 16000 / 512
    centre = int(np.argmax(bank[:, int(round(440 * 512 / 16000))]))
    assert abs(freqs[int(np.argmax(bank[centre]))] - 440) < 60


def test_frame_formula_matches_features():
    for n in (0, 399, 400, 559, 560, 16000, 23301):
        frames = A.frame_count(n)
        assert len(A.log_mel_features(np.random.default_rng(n).normal(size=n) * 0.1)) == (frames + 1) // 2


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_decode_job_agrees_with_the_wave_module(spark, request, tables):
    sf001 = request.getfixturevalue(tables)
    """Stored clips decoded by Python's own WAV reader give the same counts, sums and peaks."""
    import pyarrow.parquet as pq

    from voxframe.plans import jobs

    got = {r.file_name: r for r in jobs.decode_audio(spark, sf001).collect()}
    checked = 0
    for clip in pq.read_table(f"{sf001}/clips.parquet").to_pylist():
        name = clip["path"].rsplit("/", 1)[-1]
        try:
            with wave.open(io.BytesIO(clip["content"])) as w:
                ch, width, rate = w.getnchannels(), w.getsampwidth(), w.getframerate()
                raw = w.readframes(w.getnframes())
        except (wave.Error, EOFError, struct.error):
            continue
        frames = len(raw) // (ch * width)
        raw = raw[: frames * ch * width]
        if width == 1:
            x = (np.frombuffer(raw, dtype=np.uint8).astype(np.float64) - 128.0) / 128.0
        elif width == 2:
            x = np.frombuffer(raw, dtype="<i2").astype(np.float64) / 32768.0
        elif width == 3:
            b = np.frombuffer(raw, dtype=np.uint8).reshape(-1, 3).astype(np.int32)
            v = b[:, 0] | (b[:, 1] << 8) | (b[:, 2] << 16)
            x = np.where(v >= 1 << 23, v - (1 << 24), v).astype(np.float64) / 8388608.0
        else:
            continue
        mono = x.reshape(frames, ch).mean(axis=1) if frames else np.zeros(0)
        r = got[name]
        assert r.error is None and r.sampling_rate == rate and r.channels == ch
        assert r.n_samples == frames
        assert abs(r.sample_sum - mono.sum()) < 1e-6 * max(1.0, frames)
        assert abs(r.peak - (np.abs(mono).max() if frames else 0.0)) < 1e-6
        checked += 1
    assert checked > 0


def test_clip_files_are_read_from_a_folder(spark):
    import os
    import tempfile

    from voxframe.operators.audio import decode_audio, file_name
    from voxframe.sources.audio_files import read_audio_files

    folder = tempfile.mkdtemp(prefix="clips-test-")
    os.makedirs(os.path.join(folder, "hy-AM", "clips"))
    tone = (np.sin(np.arange(800) / 5.0) * 16000).astype("<i2").tobytes()
    with open(os.path.join(folder, "hy-AM", "clips", "hy-AM_1.wav"), "wb") as f:
        f.write(wav_bytes(tone, rate=8000))
    with open(os.path.join(folder, "hy-AM", "clips", "hy-AM_2.wav"), "wb") as f:
        f.write(b"RIFF\x00\x00")  # a truncated header, made up for the test
    with open(os.path.join(folder, "hy-AM", "notes.txt"), "w") as f:
        f.write("not audio")
    files = read_audio_files(spark, folder)
    assert sorted(r.path.rsplit("/", 1)[-1] for r in files.select("path").collect()) == ["hy-AM_1.wav", "hy-AM_2.wav"]
    decoded = {r.name: r for r in decode_audio(files.select(file_name("path").alias("name"), "content")).collect()}
    assert decoded["hy-AM_1.wav"].n_samples == 800 and decoded["hy-AM_1.wav"].error is None
    assert decoded["hy-AM_2.wav"].error == "truncated header"
