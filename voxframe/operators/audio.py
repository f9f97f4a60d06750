"""Audio decoding, resampling and log-mel features.

Per-clip numerics (WAV parsing, windowed-sinc resampling, FFT filterbanks) run
in NumPy inside Arrow-batched pandas functions. Everything around them
(joins, filters, counts and summaries) stays in Spark. Cheap facts such as
durations and frame counts are computed as Spark expressions, without
touching the samples.
"""

from __future__ import annotations

import math
import struct
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.config import TARGET_RATE

AUDIO_TYPE = "struct<array: array<float>, sampling_rate: int>"
DECODED_SCHEMA = (
    f"audio {AUDIO_TYPE}, channels int, n_samples bigint, sample_sum double, peak double, error string"
)

# Feature settings in the style of Kaldi filterbanks: 25 ms frames every 10 ms at 16 kHz.
FRAME_LENGTH = 400
FRAME_SHIFT = 160
FFT_SIZE = 512
MEL_BINS = 80
LOW_FREQ = 20.0
HIGH_FREQ = 8000.0
PREEMPHASIS = 0.97
STACK = 2
LOG_FLOOR = 1.1920928955078125e-07
NORM_EPS = 1e-7


@dataclass(frozen=True)
class FeatureSettings:
    """Settings of the log-mel feature extractor. Lengths count samples at
    ``sampling_rate``; ``stride`` consecutive frames are stacked into one."""

    sampling_rate: int = TARGET_RATE
    feature_size: int = MEL_BINS
    stride: int = STACK
    frame_length: int = FRAME_LENGTH
    frame_shift: int = FRAME_SHIFT
    fft_size: int = FFT_SIZE
    low_freq: float = LOW_FREQ
    high_freq: float = HIGH_FREQ
    preemphasis: float = PREEMPHASIS
    padding_value: float = 0.0
    do_normalize: bool = True

    @property
    def width(self) -> int:
        """Values per stacked frame."""
        return self.feature_size * self.stride


DEFAULT_FEATURES = FeatureSettings()


# ----------------------------------------------------------------- decoding

class WavError(ValueError):
    """A clip that cannot be decoded as PCM WAV."""


def parse_wav(content: bytes):
    """Decode PCM WAV bytes to (mono float64 samples in [-1, 1), rate, channels).

    Accepts 8-bit unsigned and 16- or 24-bit signed little-endian PCM, also in
    the extensible format wrapper. A data chunk shorter than declared yields
    the complete frames present. Raises :class:`WavError` otherwise.
    """
    if content is None or len(content) == 0:
        raise WavError("empty content")
    if len(content) < 12:
        raise WavError("truncated header")
    if content[0:4] != b"RIFF" or content[8:12] != b"WAVE":
        raise WavError("not a RIFF/WAVE file")
    pos, fmt, data = 12, None, None
    while pos + 8 <= len(content):
        cid = content[pos:pos + 4]
        size = struct.unpack_from("<I", content, pos + 4)[0]
        body = content[pos + 8:pos + 8 + size]
        if cid == b"fmt ":
            if len(body) < 16:
                raise WavError("truncated header")
            tag, channels, rate, _, _, bits = struct.unpack_from("<HHIIHH", body, 0)
            if tag == 0xFFFE and len(body) >= 26:
                tag = struct.unpack_from("<H", body, 24)[0]
            fmt = (tag, channels, rate, bits)
        elif cid == b"data":
            data = body
            break
        pos += 8 + size + (size & 1)
    if fmt is None:
        raise WavError("truncated header" if data is None else "no fmt chunk")
    if data is None:
        raise WavError("no data chunk")
    tag, channels, rate, bits = fmt
    if tag != 1:
        raise WavError(f"unsupported format tag {tag}")
    if channels < 1 or rate < 1:
        raise WavError("invalid channel count or rate")
    width = bits // 8
    if bits not in (8, 16, 24):
        raise WavError(f"unsupported sample width {bits}")
    frame_bytes = width * channels
    frames = len(data) // frame_bytes
    raw = np.frombuffer(data, dtype=np.uint8, count=frames * frame_bytes)
    if bits == 8:
        x = (raw.astype(np.float64) - 128.0) / 128.0
    elif bits == 16:
        x = raw.view("<i2").astype(np.float64) / 32768.0
    else:
        b = raw.reshape(-1, 3).astype(np.int32)
        v = b[:, 0] | (b[:, 1] << 8) | (b[:, 2] << 16)
        v = np.where(v >= 1 << 23, v - (1 << 24), v)
        x = v.astype(np.float64) / 8388608.0
    mono = x.reshape(frames, channels).mean(axis=1) if channels > 1 else x
    return mono, rate, channels


def _decode_batch(contents: pd.Series, decoder=None) -> pd.DataFrame:
    arrays, rates, chans, ns, sums, peaks, errors = [], [], [], [], [], [], []
    for c in contents:
        try:
            if decoder is not None:
                samples, rate, channels = decoder(None if c is None else bytes(c))
                samples = np.asarray(samples, dtype=np.float64)
            else:
                samples, rate, channels = parse_wav(None if c is None else bytes(c))
        except Exception as e:
            arrays.append(None), rates.append(None), chans.append(None)
            ns.append(None), sums.append(None), peaks.append(None)
            errors.append(str(e) or type(e).__name__)
            continue
        arrays.append({"array": samples.astype(np.float32), "sampling_rate": int(rate)})
        rates.append(int(rate)), chans.append(int(channels)), ns.append(len(samples))
        sums.append(float(samples.sum())), peaks.append(float(np.abs(samples).max()) if len(samples) else 0.0)
        errors.append(None)
    return pd.DataFrame({
        "audio": arrays, "channels": pd.array(chans, dtype="Int32"), "n_samples": pd.array(ns, dtype="Int64"),
        "sample_sum": sums, "peak": peaks, "error": errors,
    })


def decode_audio_column(content: Column | str, decoder=None) -> Column:
    """A struct of decoded audio, channel count, sample count, sum, peak and error.

    On failure every field but ``error`` is null. ``decoder`` is an optional
    function ``bytes -> (samples, rate, channels)`` for formats other than PCM WAV.
    """
    @F.pandas_udf(DECODED_SCHEMA)
    def decode(contents: pd.Series) -> pd.DataFrame:
        return _decode_batch(contents, decoder)

    return decode(F.col(content) if isinstance(content, str) else content)


def decode_audio(df: DataFrame, content: str = "content", decoder=None, drop_content: bool = True) -> DataFrame:
    """Add ``audio``, ``channels``, ``n_samples``, ``sample_sum``, ``peak`` and
    ``error`` columns; failed clips stay, with their error text."""
    out = df.withColumn("_d", decode_audio_column(content, decoder))
    if drop_content:
        out = out.drop(content)
    return out.select("*", "_d.*").drop("_d")


# --------------------------------------------------------------- resampling

def resampled_length(n: int, source: int, target: int) -> int:
    """``ceil(n * target / source)`` in exact integer arithmetic."""
    return n if source == target else -(-n * target // source)


@lru_cache(maxsize=32)
def _filter_taps(up: int, down: int, attenuation_db: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The low-pass for a rate ratio of ``up / down`` in lowest terms: per phase of the
    output, the whole input steps to its position and the taps over ``offsets``."""
    # In units of the source's Nyquist rate. Lowering the rate, the band above 7/8 of the new
    # Nyquist rate fades out. Raising it, there is only a mirror image above the old one to
    # remove, so the fade starts at 31/32 and the clip keeps its top band.
    edge = min(1.0, up / down)
    transition = edge / (32.0 if up > down else 8.0)
    cutoff = edge - transition / 2.0
    beta = 0.1102 * (attenuation_db - 8.7)
    half = int(math.ceil((attenuation_db - 8.0) / (2.285 * math.pi * transition) / 2.0))
    offsets = np.arange(-half + 1, half + 1)
    phase = np.arange(up)
    d = ((phase * down) % up / up)[:, None] - offsets[None, :]
    t = np.clip(d / half, -1.0, 1.0)
    taps = cutoff * np.sinc(cutoff * d) * np.i0(beta * np.sqrt(1.0 - t * t)) / np.i0(beta)
    return offsets, (phase * down) // up, taps


def resample(x: np.ndarray, source: int, target: int, attenuation_db: float = 80.0) -> np.ndarray:
    """Band-limited resampling with a Kaiser-windowed sinc low-pass.

    The stopband starts at the lower of the two Nyquist rates, so nothing folds
    back. The passband ends at 7/8 of that rate when lowering the rate and at 31/32
    when raising it. The output has ``ceil(n * target / source)`` samples; equal
    rates return the input.

    Polyphase form: with the rate ratio reduced to ``up / down``, output sample
    ``k`` sits at input position ``k * down / up``, whose fractional part takes
    only ``up`` values. The taps of these phases are computed once per pair of
    rates, and every output sample is one dot product of taps and input samples.
    """
    x = np.asarray(x, dtype=np.float64)
    if source == target or len(x) == 0:
        return x.copy() if source == target else np.zeros(0)
    n_out = resampled_length(len(x), source, target)
    g = math.gcd(source, target)
    up, down = target // g, source // g
    offsets, whole, taps = _filter_taps(up, down, attenuation_db)
    half = len(offsets) // 2
    padded = np.concatenate([np.zeros(half), x, np.zeros(half + 1)])
    out = np.empty(n_out)
    block = max(1, 2_000_000 // len(offsets))
    for p in range(min(up, n_out)):
        ks = np.arange(p, n_out, up)
        for start in range(0, len(ks), block):
            k = ks[start:start + block]
            first = (k // up) * down + whole[p] + half
            out[k] = padded[first[:, None] + offsets[None, :]] @ taps[p]
    return out


def resample_audio_column(audio: Column | str, rate: int = TARGET_RATE) -> Column:
    """Audio struct converted to ``rate``; null stays null."""
    @F.pandas_udf(AUDIO_TYPE)
    def convert(a: pd.DataFrame) -> pd.DataFrame:
        arrays, rates = [], []
        for arr, r in zip(a["array"], a["sampling_rate"]):
            if arr is None or r is None or pd.isna(r):
                arrays.append(None), rates.append(None)
                continue
            arrays.append(resample(np.asarray(arr, dtype=np.float64), int(r), rate).astype(np.float32))
            rates.append(rate)
        return pd.DataFrame({"array": arrays, "sampling_rate": pd.array(rates, dtype="Int32")})

    return convert(F.col(audio) if isinstance(audio, str) else audio)


def resample_audio(df: DataFrame, audio: str = "audio", rate: int = TARGET_RATE) -> DataFrame:
    """Replace an audio struct column by its conversion to ``rate``."""
    return df.withColumn(audio, resample_audio_column(audio, rate))


# ----------------------------------------------------------------- features

def mel_filterbank(rate: int = TARGET_RATE, fft_size: int = FFT_SIZE, bins: int = MEL_BINS,
                   low: float = LOW_FREQ, high: float = HIGH_FREQ) -> np.ndarray:
    """Triangular filters on the mel scale ``1127 ln(1 + f / 700)``: (bins, fft_size // 2 + 1)."""
    def mel(f):
        return 1127.0 * np.log(1.0 + np.asarray(f) / 700.0)

    freqs = np.arange(fft_size // 2 + 1) * rate / fft_size
    m = mel(freqs)
    lo, hi = mel(low), mel(high)
    delta = (hi - lo) / (bins + 1)
    out = np.zeros((bins, len(freqs)))
    for b in range(bins):
        left, centre, right = lo + b * delta, lo + (b + 1) * delta, lo + (b + 2) * delta
        up = (m - left) / (centre - left)
        down = (right - m) / (right - centre)
        out[b] = np.maximum(0.0, np.minimum(up, down))
    return out


def frame_count(n_samples: int, settings: FeatureSettings = DEFAULT_FEATURES) -> int:
    """Number of whole frames in a clip (by default 400 samples every 160)."""
    if n_samples < settings.frame_length:
        return 0
    return 1 + (n_samples - settings.frame_length) // settings.frame_shift


@lru_cache(maxsize=8)
def _bank_and_window(settings: FeatureSettings) -> tuple[np.ndarray, np.ndarray]:
    bank = mel_filterbank(settings.sampling_rate, settings.fft_size, settings.feature_size,
                          settings.low_freq, settings.high_freq)
    at = np.arange(settings.frame_length) / (settings.frame_length - 1)
    return bank, (0.5 - 0.5 * np.cos(2.0 * np.pi * at)) ** 0.85


def log_mel_features(x: np.ndarray, settings: FeatureSettings = DEFAULT_FEATURES) -> np.ndarray:
    """Normalised, stacked log-mel frames of a waveform at the settings' rate:
    (ceil(frames / stride), feature_size * stride).

    Samples are scaled to 16-bit range; each frame has its mean removed, is
    pre-emphasised and Povey-windowed; its power spectrum goes through the mel
    filters; the floored natural log is normalised to zero mean and unit variance
    per bin over the clip (unless ``do_normalize`` is off); consecutive frames are
    stacked, padding the tail with ``padding_value``.
    """
    x = np.asarray(x, dtype=np.float64) * 32768.0
    n, stride = frame_count(len(x), settings), settings.stride
    if n == 0:
        return np.zeros((0, settings.width), dtype=np.float32)
    idx = np.arange(settings.frame_length)[None, :] + settings.frame_shift * np.arange(n)[:, None]
    frames = x[idx]
    frames = frames - frames.mean(axis=1, keepdims=True)
    emphasised = frames.copy()
    emphasised[:, 1:] -= settings.preemphasis * frames[:, :-1]
    emphasised[:, 0] -= settings.preemphasis * frames[:, 0]
    bank, window = _bank_and_window(settings)
    spectrum = np.abs(np.fft.rfft(emphasised * window, n=settings.fft_size)) ** 2
    logmel = np.log(np.maximum(spectrum @ bank.T, LOG_FLOOR))
    if settings.do_normalize:
        logmel = (logmel - logmel.mean(axis=0)) / np.sqrt(logmel.var(axis=0) + NORM_EPS)
    if n % stride:
        logmel = np.vstack([logmel, np.full((stride - n % stride, settings.feature_size), settings.padding_value)])
    return logmel.reshape(-1, settings.width).astype(np.float32)


FEATURES_SCHEMA = "input_features array<array<float>>, input_length int"


def _features_batch(audio: pd.DataFrame, settings: FeatureSettings) -> pd.DataFrame:
    feats, lengths = [], []
    for arr, r in zip(audio["array"], audio["sampling_rate"]):
        if arr is None or r is None or pd.isna(r):
            feats.append(None), lengths.append(None)
            continue
        f = log_mel_features(resample(np.asarray(arr, dtype=np.float64), int(r), settings.sampling_rate), settings)
        feats.append(list(f)), lengths.append(len(f))
    return pd.DataFrame({"input_features": feats, "input_length": pd.array(lengths, dtype="Int32")})


def features_column(audio: Column | str, settings: FeatureSettings = DEFAULT_FEATURES) -> Column:
    """Struct of log-mel features and frame count; audio at another rate is
    resampled first in the same Python pass, so the resampled samples never
    travel back to the JVM."""
    @F.pandas_udf(FEATURES_SCHEMA)
    def featurise(a: pd.DataFrame) -> pd.DataFrame:
        return _features_batch(a, settings)

    return featurise(F.col(audio) if isinstance(audio, str) else audio)


def extract_features(df: DataFrame, audio: str = "audio", settings: FeatureSettings = DEFAULT_FEATURES,
                     drop_audio: bool = True) -> DataFrame:
    """Add ``input_features`` and ``input_length`` from an audio struct column."""
    out = df.withColumn("_f", features_column(audio, settings))
    if drop_audio:
        out = out.drop(audio)
    return out.select("*", "_f.*").drop("_f")


# ---------------------------------------------------- Spark-side audio facts

def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"([^/]*)$", 1)


def is_riff_wave(content: Column | str) -> Column:
    """True when bytes start with 'RIFF' and hold 'WAVE' at offsets 8 to 11."""
    c = F.col(content) if isinstance(content, str) else content
    return F.coalesce((F.substring(c, 1, 4) == F.lit(bytearray(b"RIFF")))
                      & (F.substring(c, 9, 4) == F.lit(bytearray(b"WAVE"))), F.lit(False))


def samples_at_rate(n: Column, rate: Column, target: int = TARGET_RATE) -> Column:
    """``ceil(n * target / rate)``, or ``n`` at the target rate."""
    n, rate = n.cast("long"), rate.cast("long")
    return F.when(rate == target, n).otherwise(F.floor((n * target + rate - 1) / rate).cast("long"))


def frames_of(samples: Column) -> Column:
    """Feature frames for a sample count: 1 + (n - 400) div 160 when n >= 400, else 0."""
    return F.when(samples >= FRAME_LENGTH,
                  F.floor((samples - FRAME_LENGTH) / FRAME_SHIFT).cast("int") + 1).otherwise(F.lit(0))


def attach_audio(df: DataFrame, clips: DataFrame, on: str = "path", clip_path: str = "path") -> DataFrame:
    """Left-join stored clips to rows by file name; a row without a clip gets null.

    Project ``clips`` to the columns needed before calling: the join shuffles
    whatever it carries.
    """
    named = clips.withColumn("_file", file_name(clip_path)).drop(clip_path)
    return df.join(named, df[on] == named["_file"], "left").drop("_file")


def audio_profile(df: DataFrame, audio: str = "audio") -> DataFrame:
    """Per sampling rate: clips, min/max/total samples, total seconds and largest |sample|."""
    a = df.where(F.col(audio).isNotNull()).select(
        F.col(f"{audio}.sampling_rate").alias("sampling_rate"),
        F.coalesce(F.size(f"{audio}.array"), F.lit(0)).cast("long").alias("_n"),
        F.array_max(F.transform(f"{audio}.array", lambda v: F.abs(v))).cast("double").alias("_peak"),
    )
    return a.groupBy("sampling_rate").agg(
        F.count(F.lit(1)).alias("clips"), F.min("_n").alias("min_samples"), F.max("_n").alias("max_samples"),
        F.sum("_n").cast("long").alias("total_samples"), F.max("_peak").alias("max_abs"),
    ).withColumn("total_seconds", F.col("total_samples") / F.col("sampling_rate")).select(
        "sampling_rate", "clips", "min_samples", "max_samples", "total_samples", "total_seconds", "max_abs")


def filter_duration(df: DataFrame, max_seconds: float | None, audio: str = "audio") -> DataFrame:
    """Rows whose clip lasts at most ``max_seconds`` (None keeps all); null audio
    drops out; empty clips last 0 seconds. Adds ``n_samples`` and ``seconds``."""
    out = df.where(F.col(audio).isNotNull()).withColumns({
        "n_samples": F.coalesce(F.size(f"{audio}.array"), F.lit(0)),
        "sampling_rate": F.col(f"{audio}.sampling_rate"),
    }).withColumn("seconds", F.col("n_samples") / F.col("sampling_rate"))
    return out if max_seconds is None else out.where(F.col("seconds") <= max_seconds)


CLIP_FEATURES_SCHEMA = "input_features array<array<float>>, input_length int, error string"


def clip_features_column(content: Column | str, settings: FeatureSettings = DEFAULT_FEATURES,
                         decoder=None) -> Column:
    """Encoded clip bytes straight to log-mel features in one Python pass:
    decode, resample and featurise, so neither the decoded nor the
    resampled samples travel back to the JVM. Failed clips get an error."""
    @F.pandas_udf(CLIP_FEATURES_SCHEMA)
    def featurise(contents: pd.Series) -> pd.DataFrame:
        feats, lengths, errors = [], [], []
        for c in contents:
            try:
                raw = None if c is None else bytes(c)
                if decoder is not None:
                    x, r, _ = decoder(raw)
                else:
                    x, r, _ = parse_wav(raw)
                x = resample(np.asarray(x, dtype=np.float64), int(r), settings.sampling_rate)
                f = log_mel_features(x, settings)
                feats.append(list(f)), lengths.append(len(f)), errors.append(None)
            except Exception as e:
                feats.append(None), lengths.append(None), errors.append(str(e) or type(e).__name__)
        return pd.DataFrame({"input_features": feats, "input_length": pd.array(lengths, dtype="Int32"),
                             "error": errors})

    # Declared non-deterministic so the optimizer neither pushes a filter on
    # the result below a join or repartition (which would run this pass where
    # the clips are scanned, and then again) nor evaluates it twice.
    return featurise.asNondeterministic()(F.col(content) if isinstance(content, str) else content)
