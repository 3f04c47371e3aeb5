"""Brute-force reference implementations for testing the optimized numerical methods."""

import numpy as np


def lowess(values, span):
    """Fit a robust local linear regression over positions 0, 1, 2..., using a dense weight matrix."""
    values = np.asarray(values, dtype=float)
    result = np.full(len(values), np.nan)
    x = np.flatnonzero(np.isfinite(values))
    if len(x) == 0:
        return result
    y = values[x]
    offset = (x[None, :] - x[:, None]).astype(float)
    bandwidth = np.sort(np.abs(offset), axis=1)[:, [min(span, len(x)) - 1]]
    with np.errstate(all="ignore"):
        tricube_weights = np.where(
            np.abs(offset) < bandwidth, (1 - np.abs(offset / bandwidth) ** 3) ** 3, 0
        )
        robustness_weights = np.ones(len(x))
        for _ in range(4):
            weight = tricube_weights * robustness_weights
            has_enough_points = (weight > 1e-12).sum(axis=1) >= 2
            weight /= weight.sum(axis=1, keepdims=True)
            mean_x, mean_y = (weight * offset).sum(axis=1), weight @ y
            centred = offset - mean_x[:, None]
            slope = (weight * centred * (y - mean_y[:, None])).sum(axis=1) / (
                weight * centred**2
            ).sum(axis=1)
            fitted = np.where(has_enough_points, mean_y - slope * mean_x, y)
            residual = np.abs(y - fitted)
            if np.median(residual) < 1e-9:
                break
            cutoff = 6 * np.median(residual)
            robustness_weights = np.where(
                residual < cutoff, (1 - (residual / cutoff) ** 2) ** 2, 0
            )
    result[x] = fitted
    return result


def normalize(signal):
    signal = np.asarray(signal, dtype=float)
    return (signal - signal.mean(axis=1, keepdims=True)) / np.sqrt(
        signal.var(axis=1, keepdims=True) + 1e-5
    )


def _activate(signal):
    signal = normalize(signal)
    return np.where(signal < 0, 0.01 * signal, signal)


def _convolve(weights, layer, signal, stride, length):
    kernel = weights[f"{layer}.weight"]
    out = np.tile(weights[f"{layer}.bias"][:, None], length).astype(float)
    for step in range(length):
        for tap in range(kernel.shape[2]):
            if 0 <= stride * step + tap - 1 < signal.shape[1]:
                out[:, step] += kernel[:, :, tap] @ signal[:, stride * step + tap - 1]
    return out


def _spread(weights, layer, signal, padding):
    length = 2 * signal.shape[1] + 1 - 2 * padding
    out = np.tile(weights[f"{layer}.bias"][:, None], length).astype(float)
    for step in range(signal.shape[1]):
        for tap in range(3):
            if 0 <= 2 * step + tap - padding < length:
                out[:, 2 * step + tap - padding] += (
                    signal[:, step] @ weights[f"{layer}.weight"][:, :, tap]
                )
    return out


def _linear(weights, layer, vector):
    return weights[f"{layer}.weight"] @ vector + weights[f"{layer}.bias"]


def encode(weights, frame):
    signal = normalize(frame)
    for layer in ("enc1", "enc2"):
        signal = _activate(_convolve(weights, layer, signal, 2, signal.shape[1] // 2))
    return _linear(weights, "mu", signal.ravel()), _linear(
        weights, "logvar", signal.ravel()
    )


def decode(weights, latent):
    signal = _linear(weights, "expand", latent).reshape(64, -1)
    signal = _activate(
        _spread(weights, "dec2", _activate(_spread(weights, "dec1", signal, 0)), 1)
    )
    return np.tanh(_convolve(weights, "dec3", signal, 1, signal.shape[1] - 1))


def class_probabilities(weights, frame):
    exp_logits = np.exp(_linear(weights, "head", encode(weights, frame)[0]))
    return exp_logits / exp_logits.sum()


def build_frames(cleaned, channels, length=512):
    """Build ``{(filename, frame_index): matrix}`` from a pandas DataFrame of cleaned samples."""
    frames = {}
    for filename, rows in cleaned.dropna(subset=list(channels)).groupby("filename"):
        values = (
            rows.sort_values(["time_s", "sample_id"])[list(channels)]
            .to_numpy(np.float32)
            .astype(float)
        )
        for index in range(len(values) // length):
            frames[filename, index] = values[index * length : (index + 1) * length].T
    return frames
