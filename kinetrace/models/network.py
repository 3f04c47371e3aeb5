"""NumPy implementation of a convolutional variational autoencoder, run by each task on batches of frames.

Two strided convolutions, ``enc1`` and ``enc2``, downsample a frame by 4, and the linear layers ``mu``
and ``logvar`` produce its latent code. ``expand``, the transposed convolutions ``dec1`` and ``dec2``, and
the convolution ``dec3`` reconstruct the frame. See Kingma and Welling (2014), "Auto-Encoding
Variational Bayes".

Signals use a (channel, frame, step) layout, so each layer is a single matrix multiplication. Normalization
cancels the bias of the preceding layer, so those biases are stored but never added.
"""

import math
from collections.abc import Mapping

import numpy as np

from kinetrace.functions.vectors import VARIANCE_FLOOR

Weights = Mapping[str, np.ndarray]

LEAKY_RELU_SLOPE = 0.01

ENCODER_LAYERS = ("enc1", "enc2", "mu", "logvar")
DECODER_LAYERS = ("expand", "dec1", "dec2", "dec3")

# Stride and padding of each convolution.
_STRIDE_AND_PADDING = {
    "enc1": (2, 1),
    "enc2": (2, 1),
    "dec1": (2, 0),
    "dec2": (2, 1),
    "dec3": (1, 1),
}


def tensor_names(*layers: str) -> list[str]:
    return [f"{layer}.{param}" for layer in layers for param in ("weight", "bias")]


def tensor_shapes(
    channels: int, length: int, latent_size: int
) -> dict[str, tuple[int, ...]]:
    """Return the shape of each layer's weight and bias."""
    if length % 4:
        raise ValueError(f"the frame length must be a multiple of 4, not {length}")
    flat_size = 64 * length // 4
    shapes_and_outputs = {
        "enc1": ((32, channels, 4), 32),
        "enc2": ((64, 32, 4), 64),
        "mu": ((latent_size, flat_size), latent_size),
        "logvar": ((latent_size, flat_size), latent_size),
        "expand": ((flat_size, latent_size), flat_size),
        "dec1": ((64, 32, 3), 32),
        "dec2": ((32, 16, 3), 16),
        "dec3": ((channels, 16, 4), channels),
    }
    shapes = {}
    for layer, (shape, n_outputs) in shapes_and_outputs.items():
        shapes |= {f"{layer}.weight": shape, f"{layer}.bias": (n_outputs,)}
    return shapes


def random_weights(
    channels: int, length: int, latent_size: int, seed: int
) -> dict[str, np.ndarray]:
    """Initialize each layer's weight and bias uniformly within +/- 1 / sqrt(fan-in)."""
    shapes = tensor_shapes(channels, length, latent_size)
    rng = np.random.default_rng(seed)
    weights = {}
    for layer in (*ENCODER_LAYERS, *DECODER_LAYERS):
        bound = math.prod(shapes[f"{layer}.weight"][1:]) ** -0.5
        for name in tensor_names(layer):
            weights[name] = rng.uniform(-bound, bound, shapes[name]).astype(np.float32)
    return weights


def _kernel_slices(layer: str, kernel_size: int, in_length: int, out_length: int):
    """Yield each kernel tap with the slices of the convolution's input and output that it connects."""
    stride, padding = _STRIDE_AND_PADDING[layer]
    for tap in range(kernel_size):
        offset = tap - padding
        start = max(0, -(offset // stride))
        stop = min(out_length, (in_length - 1 - offset) // stride + 1)
        yield tap, slice(
            start * stride + offset, (stop - 1) * stride + offset + 1, stride
        ), slice(start, stop)


def _im2col(signal: np.ndarray, layer: str, kernel_size: int) -> np.ndarray:
    """Extract the input patch for each convolution output step, as (channel * tap, frame, output step)."""
    stride, padding = _STRIDE_AND_PADDING[layer]
    channels, n_frames, in_length = signal.shape
    out_length = (in_length + 2 * padding - kernel_size) // stride + 1
    patches = np.zeros((channels, kernel_size, n_frames, out_length), signal.dtype)
    for tap, in_slice, out_slice in _kernel_slices(
        layer, kernel_size, in_length, out_length
    ):
        patches[:, tap, :, out_slice] = signal[:, :, in_slice]
    return patches.reshape(-1, n_frames, out_length)


def _col2im(patches: np.ndarray, layer: str, kernel_size: int) -> np.ndarray:
    """Sum overlapping patches back into a signal. This is the transpose of ``_im2col``."""
    stride, padding = _STRIDE_AND_PADDING[layer]
    _, n_frames, n_patches = patches.shape
    patches = patches.reshape(-1, kernel_size, n_frames, n_patches)
    signal = np.zeros(
        (len(patches), n_frames, (n_patches - 1) * stride + kernel_size - 2 * padding),
        patches.dtype,
    )
    for tap, signal_slice, patch_slice in _kernel_slices(
        layer, kernel_size, signal.shape[2], n_patches
    ):
        signal[:, :, signal_slice] += patches[:, tap, :, patch_slice]
    return signal


def _flatten(tensor: np.ndarray) -> np.ndarray:
    return tensor.reshape(len(tensor), -1)


def _project_channels(matrix: np.ndarray, signal: np.ndarray) -> np.ndarray:
    return (matrix @ _flatten(signal)).reshape(-1, *signal.shape[1:])


def _temporal_mean(signal: np.ndarray) -> np.ndarray:
    return signal @ np.full((signal.shape[-1], 1), 1 / signal.shape[-1], signal.dtype)


def _instance_norm_inplace(signal: np.ndarray) -> np.ndarray:
    """Normalize each channel of each frame in place, and return the inverse standard deviations."""
    signal -= _temporal_mean(signal)
    inv_std = (
        np.vecdot(signal, signal)[..., None] / signal.shape[-1] + VARIANCE_FLOOR
    ) ** -0.5
    signal *= inv_std
    return inv_std


def normalize_frames(frames: np.ndarray) -> np.ndarray:
    """Normalize frames for the encoder. Uses float64 because time values are large relative to their spread."""
    signal = frames.astype(np.float64)
    _instance_norm_inplace(signal)
    return signal


class ForwardPass:
    """A forward pass over one batch that caches the intermediate values needed for backpropagation."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self.inputs = {}
        self.activations = {}
        self.gradients = {}

    def convolve(self, normalized_frames: np.ndarray) -> np.ndarray:
        """Apply the encoder convolutions to (frame, channel, step) input and return one feature row per frame."""
        signal = normalized_frames.swapaxes(0, 1)
        for layer in ("enc1", "enc2"):
            signal = self._activate(layer, self._convolve(layer, signal))
        return _flatten(signal.swapaxes(0, 1))

    def encode(self, normalized_frames: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the latent mean and log-variance of frames shaped (frame, channel, step)."""
        features = self.convolve(normalized_frames)
        return self._linear("mu", features), self._linear("logvar", features)

    def decode(self, latents: np.ndarray) -> np.ndarray:
        """Reconstruct frames from latent codes, shaped (frame, channel, step)."""
        expanded = self._linear("expand", latents).reshape(
            len(latents), len(self.weights["dec1.weight"]), -1
        )
        signal = np.ascontiguousarray(expanded.swapaxes(0, 1))
        for layer in ("dec1", "dec2"):
            signal = self._activate(layer, self._spread(layer, signal))
        return np.tanh(
            self._convolve("dec3", signal) + self.weights["dec3.bias"][:, None, None]
        ).swapaxes(0, 1)

    def losses(self, normalized_frames: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Compute each frame's loss without latent noise."""
        mu, logvar = self.encode(normalized_frames)
        return mean_squared_error(self.decode(mu), targets) + kl_divergence(mu, logvar)

    def train(
        self, normalized_frames: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> float:
        """Return the batch loss (MSE plus mean KL divergence) and backpropagate it to populate ``gradients``."""
        mu, logvar = self.encode(normalized_frames)
        scaled_noise = np.exp(logvar / 2) * noise
        decoded = self.decode(mu + scaled_noise).swapaxes(0, 1)
        error = decoded - np.ascontiguousarray(targets.swapaxes(0, 1))

        grad = error * (2 / error.size) * (1 - decoded * decoded)
        self.gradients["dec3.bias"] = _flatten(grad).sum(axis=1)
        grad = self._convolve_back("dec3", grad)
        for layer in ("dec2", "dec1"):
            grad = self._spread_back(layer, self._activate_back(layer, grad))
        grad = self._linear_back("expand", _flatten(grad.swapaxes(0, 1)))
        grad_mu = grad + mu / len(mu)
        grad_logvar = (grad * scaled_noise + np.expm1(logvar) / len(mu)) / 2
        grad = self._linear_back("mu", grad_mu) + self._linear_back(
            "logvar", grad_logvar
        )
        grad = np.ascontiguousarray(
            grad.reshape(len(mu), len(self.weights["enc2.weight"]), -1).swapaxes(0, 1)
        )
        grad = self._convolve_back("enc2", self._activate_back("enc2", grad))
        self._note_weight_gradient(
            "enc1", self._activate_back("enc1", grad), self.inputs["enc1"]
        )
        return float(
            np.vdot(error, error) / error.size + kl_divergence(mu, logvar).mean()
        )

    def _linear(self, layer: str, inputs: np.ndarray) -> np.ndarray:
        self.inputs[layer] = inputs
        return (
            inputs @ self.weights[f"{layer}.weight"].T + self.weights[f"{layer}.bias"]
        )

    def _linear_back(self, layer: str, grad: np.ndarray) -> np.ndarray:
        self.gradients[f"{layer}.weight"] = grad.T @ self.inputs[layer]
        self.gradients[f"{layer}.bias"] = grad.sum(axis=0)
        return grad @ self.weights[f"{layer}.weight"]

    def _convolve(self, layer: str, signal: np.ndarray) -> np.ndarray:
        weight = self.weights[f"{layer}.weight"]
        self.inputs[layer] = _im2col(signal, layer, weight.shape[2])
        return _project_channels(_flatten(weight), self.inputs[layer])

    def _convolve_back(self, layer: str, grad: np.ndarray) -> np.ndarray:
        weight = self.weights[f"{layer}.weight"]
        self._note_weight_gradient(layer, grad, self.inputs[layer])
        return _col2im(
            _project_channels(_flatten(weight).T, grad), layer, weight.shape[2]
        )

    def _spread(self, layer: str, signal: np.ndarray) -> np.ndarray:
        weight = self.weights[f"{layer}.weight"]
        self.inputs[layer] = signal
        return _col2im(
            _project_channels(_flatten(weight).T, signal), layer, weight.shape[2]
        )

    def _spread_back(self, layer: str, grad: np.ndarray) -> np.ndarray:
        weight = self.weights[f"{layer}.weight"]
        patches = _im2col(grad, layer, weight.shape[2])
        self._note_weight_gradient(layer, self.inputs[layer], patches)
        return _project_channels(_flatten(weight), patches)

    def _note_weight_gradient(
        self, layer: str, signal: np.ndarray, patches: np.ndarray
    ) -> None:
        name = f"{layer}.weight"
        self.gradients[name] = (_flatten(signal) @ _flatten(patches).T).reshape(
            self.weights[name].shape
        )

    def _activate(self, layer: str, signal: np.ndarray) -> np.ndarray:
        self.activations[layer] = signal, _instance_norm_inplace(signal)
        scaled = LEAKY_RELU_SLOPE * signal
        return np.maximum(signal, scaled, out=scaled)

    def _activate_back(self, layer: str, grad: np.ndarray) -> np.ndarray:
        signal, inv_std = self.activations[layer]
        grad *= np.maximum(signal > 0, grad.dtype.type(LEAKY_RELU_SLOPE))
        grad -= _temporal_mean(grad)
        grad -= signal * (np.vecdot(grad, signal)[..., None] / signal.shape[-1])
        grad *= inv_std
        return grad


def kl_divergence(mu: np.ndarray, logvar: np.ndarray) -> np.ndarray:
    """Compute the Kullback-Leibler divergence of each frame's latent distribution from the standard normal."""
    return (mu * mu + np.expm1(logvar) - logvar).sum(axis=1) / 2


def mean_squared_error(decoded: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute each frame's mean squared error over all channels and steps."""
    return np.square(np.subtract(decoded, targets, dtype=np.float64)).mean(axis=(1, 2))
