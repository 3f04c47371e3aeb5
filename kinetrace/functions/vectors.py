"""Mathematics on array columns: class scores, latent codes and frame matrices.

Short arrays of a known size are unrolled into scalars, which keeps them in generated code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinetrace.functions.numeric import all_finite

# Added to a channel's variance before dividing by its root, so that a constant gives zeros.
VARIANCE_FLOOR = 1e-5


def _element_exprs(array: str, size: int) -> list[str]:
    return [f"double(get({array}, {index}))" for index in range(size)]


def is_finite_vector(array: str, size: int) -> Column:
    """True if the array holds exactly ``size`` finite values; otherwise false or null."""
    return (F.size(array) == size) & all_finite(_element_exprs(array, size))


def _shifted_exp_exprs(logits: str, classes: int) -> list[str]:
    """Exponentials relative to the largest logit, which can't overflow."""
    return [
        f"exp({logit} - array_max({logits}))"
        for logit in _element_exprs(logits, classes)
    ]


def softmax(logits: str, classes: int) -> list[Column]:
    """One probability per class."""
    terms = _shifted_exp_exprs(logits, classes)
    return [F.expr(f"{term} / ({' + '.join(terms)})") for term in terms]


def argmax(array: str) -> Column:
    """The index, from 0, of the largest element; the lowest on ties."""
    return F.expr(f"int(array_position({array}, array_max({array})) - 1)")


def cross_entropy(logits: str, label: str, classes: int) -> Column:
    """Minus the log-probability of class ``label``; null if there is no such class."""
    total = " + ".join(_shifted_exp_exprs(logits, classes))
    return F.expr(
        f"ln({total}) + (array_max({logits}) - double(get({logits}, {label})))"
    )


def gaussian_kl_divergence(mu: str, logvar: str, size: int) -> Column:
    """The Kullback-Leibler divergence of a diagonal Gaussian from the standard normal."""
    pairs = zip(_element_exprs(mu, size), _element_exprs(logvar, size), strict=True)
    return F.expr(
        f"({' + '.join(f'{m} * {m} + (expm1({v}) - {v})' for m, v in pairs)}) / 2"
    )


def array_sum(array: Column | str) -> Column:
    """The sum of the elements, in doubles."""
    return F.aggregate(array, F.lit(0.0), lambda total, value: total + value)


def normalize_channels(matrix: Column | str) -> Column:
    """Each row of a matrix less its mean, over the root of its population variance."""

    def scaled(centred: Column) -> Column:
        return F.aggregate(
            centred,
            F.lit(VARIANCE_FLOOR),
            lambda variance, value: variance + value * value / F.size(centred),
            lambda variance: F.transform(
                centred, lambda value: value / F.sqrt(variance)
            ),
        )

    def centred(channel: Column) -> Column:
        return F.aggregate(
            channel,
            F.lit(0.0),
            lambda total, value: total + value,
            lambda total: F.transform(
                channel, lambda value: value - total / F.size(channel)
            ),
        )

    return F.transform(F.transform(matrix, centred), scaled)
