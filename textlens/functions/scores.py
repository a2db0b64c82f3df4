"""Array-valued score functions: softmax, arg-max, named scores, cross-entropy.

All are built-in higher-order expressions, evaluated per row in the JVM.
Callers put the input array in its own column first, so the maximum and the
sum are not recomputed for every element inside a lambda.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASS_NAMES = ("Negative", "Neutral", "Positive")
LOG_FLOOR = 1e-15


def usable_logits(logits: Column, n_classes: int = 3) -> Column:
    """Exactly ``n_classes`` elements, none NULL or NaN."""
    return (
        logits.isNotNull()
        & (F.size(logits) == n_classes)
        & F.forall(logits, lambda x: x.isNotNull() & ~F.isnan(x))
    )


def softmax(logits: Column) -> Column:
    """exp(x_i - m) / sum_j exp(x_j - m), m the largest element."""
    m = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x - m))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(exps, lambda x: x / total)


def argmax(values: Column) -> Column:
    """0-based index of the largest element, the first on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def named_scores(probabilities: Column, names=CLASS_NAMES) -> Column:
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]), probabilities)


def true_class_log_loss(probabilities: Column, label: Column) -> Column:
    """-ln(max(p, 1e-15)) for the probability of the true class."""
    p = F.element_at(probabilities, (label + 1).cast("int"))
    return -F.log(F.greatest(p, F.lit(LOG_FLOOR)))


def encode_label(label: Column, unknown: str = "negative") -> Column:
    """-1 -> 0, 0 -> 1, 1 -> 2; other values -> 0 ('negative') or NULL ('null')."""
    if unknown not in ("negative", "null"):
        raise ValueError(f"unknown mode {unknown!r}")
    other = F.lit(0) if unknown == "negative" else F.lit(None)
    return (
        F.when(label == -1.0, F.lit(0))
        .when(label == 0.0, F.lit(1))
        .when(label == 1.0, F.lit(2))
        .otherwise(other)
        .cast("int")
    )
