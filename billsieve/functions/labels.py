"""Binary class labels shared by the audit and the classifier."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, log, when

NOT_CORRECT, CORRECT = CLASS_NAMES = ("not_correct", "correct")

_MIN_PROBABILITY = 1e-15


def label_name(is_correct: Column) -> Column:
    """Return 'correct' if the condition is true, otherwise 'not_correct'."""
    return when(is_correct, CORRECT).otherwise(NOT_CORRECT)


def class_name(class_column: str) -> Column:
    """Map the numeric label (1 or 0) in ``class_column`` to its class name."""
    return label_name(col(class_column) == 1)


def label_num() -> Column:
    """Return the training label: 1 if ``saving_loss`` is 0, otherwise 0.

    An overcharged invoice causes no revenue loss, so it is class 1 even though its total is wrong.
    """
    return (col("saving_loss") == 0).cast("int")


def log_loss(score: Column) -> Column:
    """Compute per-row log loss from the class 1 probability ``score``, clipped to keep the loss finite."""
    true_class_probability = when(col("label_num") == 1, score).otherwise(1 - score)
    return -log(greatest(true_class_probability, lit(_MIN_PROBABILITY)))
