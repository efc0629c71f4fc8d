"""Column expressions for class probability arrays, which are indexed by label."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    create_map,
    forall,
    format_string,
    lit,
    size,
    try_element_at,
    upper,
    when,
)

from pagemill.taxonomy import N_CLASSES, UNREADABLE, Categories


def is_known_label(label: Column) -> Column:
    """Check whether `label` is one of the document classes."""
    return label.between(0, N_CLASSES - 1)


def has_valid_probabilities(probs: Column) -> Column:
    """Check whether `probs` has one value in [0, 1] per class. The result is never null."""
    in_range = forall(probs, lambda p: p.between(0.0, 1.0))
    return coalesce((size(probs) == N_CLASSES) & in_range, lit(False))


def likeliest_label(probs: Column) -> Column:
    """Return the argmax of `probs`, breaking ties by lowest index."""
    return (array_position(probs, array_max(probs)) - 1).cast("int")


def confidence(probs: Column) -> Column:
    """Return the top probability as a percentage, or 0 for an unreadable page (null `probs`)."""
    return coalesce(array_max(probs) * 100, lit(0.0))


def lookup_by_label(label: Column, mapping: Mapping[int, object]) -> Column:
    """Look up `label` in a per-class mapping, returning null if it is missing."""
    entries = (lit(part) for entry in mapping.items() for part in entry)
    return try_element_at(create_map(*entries), label) if mapping else lit(None)


def label_index(label: Column, labels: Sequence[int]) -> Column:
    """Return the index of `label` in `labels` and their probability array, or null if missing."""
    return lookup_by_label(
        label, {class_label: i for i, class_label in enumerate(labels)}
    )


def predicted_category(probs: Column, categories: Categories) -> Column:
    """Return the name of the most probable class, or 'Unreadable' if `probs` is null."""
    name = lookup_by_label(likeliest_label(probs), categories)
    return when(probs.isNull(), UNREADABLE).otherwise(name)


def format_result(category: Column, confidence_pct: Column) -> Column:
    """Format a prediction for display, e.g. 'NEWS_ARTICLE (40.00%)'."""
    return format_string("%s (%.2f%%)", upper(category), confidence_pct)


def confidence_fraction(confidence_pct: Column) -> Column:
    """Convert a confidence percentage to a fraction in [0, 1], e.g. for a progress bar."""
    return confidence_pct / 100


def match_status(actual: Column, predicted: Column) -> Column:
    """Return 'MATCH' if the two category names are equal, otherwise 'MISMATCH'."""
    return when(actual == predicted, "MATCH").otherwise("MISMATCH")
