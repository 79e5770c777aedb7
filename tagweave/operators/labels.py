"""Label lists: validation and output column names.

A label list is fixed when the plan is built because it sets the output
schema.  Labels are free text and may hold spaces; an output column is the
label with spaces turned into underscores.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence


class LabelError(ValueError):
    """A label list that cannot be used for a run."""


def label_column_name(label: str, prefix: str = "") -> str:
    return prefix + label.replace(" ", "_")


def distinct_labels(labels: Iterable[str] | None) -> list[str]:
    """A label list without exact repeats, keeping first positions; empty lists and null or blank labels are rejected."""
    out: list[str] = []
    for label in labels or ():
        if label is None:
            raise LabelError("null label")
        if not str(label).strip():
            raise LabelError("blank label")
        if label not in out:
            out.append(label)
    if not out:
        raise LabelError("the label list is empty")
    return out


def normalize_labels(labels: Iterable[str] | None) -> list[str]:
    """Distinct labels for output columns of their own.

    Labels whose column names differ only by case are rejected as well: Spark resolves
    column names case-insensitively, so such labels would overwrite each other.
    """
    out = distinct_labels(labels)
    seen: dict[str, str] = {}
    for label in out:
        key = label_column_name(label).lower()
        if key in seen:
            raise LabelError(f"labels {seen[key]!r} and {label!r} give the same column")
        seen[key] = label
    return out


def label_ranks(labels: Sequence[str]) -> dict[str, int]:
    return {label: i for i, label in enumerate(labels)}
