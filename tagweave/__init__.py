"""tagweave: entity annotation of text tables on Apache Spark.

Given a table with a text column, a list of labels and a confidence threshold,
tagweave filters or samples the rows, runs an entity extractor (regular
expression rules, a term dictionary or a user-supplied model) across the
cluster and returns the input with one column per label, one array per label,
a label-to-texts map or one row per entity.  It also reads raw uploaded CSV and
XLSX files, writes CSV and XLSX outputs, and reports on stored extraction runs.

Everything is a DataFrame-in, DataFrame-out function, so steps compose with
``DataFrame.transform``.
"""

from tagweave.operators.extractors import (
    LexiconExtractor,
    ModelExtractor,
    PatternExtractor,
)
from tagweave.operators.annotate import annotate, annotate_to_files, extract_entities, merge_annotations
from tagweave.operators.reshape import (
    label_column_name,
    pivot_long,
    to_arrays,
    to_by_label,
    to_long,
    to_wide,
)

__all__ = [
    "LexiconExtractor",
    "ModelExtractor",
    "PatternExtractor",
    "annotate",
    "annotate_to_files",
    "extract_entities",
    "label_column_name",
    "merge_annotations",
    "pivot_long",
    "to_arrays",
    "to_by_label",
    "to_long",
    "to_wide",
]
