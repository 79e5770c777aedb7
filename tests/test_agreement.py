"""Votes, wordings and resumed runs, with hand-made rows and brute-force versions."""

import os

import pytest

from tagweave.operators.extractors import LexiconExtractor, ModelExtractor
from tagweave.plans import runs


def voter(*terms):
    return LexiconExtractor([(i, term, label, 0.9) for i, (term, label) in enumerate(terms)])


def test_labels_asked_for_alone_may_overlap(spark):
    def load():
        class Echo:
            """Finds the whole text for a label, unless it is asked for several."""

            def predict_entities(self, text, labels, threshold=0.5):
                return [{"start": 0, "end": len(text), "label": label, "score": 0.9} for label in labels if len(labels) == 1]

        return Echo()

    df = spark.createDataFrame([("ab",), (None,)], "text string")
    alone = ModelExtractor(load, one_label=True)
    got = df.select(alone.extract("text", ["x", "y"], 0.4).entities.alias("e")).collect()
    assert [[(e.start, e.end, e.label) for e in r.e] for r in got] == [[(0, 2, "x"), (0, 2, "y")], []]
