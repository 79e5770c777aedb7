"""Requested runs and model folders, with hand-made rows."""

import os

import pytest

from tagweave.operators.extractors import  _resolve_py

# Made up for the test.
RULES = [(1, "email", r"[a-z]+@[a-z]+\.example", 0.9), (2, "dose", r"[0-9]+ mg", 0.6), (3, "broken", "(open", 0.5)]
TERMS = [(1, "Quorvex", "drug", 0.9), (2, "Quorvex Forte", "drug", 0.8)]
POSTS = [(1, "Quorvex Forte 20 mg", "a@b.example"), (2, "write to ann@x.example about QUORVEX", None), (2, "write to ann@x.example about QUORVEX", None),
         (3, None, "Quorvex"), (4, "", "")]


def test_entities_compete_by_rank_and_share_no_character():
    def entity(start, end, score, rank):
        return {"start": start, "end": end, "label": "a", "text": "", "score": score, "rank": rank}
    found = _resolve_py([entity(0, 5, 1.0, 40.0), entity(3, 9, 1.0, 50.0), entity(9, 10, 0.5, 0.0), entity(0, 3, 0.6, 0.4),
                         entity(8, 12, 0.9, 2.0)], {"a": 0})
    assert [(e["start"], e["end"]) for e in found] == [(0, 3), (3, 9), (9, 10)]
