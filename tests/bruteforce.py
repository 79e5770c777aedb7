"""Plain-Python versions of the extraction rules, to check the Spark jobs against."""

import re


def rule_spans(text, pattern):
    """Non-overlapping, non-empty matches scanning left to right."""
    return [(m.start(), m.end(), m.group(0)) for m in re.finditer(pattern, text) if m.end() > m.start()]


def term_spans(text, term):
    """Every occurrence, overlapping ones included."""
    out, i = [], text.find(term)
    while i >= 0:
        out.append((i, i + len(term), term))
        i = text.find(term, i + 1)
    return out


def resolve(cands):
    """cands: (score, start, end, label_rank, source_id, text, label)."""
    order = sorted(cands, key=lambda c: (-c[0], -(c[2] - c[1]), c[1], c[3], c[4]))
    kept = []
    for c in order:
        if all(c[2] <= k[1] or k[2] <= c[1] for k in kept):
            kept.append(c)
    return sorted(kept, key=lambda c: c[1])


def pattern_entities(text, rules, labels, threshold):
    """rules: (rule_id, label, pattern, score)."""
    if not text:
        return []
    ranks = {l: i for i, l in enumerate(labels)}
    cands = []
    for rid, label, pattern, score in rules:
        if label in ranks and score > threshold:
            for s, e, t in rule_spans(text, pattern):
                cands.append((score, s, e, ranks[label], rid, t, label))
    return [(c[1], c[2], c[5], c[6], c[0]) for c in resolve(cands)]


def lexicon_entities(text, terms, labels, threshold):
    """terms: (term_id, term, label, score)."""
    if not text:
        return []
    ranks = {l: i for i, l in enumerate(labels)}
    cands = []
    for tid, term, label, score in terms:
        if label in ranks and score > threshold and term:
            for s, e, t in term_spans(text, term):
                cands.append((score, s, e, ranks[label], tid, t, label))
    return [(c[1], c[2], c[5], c[6], c[0]) for c in resolve(cands)]
