"""A plain-Python lexicon scorer, written directly from the scoring rules, for tests."""

from __future__ import annotations

import math

import regex

EDGE = regex.compile(r"^[^\p{L}\p{N}']+|[^\p{L}\p{N}']+$")
ALL_CAPS = regex.compile(r"^[^\p{L}]*(\p{Lu}[^\p{L}]*){2,}$")
LOWER = regex.compile(r"\p{Ll}")


def score_text(text, lexicon: dict[str, tuple[str, float]]):
    if text is None:
        return None
    tokens = text.split()
    bare = [EDGE.sub("", t).lower() for t in tokens]
    hits = [lexicon.get(t.lower()) or lexicon.get(b) for t, b in zip(tokens, bare)]
    has_lower = LOWER.search(text) is not None
    total = 0.0
    for i, (tok, hit) in enumerate(zip(tokens, hits)):
        if hit is None or hit[0] != "valence":
            continue
        v = hit[1]
        sign = (v > 0) - (v < 0)
        boost = 0.0
        if i >= 1 and hits[i - 1] is not None and hits[i - 1][0] == "booster":
            boost = hits[i - 1][1]
        elif i >= 2:
            pair = lexicon.get(f"{bare[i - 2]} {bare[i - 1]}")
            if pair is not None and pair[0] == "booster":
                boost = pair[1]
        v = v + boost * sign
        if ALL_CAPS.match(tok) and has_lower:
            v = v + 0.733 * ((v > 0) - (v < 0))
        if any(j >= 0 and hits[j] is not None and hits[j][0] == "negator" for j in (i - 1, i - 2, i - 3)):
            v = v * -0.74
        total += v
    return total / math.sqrt(total * total + 15.0)


def label(score):
    if score is None:
        return None
    return "Positive" if score > 0.05 else "Negative" if score < -0.05 else "Neutral"
