"""Lexicon sentiment of short texts, scored where they are.

A task works on a batch of texts at a time. Each distinct token is described once: its lexicon entry,
found by hash, and whether it is written in capitals. All else is array arithmetic on the tokens in order.
Scoring needs no shuffle and works the same on tables and streams. It takes about as long with a
lexicon of a hundred thousand terms as with one of a hundred.
"""

from __future__ import annotations

import re
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Adjustments of a valence word: capitals add 0.733 in its direction, a negator
# among the three previous tokens multiplies by -0.74; compound = s / sqrt(s^2 + 15).
CAPS_BOOST = 0.733
NEGATION_SCALAR = -0.74
NORMALISER = 15.0
NONE, VALENCE, NEGATOR, BOOSTER = range(4)
KINDS = {"valence": VALENCE, "negator": NEGATOR, "booster": BOOSTER}

# What surrounds a word: anything but letters, digits and apostrophes.
_EDGES = re.compile(r"^(?:[^\w']|_)+|(?:[^\w']|_)+$")


def _bare(token: str) -> str:
    """The token in lower case without the signs around it; digits of any kind belong to words."""
    return _EDGES.sub("", token).lower()


def _entries(terms: list[str], lexicon: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Kind and weight of each term; terms that the lexicon lacks have kind ``NONE``."""
    at = pc.index_in(pa.array(terms, pa.string()), lexicon.column("term")).fill_null(len(lexicon)).to_numpy()
    return np.append(lexicon.column("kind").to_numpy(), NONE)[at], np.append(lexicon.column("weight").to_numpy(), 0.0)[at]


def score_texts(texts: pa.Array, lexicon: pa.Table) -> pa.Array:
    """Compound sentiment of each text, from a lexicon with distinct terms, kinds as numbers, and weights."""
    split = [t.split() if t else [] for t in texts.to_pylist()]
    text = np.repeat(np.arange(len(split)), [len(t) for t in split])
    coded = pa.array([token for tokens in split for token in tokens], pa.string()).dictionary_encode()
    distinct, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    bare = [_bare(t) for t in distinct]
    kind, weight = _entries([t.lower() for t in distinct], lexicon)
    bare_kind, bare_weight = _entries(bare, lexicon)
    kind, weight = np.where(kind == NONE, bare_kind, kind), np.where(kind == NONE, bare_weight, weight)
    letters = [[c for c in map(category, t) if c[0] == "L"] for t in distinct]
    small = np.array(["Ll" in c for c in letters], bool)
    capitals = np.array([len(c) > 1 and set(c) == {"Lu"} for c in letters], bool)

    kinds = kind[which]
    at = np.flatnonzero(kinds == VALENCE)
    value = weight[which[at]]

    def before(steps: int) -> np.ndarray:
        """Kind of the token so many steps earlier in the same text."""
        return np.where((at >= steps) & (text[at - steps] == text[at]), kinds[at - steps], -1)

    boosted = before(1) == BOOSTER
    boost = np.where(boosted, weight[which[at - 1]], 0.0)
    pair = np.flatnonzero(~boosted & (before(2) >= 0))
    pair_kind, pair_weight = _entries([f"{bare[a]} {bare[b]}" for a, b in zip(which[at[pair] - 2].tolist(), which[at[pair] - 1].tolist(), strict=True)], lexicon)
    boost[pair] = np.where(pair_kind == BOOSTER, pair_weight, 0.0)
    value = value + boost * np.sign(value)
    mixed = np.bincount(text, small[which], len(split)) > 0  # capitals stand out only beside small letters
    value = np.where(capitals[which[at]] & mixed[text[at]], value + CAPS_BOOST * np.sign(value), value)
    negated = (before(1) == NEGATOR) | (before(2) == NEGATOR) | (before(3) == NEGATOR)
    total = np.bincount(text[at], np.where(negated, value * NEGATION_SCALAR, value), len(split))
    return pa.array(total / np.sqrt(total * total + NORMALISER), mask=texts.is_null().to_numpy(zero_copy_only=False))


def with_lexicon_score(df: DataFrame, text_col: str, lexicon: DataFrame, out: str = "score") -> DataFrame:
    """``df`` with ``out``: compound sentiment in [-1, 1]; NULL for NULL text, 0 without lexicon words.

    ``lexicon`` has distinct terms with their kind (valence, negator or booster) and weight. It is sent to every task, so
    it has to fit in a worker's memory: about 50 MB for a million terms.
    """
    rows = lexicon.select("term", "kind", F.col("weight").cast("double").alias("weight")).where("term is not null").toArrow()
    kinds = pa.array([KINDS.get(k, NONE) for k in rows.column("kind").to_pylist()], pa.int8())
    table = pa.table([rows.column("term").combine_chunks(), kinds, rows.column("weight").combine_chunks()], ["term", "kind", "weight"])
    sent = df.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return score_texts(texts, sent.value)

    # Marked as not deterministic so that a filter on the score doesn't make Spark compute it twice.
    return df.withColumn(out, score.asNondeterministic()(F.col(text_col)))
