"""Personal data: fixed patterns, and a span classifier trained by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers follow exact rules and
are always reported. Other text that may identify a person or open an account
(names, addresses, keys, passwords, document and account numbers) has no fixed form.
Candidates for it, outside the spans found so far, are words with digits, ``@`` or
``=``, words of letters handed over by a cue such as "password:", and runs of
capitalised words with a street, a given name or a place in them. Four labelers vote on
each: known formats and names, a gazetteer of cue words, the context before it, and its
shape. Expectation-maximisation estimates how reliable each labeler is from where they
agree, and a logistic classifier is trained on the resulting labels; it decides. Each
family of candidates is learned by itself, as a labeler that is right about keys says
little about names.

Candidates with equal votes and features are counted together, so the corpus reaches
the estimation as a table whose size the number of features bounds, whatever the
number of documents.

Defined cases: a null or empty text holds nothing. Repeated rows give equal results.
Without candidates nothing is added to the fixed patterns. An empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenfold.llm.gazetteer import GERMAN_STREET_ENDS, GIVEN_NAMES, PLACES, PLAIN_WORDS, STREET_ENDS

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# Possessive repeats and the look-behinds keep every search linear in the length of the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@=]")
_WORD = re.compile(r"[^\s,;]++")

_KEY_FORMAT = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_\w{20,}|sk-[\w-]{20,}|eyJ[\w-]{10,}|[0-9a-f]{14,}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}|[0-9]{3}-[0-9]{2}-[0-9]{4}")
_PLAIN_NUMBER = re.compile(r"[(]?[0-9]{1,6}(?:[.,:/-][0-9]{1,4}){0,3}[).%:]?")
_CUES = re.compile(r"(?i)passw|passwort|contraseña|mot de passe|pwd|secret|token|api.?key|apikey|ssn|iban|account|konto|cuenta|passport|private.?key")
_PUBLIC = re.compile(r"(?i)(?:version|page|seite|página|chapter|section|figure|table|license|cc by\S*)\W*$")
VOTES = 4

_UPPER = "A-ZÀ-ÖØ-Þ"
_NAME = rf"[{_UPPER}][^\W\d_]*+(?:['’-][^\W\d_]++)*+"
_RUN = re.compile(rf"(?<!\w){_NAME}(?:(?:(?<=\b[{_UPPER}])\.)? (?:(?:van|von|der|den|de|del|la|las|los|du|des|di|da) )*+{_NAME})*+")
_STREET_BEFORE = re.compile(r"(?i)(?<!\w)(?:rue|avenue|boulevard|calle|avenida|plaza|paseo) (?:(?:de|del|du|des|la|las|le|les|los) |l['’])*$")
_NUMBER_BEFORE = re.compile(r"(?<!\w)[0-9]{1,5}[a-zA-Z]?,? $")
_NUMBER_AFTER = re.compile(r",? [0-9]{1,5}[a-zA-Z]?(?!\w)")
_NAME_CUES = re.compile(
    r"(?i)(?<!\w)(?:mrs?|ms|dr|prof|sra?|mme|herr|frau|señora?|monsieur|madame|name(?: is| ist)?|named|ich heiße|m['’]appelle|me llamo|nombre es)[.:]? ?$"
)
_PLACE_CUES = re.compile(r"(?i)(?<!\w)(?:lives? (?:in|at)|wohnt in|wohne in|habite à|vivo en|address|adresse|dirección):? ?$")
_TITLES = frozenset("Mr Mrs Ms Dr Prof Herr Frau Señor Señora Monsieur Madame".split())
_HANDED_STEMS = ("passw", "passphrase", "contraseña", "mot de passe", "pwd", "secret", "token", "api key", "api_key", "apikey")
_HANDED_WORD = re.compile(
    r"(?i)(?:passw(?:ord|ort)|passphrase|contraseña|mot de passe|pwd|secret|token|api[ _]?key)[\"']?\s{0,3}(?:([:=])|\s(?:is|ist|lautet|es|est)\s)\s{0,3}([\"'“«]?)([^\s,;\"'”»]{4,})"
)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the four fixed kinds, each kind leftmost and without overlap: (start, end, kind)."""
    found = []
    floor = 0
    at = text.find("@")
    while at >= 0:
        match = _DOMAIN.match(text, at)
        floor_next = at + 1
        if match:
            start = floor + len(text[floor:at].rstrip(LOCAL_PART))
            if start < at:
                found.append((start, match.end(), "email"))
                floor_next = match.end()
        floor = floor_next
        at = text.find("@", floor)
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in match[0].split(".")):
            found.append((match.start(), match.end(), "ip"))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), match.end(), "card"))
    for match in _PHONE.finditer(text):
        if 9 <= sum(c in "0123456789" for c in match[0]) <= 15:
            found.append((match.start(), match.end(), "phone"))
    return found


def _candidates(text: str, taken: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, int, int]]:
    """Possible further spans: start, end, votes and features, each packed into a number.

    A vote is 0 (no opinion), 1 (nothing personal) or 2 (personal), two bits each.
    """
    taken = sorted(taken)
    k = 0
    reach = 0
    for match in _WORD.finditer(text):
        if not _SIGNS.search(match[0]):
            continue
        start, end = match.span()
        while k < len(taken) and taken[k][0] < end:
            reach = max(reach, taken[k][1])
            k += 1
        if reach > start:
            continue
        word = match[0]
        inner = word.strip("\"'()[]{}<>.:!?“”«»")
        if not inner:
            continue
        start += word.index(inner)
        end = start + len(inner)
        before = text[max(0, start - 24) : start]
        name, sign, value = inner.rpartition("=")
        core = value.strip("\"'") or inner
        digits = sum(c.isdigit() for c in core)
        letters = sum(c.isalpha() for c in core)
        known, plain = bool(_KEY_FORMAT.fullmatch(core)), bool(_PLAIN_NUMBER.fullmatch(inner))
        cue, public = bool(_CUES.search(name) or _CUES.search(before)), bool(_PUBLIC.search(before))
        handed = bool(sign) or before.rstrip(" \"'").endswith((":", "="))
        mixed = digits >= 3 and letters >= 2 and len(core) >= 12
        votes = (
            2 if known else plain,
            2 if cue else public,
            2 if handed and len(core) >= 6 else (len(core) < 6) * 1,
            2 if mixed else (letters == 0 and digits < 7) * 1,
        )
        features = (known, plain, cue, public, handed, mixed, len(core) >= 12, len(core) >= 20, digits >= 7, letters == 0)
        yield start, end, sum(int(v) << (2 * i) for i, v in enumerate(votes)), sum(int(f) << i for i, f in enumerate(features))


N_FEATURES = 10
HANDED, STREET, PERSON, PLACE = 1, 2, 3, 4  # families of candidates made of letters; words with signs are family 0


def _packed(family: int, known: bool, cue: bool, plain: bool, handed: bool, full: bool) -> tuple[int, int]:
    """Votes and features of a candidate made of letters; ``plain`` speaks against it."""
    votes = (2 * known, 2 * cue, 2 if handed else plain, 2 if full else plain)
    features = (known, plain, cue, False, handed, full)
    return sum(int(v) << (2 * i) for i, v in enumerate(votes)), (family << N_FEATURES) + sum(int(f) << i for i, f in enumerate(features))


def _handed_words(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Words without signs that follow a cue such as ``password:``."""
    lower = text.lower()
    if any(stem in lower for stem in _HANDED_STEMS):
        for match in _HANDED_WORD.finditer(text):
            word = match[3].rstrip(".!?)]}<>")
            if word and not _SIGNS.search(word):
                plain = word.lower() in PLAIN_WORDS
                votes = _packed(HANDED, False, True, plain, bool(match[1]) and not plain, bool(match[2]))
                yield match.start(3), match.start(3) + len(word), *votes


def _named_runs(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Streets, persons and places among the runs of capitalised words."""
    for match in _RUN.finditer(text):
        start, end = match.span()
        names = match[0].split(" ")
        before = text[max(0, start - 24) : start]
        last = next((i for i in range(len(names) - 1, -1, -1) if (i and names[i] in STREET_ENDS) or names[i].lower().endswith(GERMAN_STREET_ENDS)), None)
        lead = _STREET_BEFORE.search(before) if before.endswith((" ", "'", "’")) else None
        if last is not None or lead:
            end = end if last is None else start + len(" ".join(names[: last + 1]))
            start -= len(lead[0]) if lead else 0
            front, back = _NUMBER_BEFORE.search(text[max(0, start - 9) : start]), _NUMBER_AFTER.match(text, end)
            numbered = bool(front or back)
            cue = bool(_PLACE_CUES.search(text[max(0, start - 24) : start]))
            yield start - (len(front[0]) if front else 0), back.end() if back else end, *_packed(STREET, numbered, cue, not numbered and not cue, False, numbered)
            continue
        first = next((i for i, n in enumerate(names) if n in GIVEN_NAMES or n.partition("-")[0] in GIVEN_NAMES or (i and names[i - 1] in _TITLES)), None)
        cue = bool(_NAME_CUES.search(before)) if before.endswith((" ", ":")) else False
        if first is None and cue and names[0] not in PLACES and names[0] not in _TITLES:
            first = 0
        if first is not None:
            begin = start + len(" ".join(names[:first])) + (first > 0)
            cue = cue or (first > 0 and names[first - 1] in _TITLES)
            full = len(names) - first > 1
            yield begin, end, *_packed(PERSON, names[first] in GIVEN_NAMES and (full or cue), cue, not full and not cue, False, full)
        elif not PLACES.isdisjoint(names):
            cue = bool(_PLACE_CUES.search(before))
            yield start, end, *_packed(PLACE, False, cue, not cue, False, False)


def _all_candidates(text: str, taken: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, int, int]]:
    """Candidates of every family outside the spans ``taken``."""
    yield from _candidates(text, taken)
    taken = sorted(taken)
    k = reach = 0
    for found in sorted([*_handed_words(text), *_named_runs(text)]):
        while k < len(taken) and taken[k][0] < found[1]:
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= found[0]:
            yield found


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    ``votes`` holds a row per pattern with values 0, 1 or 2; ``counts`` says how often it occurs.
    """
    right = ((votes == 2).sum(axis=1) + 0.5) / ((votes > 0).sum(axis=1) + 1)
    for _ in range(rounds):
        log_odds = np.log((counts @ right + 1) / (counts @ (1 - right) + 1)) * np.ones(len(votes))
        for k in range(votes.shape[1]):
            for v in range(3):
                cast = votes[:, k] == v
                yes = (counts[cast] @ right[cast] + 1) / (counts @ right + 3)
                no = (counts[cast] @ (1 - right[cast]) + 1) / (counts @ (1 - right) + 3)
                log_odds[cast] += np.log(yes / no)
        right = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return right


def fit_classifier(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic classifier (the last is the intercept) by penalised Newton steps."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    counts = counts / max(counts.sum(), 1) * 1000
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (labels - p)) - 0.5 * weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, slope)
    return weights


def learn_spans(docs: DataFrame) -> frozenset[int]:
    """Feature patterns that the trained classifier takes for personal data."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, int], int] = {}
        for batch in batches:
            for text in batch.column("text").to_pylist():
                if text:
                    for _, _, votes, features in _all_candidates(text, pattern_spans(text)):
                        seen[votes, features] = seen.get((votes, features), 0) + 1
        rows = [(*k, n) for k, n in seen.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)], ["votes", "features", "n"])

    patterns = docs.select("text").mapInArrow(count, "votes long, features long, n long").groupBy("votes", "features").agg(F.sum("n").alias("n"))
    rows = np.array([tuple(r) for r in patterns.orderBy("votes", "features").collect()], np.int64).reshape(-1, 3)
    personal: set[int] = set()
    for family in np.unique(rows[:, 1] >> N_FEATURES):
        own = rows[rows[:, 1] >> N_FEATURES == family]
        votes = (own[:, :1] >> (2 * np.arange(VOTES))) & 3
        features = (own[:, 1:2] >> np.arange(N_FEATURES)) & 1
        counts = own[:, 2].astype(float)
        weights = fit_classifier(features, estimate_labels(votes, counts), counts)
        personal.update(own[np.hstack([features, np.ones((len(own), 1))]) @ weights > 0, 1].tolist())
    return frozenset(personal)


def span_finder(docs: DataFrame) -> Callable[[str | None], list[tuple[int, int, str]]]:
    """Learn from all of ``docs`` and return a function from a text to all its spans, in order."""
    personal = learn_spans(docs)

    def find(text: str | None) -> list[tuple[int, int, str]]:
        if not text:
            return []
        spans = pattern_spans(text)
        spans += [(start, end, "secret") for start, end, _, features in _all_candidates(text, spans) if features in personal]
        return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))

    return find


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of every row of ``docs`` (doc_id, text): (doc_id, spans), in code points, ends exclusive."""
    find = span_finder(docs)
    item = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in find(t)] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(item))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, spans array<struct<start: int, end: int, kind: string>>")


def redact(text: str, spans: list[tuple[int, int, str]]) -> str:
    """Replace every span by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all other columns stay as they are."""
    find = span_finder(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [redact(t, s) if (s := find(t)) else t for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)], schema=batch.schema.set(at, pa.field("text", pa.string())))

    return docs.mapInArrow(run, docs.schema)
