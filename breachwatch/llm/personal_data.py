"""Personal data in text: fixed patterns, and a semi-Markov conditional random field for the rest.

E-mail addresses, IP addresses, payment cards and international phone numbers
are found by pattern and check digit.  The random field then looks at whole
candidate spans of up to ``MAX_WORDS`` words.  It scores each span for each
kind by features of the span as a whole (its digits, its check digit, the word
before it), and dynamic programming picks the best division of the passage
into spans and other words, boundaries and kinds at once.  It adds secrets and
looser spellings of the fixed kinds.

Every kind contains a digit or an ``@``, so only passages around such words
need to be divided; everywhere else the best division has no spans.
"""

from __future__ import annotations

import re
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from breachwatch.llm.text_blocks import TextBlock, per_block, sums_between
from breachwatch.sources.tables import load

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "secret")
MAX_WORDS = 5
Span = tuple[int, int, int]  # kind, start, end

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Check digit of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each fixed pattern; a match that fails its check is dropped."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            spans.append((0, start, found.end()))
            done = found.end()
        at = text.find("@", max(at + 1, done))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


CUES = {
    "secret": frozenset("token key secret password passwd apikey api_key auth bearer credential".split()),
    "phone": frozenset("phone tel telephone call mobile fax cell".split()),
    "card": frozenset("card visa mastercard credit debit".split()),
    "other": frozenset("version order invoice ticket page line year id number no chapter isbn".split()),
}
FEATURES = ("any", "two words", "three words", "more words", "at sign", "at sign and dot", "1-6 digits", "7-9 digits",
            "10-12 digits", "13-19 digits", "20 digits or more", "check digit", "four small numbers", "plus", "brackets",
            "hyphen", "letters", "long mix of letters and digits", "quoted", "secret before", "phone before", "card before",
            "other before", "no digit or at sign at an end")


def span_features(words: list[str], before: list[str]) -> list[int]:
    """Which ``FEATURES`` a whole span has, given the words in it and up to two before it."""
    raw = " ".join(words)
    span = raw.strip("\"'`.,;:!?[]{}<>|*#$%&=")
    digits = NOT_DIGIT.sub("", span)
    letters = any(c.isalpha() for c in span)
    cues = {w.strip("\"'.,;:=(").lower() for w in before}
    count = len(digits)
    parts = span.split(".")
    tests = (
        True, len(words) == 2, len(words) == 3, len(words) > 3, "@" in span, "@" in span and "." in span.split("@")[-1],
        0 < count <= 6, 7 <= count <= 9, 10 <= count <= 12, 13 <= count <= 19, count >= 20,
        13 <= count <= 19 and not letters and passes_luhn(digits),
        len(parts) == 4 and all(p.isdecimal() and len(p) <= 3 for p in parts), span.startswith("+"), "(" in span,
        "-" in span, letters, len(words) == 1 and len(span) >= 16 and letters and count >= 4 and "@" not in span,
        raw[:1] in "\"'" and raw.rstrip(".,;:!?*#$%&")[-1:] in "\"'", *[bool(cues & own) for own in CUES.values()],
        not all(any(c.isdigit() or c == "@" for c in w) for w in (words[0], words[-1])))
    return [i for i, holds in enumerate(tests) if holds]


def candidates(words: list[str]) -> list[tuple[int, int, list[int]]]:
    """Spans that may be an entity, with their features: those that hold a digit or an ``@``."""
    marked = [any(c.isdigit() or c == "@" for c in w) for w in words]
    return [(i, j, span_features(words[i:j], words[max(0, i - 2):i]))
            for j in range(1, len(words) + 1) for i in range(max(0, j - MAX_WORDS), j) if any(marked[i:j])]


def span_scores(spans: list[tuple[int, int, list[int]]], weights: np.ndarray) -> np.ndarray:
    """Score of each candidate for each kind."""
    return np.array([weights[:, own].sum(1) for *_, own in spans]).reshape(-1, len(KINDS))


def best_division(words: list[str], weights: np.ndarray) -> list[Span]:
    """Best division into spans and other words: ``(kind, first word, end word)`` of its spans."""
    spans = candidates(words)
    if not spans:
        return []
    scores = span_scores(spans, weights)
    ending: dict[int, list[tuple[int, int, float]]] = {}
    for (i, j, _), kind, score in zip(spans, scores.argmax(1), scores.max(1)):
        ending.setdefault(j, []).append((i, int(kind), float(score)))
    best, back = [0.0], [None]
    for j in range(1, len(words) + 1):
        best.append(best[-1])
        back.append(None)
        for i, kind, score in ending.get(j, ()):
            if best[i] + score > best[j]:
                best[j], back[j] = best[i] + score, (kind, i, j)
    found, j = [], len(words)
    while j:
        if back[j]:
            found.append(back[j])
            j = back[j][1]
        else:
            j -= 1
    return found[::-1]


def invented_passages(count: int, seed: int = 7) -> list[tuple[list[str], list[Span]]]:
    """Labelled passages to learn from.  All names, numbers and secrets in them are made up at random."""
    rng = np.random.default_rng(seed)
    pick = lambda options: options[int(rng.integers(len(options)))]
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(pick(("an", "er", "ti", "on", "re", "th", "es", "lo", "ma", "ki")) for _ in range(int(rng.integers(1, 5))))

    def card(valid: bool) -> str:
        body = digits(15)
        return next(body + d for d in "0123456789" if passes_luhn(body + d) == valid)

    def entity(kind: int) -> tuple[str, str]:
        if kind == 0:
            return pick(("", "mail")), f"{word()}{pick(('.', '_', ''))}{digits(2)}@{word()}.example.{pick(('com', 'org'))}"
        if kind == 1:
            return "", ".".join(str(rng.integers(1, 256)) for _ in range(4))
        if kind == 2:
            number = card(True)
            return pick(("", "card", "visa")), pick((number, " ".join(number[k:k + 4] for k in range(0, 16, 4))))
        if kind == 3:
            area, rest = digits(3), f"{digits(3)}-{digits(4)}"
            return pick(("phone", "tel", "call")), pick((f"+1 ({area}) {rest}", f"({area}) {rest}", f"{area}-{rest}"))
        secret = "".join(pick("0123456789abcdef") for _ in range(int(rng.integers(20, 44))))
        return pick(("token =", "key =", "secret:", "password:")), pick((f'"{secret}"', secret))

    def harmless() -> str:
        return pick((f"version {digits(1)}.{digits(1)}.", f"year {1900 + int(rng.integers(130))}", f"{digits(2)}%", f"order {digits(8)}",
                     f"{digits(3)},{digits(3)}", f"{card(False)}", f"{digits(2)}/{digits(2)}/20{digits(2)}", f"{digits(1)}.{digits(2)}",
                     f"page {digits(3)}", f"{word()}{digits(1)}", f"{digits(4)}-{digits(2)}-{digits(2)}", f"{digits(12)}",
                     f"{digits(2)} {word()} {digits(4)}", f"CC-{word()} {digits(1)}.0.", f"@{word()}", f"{digits(3)} {digits(3)}"))

    passages = []
    for _ in range(count):
        words, spans = [word() for _ in range(int(rng.integers(1, 4)))], []
        if rng.random() < 0.6:
            kind = int(rng.integers(len(KINDS)))
            cue, value = entity(kind)
            words += cue.split()
            spans.append((kind, len(words), len(words) + len(value.split())))
            words += (value + pick(("", "", ".", ",", "***", "!!"))).split()
        else:
            words += harmless().split()
        passages.append((words + [word() for _ in range(int(rng.integers(0, 3)))], spans))
    return passages


@lru_cache(maxsize=4)
def fit_span_weights(passages: int = 900, epochs: int = 12, rate: float = 0.5, decay: float = 1e-3) -> np.ndarray:
    """Weights of the random field, by gradient ascent on the likelihood of whole divisions.

    The expected features come from the forward and backward sums over all
    divisions of a passage; each weight has its own falling step size.
    """
    data = [(len(words), candidates(words), spans) for words, spans in invented_passages(passages)]
    weights, squares = np.zeros((len(KINDS), len(FEATURES))), np.full((len(KINDS), len(FEATURES)), 1e-6)
    for _ in range(epochs):
        for size, spans, truth in data:
            if not spans:
                continue
            scores = span_scores(spans, weights)
            anyone = np.logaddexp.reduce(scores, axis=1)
            ahead, behind = np.full(size + 1, -np.inf), np.full(size + 1, -np.inf)
            ahead[0] = behind[size] = 0.0
            for j in range(1, size + 1):
                ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + a for (i, e, _), a in zip(spans, anyone) if e == j)])
            for i in range(size - 1, -1, -1):
                behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[e] + a for (s, e, _), a in zip(spans, anyone) if s == i)])
            step = -decay * weights
            true = {(i, j): kind for kind, i, j in truth}
            for (i, j, own), score in zip(spans, scores):
                step[:, own] -= np.exp(ahead[i] + score + behind[j] - ahead[size])[:, None]
                if (i, j) in true:
                    step[true[i, j], own] += 1
            squares += step * step
            weights += rate * step / np.sqrt(squares)
    return weights


def field_spans(text: str, weights: np.ndarray) -> list[Span]:
    """Spans that the random field finds in a text, in code points."""
    words = [(m.start(), m.end()) for m in WORD.finditer(text)]
    marked = [k for k, (a, b) in enumerate(words) if any(c in "0123456789@" for c in text[a:b])]
    spans, k = [], 0
    while k < len(marked):
        # Marked words whose spans could touch are divided together.
        low = high = marked[k]
        while k < len(marked) and marked[k] - high < 2 * MAX_WORDS:
            high = marked[k]
            k += 1
        first, passage = max(0, low - MAX_WORDS - 1), words[max(0, low - MAX_WORDS - 1):high + MAX_WORDS]
        for kind, i, j in best_division([text[a:b] for a, b in passage], weights):
            start, end = words[first + i][0], words[first + j - 1][1]
            held = text[start:end]
            start += len(held) - len(held.lstrip("\"'`.,;:!?[]{}<>|*#$%&="))
            end -= len(held) - len(held.rstrip("\"'`.,;:!?[]{}<>|*#$%&="))
            if start < end:
                spans.append((kind, start, end))
    return spans


def find_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and all spans: the field's are added where they touch no pattern span."""
    base = sorted(pattern_spans(text))
    taken = sorted((start, end) for _, start, end in base)
    added = [s for s in field_spans(text, weights) if not any(a < s[2] and s[1] < b for a, b in taken)]
    return base, sorted(base + added)


def span_list(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind; overlapping spans become one, named after the first."""
    out, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_data(text: Column | str, with_text: bool = False) -> Column:
    """Personal data of a text, as a struct.

    Fields: ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` (pattern matches),
    ``base_sha256`` (of the pattern spans as listed text), ``spans`` (all spans
    as ``kind:start:end``, joined by commas) and, with ``with_text``,
    ``redacted``.  NULL and empty texts have no spans.
    """
    weights = fit_span_weights()

    def work(block: TextBlock) -> dict:
        digits = (block.data >= 48) & (block.data <= 57) | (block.data == 64)
        some = sums_between(digits, block.offsets[:-1], block.offsets[1:]) > 0
        none = (0, 0, 0, 0, sha256(b"").hexdigest(), "")
        rows = []
        for k, (start, end) in enumerate(zip(block.offsets[:-1], block.offsets[1:])):
            if not some[k] and not with_text:
                rows.append(none)
                continue
            text = block.data[start:end].tobytes().decode()
            base, spans = find_spans(text, weights) if some[k] else ([], [])
            counts = np.bincount([kind for kind, *_ in base], minlength=4) if base else (0, 0, 0, 0)
            rows.append((*map(int, counts[:4]), sha256(span_list(base).encode()).hexdigest(), span_list(spans))
                        + ((redact(text, spans),) if with_text else ()))
        columns = list(zip(*rows)) or [()] * len(names)
        return {name: pa.array(column, pa.int64() if name.startswith("n_") else pa.string())
                for name, column in zip(names, columns)}

    names = ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"] + ["redacted"] * with_text
    return per_block(work, ", ".join(f"{n} {'long' if n.startswith('n_') else 'string'}" for n in names))(text)


def redacted_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``, and ``n_chars`` brought up to date; NULL texts become empty."""
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        personal_data("text", with_text=True).alias("found"))
    changed = {"text": F.col("found.redacted"), "n_chars": F.length("found.redacted").cast("long")}
    return found.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in every document of the corpus."""
    docs = load(spark, tables_dir, "documents")
    return docs.select("doc_id", personal_data("text").alias("found")).select("doc_id", "found.*")
