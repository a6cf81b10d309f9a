"""Brute-force reference implementations of the operators, written for clarity rather than scale."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import combinations

from xxhash import xxh64_intdigest

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def words_of(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def windows(items, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def simhash_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = words_of(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    shingles = windows(words, min(shingle_size, len(words))) if words else []
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("".join(bits) or "0", 2)


def hamming_groups(fingerprints: set[int], radius: int) -> dict[int, set[int]]:
    """Map each fingerprint to its connected component, linking all pairs within ``radius`` bits."""
    groups = {value: {value} for value in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((a ^ b) % 2**64).bit_count() <= radius and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def quality_measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def find_high_confidence_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        doubled = (
            digit * (1 + n % 2) for n, digit in enumerate(reversed(get_digits(value)))
        )
        return sum(sum(divmod(number, 10)) for number in doubled) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(float, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 12 <= len(get_digits(v)) <= 19 and passes_luhn(v),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(get_digits(v)) <= 15),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        if {"email": "@", "ip": "."}.get(kind, "") in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def deduplicate_windows(
    docs: list[tuple], width: int, within_document: bool
) -> list[list]:
    """For each ``(doc_id, tokens)``, drop the tokens in any window that repeats an earlier one."""

    def get_order_key(doc_id, start):
        return (doc_id, start if within_document else 0)

    first_seen = {}
    for doc_id, tokens in sorted(doc for doc in docs if doc[0] is not None):
        for start, window in enumerate(windows(tokens, width)):
            first_seen.setdefault(window, get_order_key(doc_id, start))
    deduplicated = []
    for doc_id, tokens in docs:
        removed = set()
        for start, window in enumerate(windows(tokens, width)):
            if doc_id is not None and first_seen[window] < get_order_key(doc_id, start):
                removed.update(range(start, start + width))
        deduplicated.append(
            [token for n, token in enumerate(tokens) if n not in removed]
        )
    return deduplicated


def find_contaminated_pairs(
    docs: list[tuple], items: list[tuple], threshold: float = 0.8
) -> set[tuple]:
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def get_shingles(text, widths=range(1, 6)):
        return {
            shingle for width in widths for shingle in windows(tokenize(text), width)
        }

    benchmark = [
        (n, get_shingles(text, [min(len(tokenize(text)), 5)]))
        for n, text in items
        if tokenize(text)
    ]
    return {
        (doc_id, item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, get_shingles(text)) for doc_id, text in docs
        )
        for item_id, item_shingles in benchmark
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
    }


def maximal_segments(scores: list[float], offset: int = 0) -> list[tuple[int, int]]:
    """Find all maximal segments by taking the maximum-sum segment and recursing on both sides."""
    ranges = combinations(range(len(scores) + 1), 2)
    max_sum, start, end = max(
        ((sum(scores[a:b]), a, b) for a, b in ranges), default=(0, 0, 0)
    )
    if max_sum <= 0:
        return []
    left_segments = maximal_segments(scores[:start], offset)
    return [
        *left_segments,
        (offset + start, offset + end),
        *maximal_segments(scores[end:], offset + end),
    ]


def area_under_roc(predictions: list[tuple[float, int]]) -> float:
    positives, negatives = (
        [score for score, label in predictions if label == target] for target in (1, 0)
    )
    return (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
    )
