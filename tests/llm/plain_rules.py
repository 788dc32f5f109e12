"""The operators' definitions in plain Python, one text at a time, to compare results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BETWEEN_SPACES = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None) -> list[str]:
    return ALPHANUMERIC.findall((text or "").translate(LOWER))


def spaced_words(text: str | None) -> list[str]:
    return BETWEEN_SPACES.findall(text or "")


def phrase_places(text: str | None, phrases: dict[str, str]) -> tuple[list[int], set[str]]:
    own = words(text)
    places, labels = [], set()
    for phrase, label in phrases.items():
        wanted = phrase.split()
        for i in range(len(own) - len(wanted) + 1):
            if own[i : i + len(wanted)] == wanted:
                places.append(i)
                labels.add(label)
    return places, labels


def contamination(text: str | None, items: list[tuple], size: int = 10) -> tuple[int, int, int, str, bool]:
    own = words(text)
    at: dict[tuple, list[int]] = {}
    lengths = {min(size, len(words(t))) for _, t in items} - {0}
    for n in lengths:
        for i in range(len(own) - n + 1):
            at.setdefault(tuple(own[i : i + n]), []).append(i)
    hit, found = set(), set()
    for item, item_text in items:
        tokens = words(item_text)
        for i in range(max(1, len(tokens) - size + 1) if tokens else 0):
            window = tuple(tokens[i : i + size])
            for start in at.get(window, []):
                found.add(str(item))
                hit.update(range(start, start + len(window)))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    own = spaced_words(text)
    grams = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
    inside = set()
    for i in range(len(own) - 7):
        if grams[tuple(own[i : i + 8])] > 1:
            inside.update(range(i, i + 8))
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if spaced_words(line):
            repeated += line in seen
            seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(own) < 20 or 100 * len(inside) > 30 * len(own)
    return len(own), sum(map(len, own)), symbols, repeated, len(inside), failed


def fingerprint(text: str | None, shingle: int = 3) -> int:
    own = spaced_words((text or "").translate(LOWER))
    shingles = [" ".join(own[i : i + shingle]) for i in range(max(1, len(own) - shingle + 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks: list[int], distance: int = 2) -> dict[int, int]:
    """The smallest fingerprint that links of close fingerprints lead to, for each fingerprint."""
    left, out = set(marks), {}
    while left:
        reached, todo = set(), [min(left)]
        first = todo[0]
        while todo:
            a = todo.pop()
            left.discard(a)
            reached.add(a)
            near = [b for b in left if (a ^ b).bit_count() <= distance]
            left.difference_update(near)
            todo += near
        out |= dict.fromkeys(reached, first)
    return out


def shingles(text: str | None, size: int = 4) -> frozenset:
    own = spaced_words((text or "").translate(LOWER))
    return frozenset(tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))) if own else frozenset()


def similar_groups(sets: list[frozenset], percent: int = 85) -> list[int]:
    """For each set the place of the first one that links of similar sets lead to."""
    found = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and found[a] != found[b]:
                old, new = max(found[a], found[b]), min(found[a], found[b])
                found = [new if x == old else x for x in found]
    return found


UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def infilling(key, text: str | None) -> tuple:
    """(n, form, characters of the prefix and the middle, output) of a text cut with the seed 42."""
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if draws[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
