"""What the text operators should return, worked out plainly for a few rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def sha(content: str | bytes) -> str:
    return hashlib.sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def quality_counts(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text = text or ""
    words = SPACED.findall(text)
    lines = [line for line in text.split("\n") if SPACED.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def near_duplicates(texts: dict[int, str | None]) -> dict[int, tuple]:
    """n_shingles, component_id, kept by comparing all pairs."""
    sets = {}
    for doc, text in texts.items():
        words = SPACED.findall(lower(text or ""))
        sets[doc] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    parent = {doc: doc for doc in texts}

    def root(doc: int) -> int:
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    holders: dict[tuple, list[int]] = {}
    for doc, shingles in sets.items():
        for shingle in shingles:
            holders.setdefault(shingle, []).append(doc)
    shared = Counter(pair for docs in holders.values() for pair in combinations(sorted(docs), 2))
    for (a, b), both in shared.items():
        if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {doc: (len(sets[doc]), root(doc), root(doc) == doc) for doc in texts}


def leaks(texts: dict[int, str | None], items: dict[int, str | None]) -> dict[int, tuple]:
    """n_words, n_hit, n_items, items_sha256, contaminated."""
    windows: dict[tuple, set[int]] = {}
    for item, text in items.items():
        words = LETTERS.findall(lower(text or ""))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    sizes, found = {len(w) for w in windows}, {}
    for doc, text in texts.items():
        words = LETTERS.findall(lower(text or ""))
        hit, held = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if of := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    held |= of
        found[doc] = (len(words), len(hit), len(held), sha(",".join(sorted(map(str, held)))), bool(hit))
    return found


def repeated_bytes(texts: dict[int, str | None], size: int = 400) -> dict[int, tuple]:
    """n_bytes, n_removed, n_spans, kept_sha256."""
    whole = {doc: (text or "").encode() for doc, text in texts.items()}
    seen = Counter(b[i : i + size] for b in whole.values() for i in range(len(b) - size + 1))
    result = {}
    for doc, content in whole.items():
        gone = np.zeros(len(content) + 1, bool)
        for i in range(len(content) - size + 1):
            if seen[content[i : i + size]] > 1:
                gone[i : i + size] = True
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(content) else 0
        kept = bytes(c for c, g in zip(content, gone, strict=False) if not g)
        result[doc] = (len(content), int(gone.sum()), spans, sha(kept))
    return result


def url_verdict(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    """host, path, rule, verdict."""
    _, found, rest = (url or "").partition("://")
    host = lower(re.split("[/?#]", rest, maxsplit=1)[0]) if found else ""
    path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0] if found else ""
    fitting = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    if not fitting:
        return host, path, None, "allow"
    best = max(fitting, key=lambda r: len(r[0] + r[1]))
    return host, path, best[0] + best[1], best[2]


def shard_rows(texts: dict[int, str | None], encode) -> dict[int, tuple]:
    """start, n_tokens, ids_crc32."""
    start, result = 0, {}
    for doc in sorted(texts):
        ids = [*encode(texts[doc] or ""), 0]
        result[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return result


def line_templates(line: str) -> dict[tuple, int]:
    """The templates of a line and their fixed words: tokens with a digit vary,
    and from eight tokens on so may one third of those behind the first two."""
    tokens = ["<*>" if re.search("[0-9]", t) else t for t in SPACED.findall(line)]
    n, size = len(tokens), -(-(len(tokens) - 2) // 3)
    words = sum(any(c.isalpha() for c in t) for t in tokens) if "<*>" in tokens else n
    found = {(n, *tokens): words} if n >= 3 else {}
    for start in range(2, 2 + 3 * size, size) if n >= 8 else ():
        varied = [None if start <= i < start + size else t for i, t in enumerate(tokens)]
        found[(n, start, *varied)] = words - size
    return {template: words for template, words in found.items() if words > 0}


def without_boilerplate(texts: dict[int, str | None]) -> dict[int, str]:
    """Each text without the lines whose template is in five groups of near
    copies, or in two if it has twenty fixed words."""

    def widespread(place) -> set[tuple]:
        places, most = {}, Counter()
        for doc in sharing:
            for line in (texts[doc] or "").split("\n"):
                for template, words in line_templates(line).items():
                    places.setdefault(template, set()).add(place(doc))
                    most[template] = max(most[template], words)
        return {t for t, found in places.items() if len(found) >= (2 if most[t] >= 20 else 5)}

    sharing = list(texts)
    recurring = widespread(texts.get)
    sharing = [d for d in texts if any(recurring & set(line_templates(x)) for x in (texts[d] or "").split("\n"))]
    group = {doc: doc for doc in sharing}
    pairs = {}
    for doc in sharing:
        words = lower(texts[doc]).split()
        pairs[doc] = set(zip(words, words[1:], strict=False))
    for a in sharing:
        for b in sharing:
            if 100 * len(pairs[a] & pairs[b]) >= 80 * len(pairs[a] | pairs[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {doc: new if g == old else g for doc, g in group.items()}
    boilerplate = widespread(group.get)
    return {
        doc: "\n".join(x for x in (text or "").split("\n") if not boilerplate & set(line_templates(x)))
        for doc, text in texts.items()
    }
