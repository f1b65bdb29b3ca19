"""Plain versions of the text operators for small tables: slow, and obvious to read."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def judge(url, rules, default="allow"):
    if url is None or "://" not in url:
        return "", "", None, default
    rest = url.split("://", 1)[1]
    host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest, re.S).groups()
    host = host.translate(_LOWER)
    fitting = [(len(name + start), name + start, verdict) for verdict, name, start in rules
               if (host == name or host.endswith("." + name)) and path.startswith(start)]
    return (host, path, *(max(fitting)[1:] if fitting else (None, default)))


def top_k(queries, rows, k):
    found = []
    for query, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != query and len(a) == len(b))
        found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


def benchmark_passages(documents, items, window=10):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))

    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1) if size else ():
            windows[tuple(own[i:i + size])].add(item)
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in documents:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if tuple(own[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(own[i:i + size])]
        out[doc] = len(own), len(hit), sorted(map(str, found))
    return out


def known_secrets(text):
    """(start, number of the form, form, end) of every secret of a known form."""
    forms = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    return sorted((m.start(), i, kind, m.end()) for i, (kind, pattern, group, least) in enumerate(forms)
                  for m in re.finditer(pattern, text or "") if len(m[group]) >= least)


def shingles(text, words):
    own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    if 0 < len(own) < words:
        return {tuple(own)}
    return {tuple(own[i:i + words]) for i in range(len(own) - words + 1)}


def near_groups(documents, words, percent):
    """By document: size of its set and least id of its group."""
    sets = {doc: shingles(text, words) for doc, text in documents}
    lists = defaultdict(list)
    for doc, own in sets.items():
        for shingle in own:
            lists[shingle].append(doc)
    parent = {doc: doc for doc in sets}

    def root(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for doc, own in sets.items():
        shared = Counter(other for shingle in own for other in lists[shingle] if other > doc)
        for other, n in shared.items():
            if 100 * n >= percent * (len(own) + len(sets[other]) - n):
                low, high = sorted((root(doc), root(other)))
                parent[high] = low
    return {doc: (len(own), root(doc)) for doc, own in sets.items()}


def trimmed(documents, length, keep_first):
    """By document: the bytes kept, the number removed and the number of removed spans."""
    texts = {doc: (text or "").encode() for doc, text in sorted(documents)}
    count, seen, out = Counter(t[i:i + length] for t in texts.values() for i in range(len(t) - length + 1)), set(), {}
    for doc, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            passage = text[i:i + length]
            if count[passage] > 1 and (passage in seen or not keep_first):
                gone[i:i + length] = b"\1" * length
            seen.add(passage)
        out[doc] = bytes(b for b, g in zip(text, gone) if not g), sum(gone), len(re.findall(b"\1+", gone))
    return out


def crc(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
