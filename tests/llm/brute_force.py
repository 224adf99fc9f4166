"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width):
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def jaccard_classes(texts, width, threshold_percent):
    """Return (doc_id, n_shingles, component_id, n_links), comparing all pairs sharing a shingle."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    neighbors = defaultdict(set)
    for (left, right), overlap in overlaps.items():
        if 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            neighbors[left].add(right)
            neighbors[right].add(left)
    component_ids = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (doc_id, len(doc_shingles), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def base_secrets(text):
    """Return (kind, start, end) spans sorted by start offset, with ties in rule order."""
    assignment_pattern = (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    )
    rules = [("assign", assignment_pattern, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16)]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 32)]
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def count_quality_metrics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_repeated_spans(texts, min_length):
    """Map each doc_id to its removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return result


def top_k(vectors, queries, k):
    """Return (query_id, rank, vec_id, score) for each query's top k vectors by dot product.

    `vectors` and `queries` are dicts mapping an id to a list of integers.
    """
    hits = []
    for query_id, query_vector in queries.items():
        scored = [
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        hits += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in ranked
        ]
    return hits
