"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations, groupby


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def base_statistics(text):
    """Count words, code points in words, symbols, duplicate lines, and words in repeated 5-grams."""
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def repeats(texts, window):
    """Return each text's maximal repeated spans and the bytes left after removing them."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[i : i + window]
        for content in contents
        for i in range(len(content) - window + 1)
    )
    results = []
    for content in contents:
        repeat_mask = bytearray(len(content))
        for i in range(len(content) - window + 1):
            if counts[content[i : i + window]] > 1:
                repeat_mask[i : i + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(content, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def smallest_in_reach(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicate_clusters(texts_by_id):
    """Return each document's ID, shingle count, minimum ID in its cluster, and whether it has that minimum ID."""
    sets = {doc_id: shingles(text) for doc_id, text in texts_by_id.items()}

    def is_similar(left, right):
        return (
            left
            and not left.isdisjoint(right)
            and 100 * len(left & right) >= 75 * len(left | right)
        )

    roots = smallest_in_reach(
        sets, [(a, b) for a, b in combinations(sets, 2) if is_similar(sets[a], sets[b])]
    )
    return sorted(
        (doc_id, len(sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between the pattern and any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def sequence_lengths(placements):
    """Sum ``(sequence, offset, length)`` placements into sequence lengths, asserting that chunks are contiguous."""
    lengths = []
    for _, chunks in groupby(sorted(placements), key=lambda placement: placement[0]):
        lengths.append(0)
        for _, offset, length in chunks:
            assert offset == lengths[-1]
            lengths[-1] += length
    return lengths
