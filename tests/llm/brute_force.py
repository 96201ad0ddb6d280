"""Brute-force reference implementations of the deduplication operators in plain Python."""

import re
from collections import Counter
from itertools import combinations

from tests.llm.corpora import words_of


def shingles(text, width):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_pairs(sets, threshold_percent):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if (overlap := len(sets[a] & sets[b]))
        and 100 * overlap >= threshold_percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def min_component_ids(ids, edges):
    """Return the smallest non-null id in each node's connected component."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min({ids[node] for node in nodes} - {None}, default=None)
        for nodes in components
    ]


def similarity_groups(rows, width, percent):
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], width) for row in rows]
    return list(
        zip(
            ids,
            map(len, sets),
            min_component_ids(ids, find_similar_pairs(sets, percent)),
        )
    )


def remove_repeated_passages(texts, width):
    """Yield each text's words, excluding those covered by a repeated n-gram of ``width`` words."""
    words_by_doc = list(map(words_of, texts))
    ngrams_by_doc = [
        [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        covered = {
            i + j
            for i, gram in enumerate(ngrams)
            if counts[gram] > 1
            for j in range(width)
        }
        yield [word for i, word in enumerate(words) if i not in covered]
