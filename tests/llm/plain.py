"""Brute-force reference implementations of the corpus operators."""

import re
from functools import cache
from itertools import combinations

import xxhash
from tokenizers import Tokenizer

from patronmap.llm.tokens import resolve_tokenizer_path


def nulls_last(value):
    return (value is None, value or 0)


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def components(nodes, has_edge):
    """Map each node to its connected component by checking every pair."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in combinations(component_by_node, 2):
        if component_by_node[left] is not component_by_node[right] and has_edge(
            left, right
        ):
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def fingerprint(text, width=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = (
        [
            " ".join(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        ]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def near_duplicates(rows, max_distance=4):
    """Return each row's id, unsigned SimHash fingerprint and the minimum id in its connected component."""
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = components(
        {value for _, value in fingerprints},
        lambda left, right: (left ^ right).bit_count() <= max_distance,
    )
    return [
        (
            doc_id,
            value,
            min(
                (
                    other_id
                    for other_id, other_value in fingerprints
                    if other_value in clusters[value]
                ),
                key=nulls_last,
            ),
        )
        for doc_id, value in fingerprints
    ]


@cache
def shingles(line, width):
    return frozenset(
        line[start : start + width] for start in range(max(len(line) - width + 1, 1))
    )


def similarity(left, right, width=10):
    n_shared = len(shingles(left, width) & shingles(right, width))
    return n_shared / (
        len(shingles(left, width)) + len(shingles(right, width)) - n_shared
    )


def remove_repeated_lines(rows, threshold=0.8, width=10):
    """Return each row's id and text after fuzzy line deduplication."""
    lines = {
        line for _, text in rows for line in (text or "").split("\n") if line.strip()
    }
    clusters = components(
        lines, lambda left, right: similarity(left, right, width) >= threshold
    )
    seen = set()
    deduplicated = {}
    for doc_id, text in sorted(set(rows), key=lambda row: nulls_last(row[0])):
        retained_lines = []
        for line in (text or "").split("\n"):
            if not line.strip() or clusters[line] not in seen:
                retained_lines.append(line)
            seen.add(clusters.get(line))
        deduplicated[doc_id, text] = None if text is None else "\n".join(retained_lines)
    return [(row[0], deduplicated[row]) for row in rows]


def tokenize_for_decontamination(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_ngram_matches(words, items, widths):
    """Return the word positions covered by benchmark n-grams and the indices of the matching items."""
    matched_positions, matched_items = set(), set()
    for item_index, (item, width) in enumerate(zip(items, widths)):
        ngrams = (
            {
                tuple(item[start : start + width])
                for start in range(len(item) - width + 1)
            }
            if item
            else set()
        )
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_items.add(item_index)
    return sorted(matched_positions), matched_items


def token_ids(rows, eos_id, tokenizer_name="word_bpe_49k.json"):
    """Return each row's id and EOS-terminated token ids, sorted by id (nulls first) and then by text."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id])
        for doc_id, text in sorted_rows
    ]
