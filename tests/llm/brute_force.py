"""Brute-force reference implementations of the corpus operators that work on lists of texts."""

import re
from collections import Counter, defaultdict
from itertools import groupby

import xxhash


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def find_true_spans(flags):
    """Return the half-open ``(start, stop)`` span of each maximal run of true flags."""
    runs = (
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def simhash(text, shingle_words=4):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = sliding_windows(words, min(shingle_words, len(words))) if words else []
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, radius):
    """Label each fingerprint with its component's lowest index, linking pairs within Hamming distance ``radius``."""
    roots = [None] * len(fingerprints)
    for root in range(len(fingerprints)):
        queue = [root] if roots[root] is None else []
        for node in queue:
            for candidate, fingerprint in enumerate(fingerprints):
                if (
                    roots[candidate] is None
                    and ((fingerprint ^ fingerprints[node]) % 2**64).bit_count()
                    <= radius
                ):
                    roots[candidate] = root
                    queue.append(candidate)
    return roots


def find_repeated_word_indexes(words, length):
    """Return the indexes of words covered by a window that occurs more than once."""
    windows = sliding_windows(words, length)
    counts = Counter(windows)
    return {
        i
        for start, window in enumerate(windows)
        if counts[window] > 1
        for i in range(start, start + length)
    }


def compute_repetition_metrics(text, ngram_lengths):
    words = words_of(text)
    seen = set()
    duplicates = []
    for line in (text or "").split("\n"):
        if line in seen and words_of(line):
            duplicates.append(line)
        seen.add(line)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(duplicates),
        "dup_line_chars": sum(
            len(word) for line in duplicates for word in words_of(line)
        ),
        "n_repeat_words": len(find_repeated_word_indexes(words, 8)),
        "dup_ngram_chars": {
            n: sum(len(words[i]) for i in find_repeated_word_indexes(words, n))
            for n in ngram_lengths
        },
    }


def without_repeated_bytes(texts, length):
    """Remove every occurrence of a repeated byte window; return each text's removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removed[start : start + length] = b"\1" * length
        results.append(
            (
                find_true_spans(removed),
                bytes(
                    byte for byte, is_removed in zip(data, removed) if not is_removed
                ),
            )
        )
    return results


def remove_repeated_windows(texts, length):
    """Remove word windows seen earlier in input order; return each text's removed spans and remaining words."""
    seen, results = set(), []
    for words in map(words_of, texts):
        removed = [False] * len(words)
        for start, window in enumerate(sliding_windows(words, length)):
            if window in seen:
                removed[start : start + length] = [True] * length
            seen.add(window)
        results.append(
            (
                find_true_spans(removed),
                " ".join(
                    word for word, is_removed in zip(words, removed) if not is_removed
                ),
            )
        )
    return results


def find_longest_repeat_lengths(texts, length):
    """Return each text's largest repeated window size of the form ``length * 2**k``, or 0 if there is none."""
    longest = [0] * len(texts)
    while True:
        hashes_by_doc = [
            [hash(window) for window in sliding_windows(words_of(text), length)]
            for text in texts
        ]
        counts = Counter(h for hashes in hashes_by_doc for h in hashes)
        if len(counts) == sum(counts.values()):
            return longest
        longest = [
            length if any(counts[h] > 1 for h in hashes) else best
            for hashes, best in zip(hashes_by_doc, longest)
        ]
        length *= 2


def min_edit_distance(pattern, words):
    """Return the minimum edit distance between ``pattern`` and any contiguous subsequence of ``words``."""
    row = [0] * (len(words) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != pattern_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def remove_template_lines(texts, rules):
    """Return the texts in input order, without the lines that match a recurring template."""

    def mask_variables(line):
        tokens = words_of(line)
        variable_flags = [bool(re.search("[0-9@/]", token)) for token in tokens]
        return tuple(
            "<*>" if is_variable and not all(variable_flags) else token
            for token, is_variable in zip(tokens, variable_flags)
        )

    def get_node_keys(pattern):
        return [
            (len(pattern), pattern[: rules.depth], *field)
            for field in enumerate(pattern)
        ]

    def extract_template(pattern):
        counts = [support[node] for node in get_node_keys(pattern)]
        threshold = (
            sorted(counts)[len(pattern) * (100 - rules.min_constant_percent) // 100]
            if pattern
            else 0
        )
        if threshold >= rules.min_texts:
            return " ".join(
                token if count >= threshold else "<*>"
                for token, count in zip(pattern, counts)
            )

    patterns = [
        pattern
        for text in set(filter(None, texts))
        for pattern in set(map(mask_variables, text.split("\n")))
    ]
    support = Counter(node for pattern in patterns for node in get_node_keys(pattern))
    parsed = [
        [
            (line, extract_template(mask_variables(line)))
            for line in (text or "").split("\n")
        ]
        for text in texts
    ]
    docs_by_template = defaultdict(list)
    for doc_index, lines in enumerate(parsed):
        for _, template in lines:
            docs_by_template[template].append(doc_index)
    recurring = {
        template
        for template, indexes in docs_by_template.items()
        if template and len({texts[i] for i in indexes}) >= rules.min_texts
    }

    def clean_document(doc_index):
        dropped = {
            template
            for template in recurring
            if not rules.keep_first
            or texts[docs_by_template[template][0]] != texts[doc_index]
        }
        return "\n".join(
            line for line, template in parsed[doc_index] if template not in dropped
        )

    return [
        None if text is None else clean_document(doc_index)
        for doc_index, text in enumerate(texts)
    ]
