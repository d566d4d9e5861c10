"""In-memory reference implementations of the exact operators, over lists of ``(id, text)``."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.corpus import LOWER_ASCII, WHITE_SPACE


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def jaccard_classes(docs: list[tuple], threshold: float = 0.8) -> list[tuple]:
    """Return ``(doc_id, class_id, n_links, n_copies)`` for each row by comparing all pairs."""
    tokenized_docs = [split_words(text.translate(LOWER_ASCII)) for _, text in docs]
    shingles = [
        set(word_ngrams(words, 5) or [tuple(words)]) for words in tokenized_docs
    ]
    links = Counter()
    classes = [{i} for i in range(len(docs))]
    for left, right in combinations(range(len(docs)), 2):
        overlap = len(shingles[left] & shingles[right])
        if (
            overlap / (len(shingles[left]) + len(shingles[right]) - overlap)
            >= threshold
        ):
            links.update([left, right])
            if classes[left] is not classes[right]:
                for i in (merged := classes[left] | classes[right]):
                    classes[i] = merged
    class_ids = [
        min({docs[i][0] for i in members} - {None}, default=None) for members in classes
    ]
    copies = Counter(text for _, text in docs)
    return [
        (id_, class_ids[i], links[i], copies[text] - 1)
        for i, (id_, text) in enumerate(docs)
    ]


def line_key(line: str) -> str:
    return line.strip(WHITE_SPACE).translate(LOWER_ASCII)


def remove_frequent_lines(
    docs: list[tuple], min_docs: int = 10
) -> list[tuple[int, list[str]]]:
    """Return each row's id and lines, dropping non-blank lines in at least ``min_docs`` docs."""
    counts = Counter(
        key for _, text in set(docs) for key in set(map(line_key, text.split("\n")))
    )
    frequent_keys = {key for key, count in counts.items() if key and count >= min_docs}
    return [
        (
            doc_id,
            [line for line in text.split("\n") if line_key(line) not in frequent_keys],
        )
        for doc_id, text in docs
    ]


def compute_quality_metrics(text: str) -> tuple:
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)``."""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 5)
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def contamination(docs: list[tuple], benchmark_items: list[tuple]) -> list[tuple]:
    """Return each row's id, word count, matched word positions and sorted benchmark item ids."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in filter(
            None, word_ngrams(tokenize(text), 10) or [tuple(tokenize(text))]
        ):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    rows = []
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(word_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram]
        rows.append(
            (doc_id, len(words), hit_positions, sorted(map(str, item_ids - {None})))
        )
    return rows
