"""Unoptimized pure-Python reference implementations of the operators."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from html.parser import HTMLParser
from itertools import combinations

from tokenizers import Tokenizer

from halfstar.llm.markup import BLOCK_ELEMENTS, CELL_ELEMENTS
from halfstar.llm.tokens import default_tokenizer

Corpus = Mapping[int, str | None]


def tokenize_lowercase(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+"
) -> tuple[str, ...]:
    return tuple(re.findall(pattern, (text or "").encode().lower().decode()))


def match_words(text: str | None) -> tuple[str, ...]:
    return tokenize_lowercase(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_ngrams(words: tuple, n: int) -> list[tuple]:
    return [words[i : i + n] for i in range(max(len(words) - n + 1, bool(words)))]


def compute_overlap(corpus: Corpus, items: Iterable[tuple], window: int = 13) -> dict:
    """Map each document ID to (word count, matched word count, item IDs, is contaminated)."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for words in word_ngrams(match_words(text), window):
            item_ids_by_ngram[words].add(item_id)
    overlap = {}
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in corpus.items():
        words = match_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for i in range(len(words) - width + 1):
                if words[i : i + width] in item_ids_by_ngram:
                    hit_positions.update(range(i, i + width))
                    matched_ids |= item_ids_by_ngram[words[i : i + width]]
        sorted_ids = sorted(map(str, matched_ids - {None}))
        overlap[doc_id] = (
            len(words),
            len(hit_positions),
            sorted_ids,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )
    return overlap


def longest_common_run(a: tuple, b: tuple) -> int:
    longest, run_lengths = 0, [0] * (len(b) + 1)
    for word in a:
        run_lengths = [
            0,
            *(
                length + 1 if word == other else 0
                for length, other in zip(run_lengths, b)
            ),
        ]
        longest = max(longest, *run_lengths)
    return longest


def repeats(corpus: Corpus, width: int = 100) -> dict:
    """Map each document ID to (size in bytes, duplicate spans, deduplicated bytes)."""
    seen, results = set(), {}
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                duplicate_mask[i : i + width] = b"\x01" * width
            seen.add(data[i : i + width])
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(
                b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
            ),
        )
    return results


def shingle_sets(corpus: Corpus, n_words: int = 5) -> dict[int, frozenset]:
    return {
        i: frozenset(word_ngrams(tokenize_lowercase(text), n_words))
        for i, text in corpus.items()
    }


def links(
    sets: Mapping[int, frozenset], threshold_percent: int = 75
) -> dict[tuple[int, int], float]:
    similarities = {}
    for a, b in combinations(sorted(sets), 2):
        min_size, max_size = sorted([len(sets[a]), len(sets[b])])
        if min_size and 100 * min_size >= threshold_percent * max_size:
            n_common = len(sets[a] & sets[b])
            if 100 * n_common >= threshold_percent * (min_size + max_size - n_common):
                similarities[a, b] = n_common / (min_size + max_size - n_common)
    return similarities


def groups(corpus: Corpus, threshold_percent: int = 75, n_words: int = 5) -> dict:
    """Map each document ID to (shingle count, smallest ID in its connected component)."""
    sets = shingle_sets(corpus, n_words)
    component_ids = {doc_id: doc_id for doc_id in sets}
    for a, b in links(sets, threshold_percent):
        low, high = sorted([component_ids[a], component_ids[b]])
        if low != high:
            component_ids = {
                i: low if label == high else label for i, label in component_ids.items()
            }
    return {doc_id: (len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets}


def token_ids(corpus: Corpus, path: str | None = None) -> dict[int, list[int]]:
    """Encode each full text with `tokenizers` and append the EOS token, in document ID order."""
    tokenizer = Tokenizer.from_file(path or default_tokenizer())
    doc_ids = sorted(corpus)
    encoded = tokenizer.encode_batch(
        [corpus[i] or "" for i in doc_ids], add_special_tokens=False
    )
    return {doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(doc_ids, encoded)}


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines = [""]
        self.titles = []
        self.links = []
        self.hidden_by = []

    def handle_starttag(self, tag, attributes):
        self.links += [
            (tag, value) for name, value in attributes if name in ("href", "src")
        ]
        self.separate(tag)
        if tag in ("script", "style", "template", "noscript", "title"):
            self.hidden_by.append(tag)
            self.titles += [""] * (tag == "title")

    def handle_endtag(self, tag):
        if self.hidden_by[-1:] == [tag]:
            self.hidden_by.pop()
        self.separate(tag)

    def handle_data(self, data):
        if not self.hidden_by:
            self.lines[-1] += data
        elif self.hidden_by[-1] == "title":
            self.titles[-1] += data

    def separate(self, tag):
        if not self.hidden_by:
            self.lines += [""] * (tag in BLOCK_ELEMENTS)
            self.lines[-1] += " " * (tag in CELL_ELEMENTS)


def parse_page(markup: str) -> tuple[str, str | None, tuple]:
    """Extract a page's text, title and links using the standard library HTML parser."""
    parser = _PageParser()
    parser.feed(markup)
    parser.close()
    lines = filter(None, (" ".join(line.split()) for line in parser.lines))
    title = " ".join(parser.titles[0].split()) if parser.titles else None
    return "\n".join(lines), title, tuple(parser.links)
