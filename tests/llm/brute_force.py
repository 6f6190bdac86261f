"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby


def lowered(text: str) -> str:
    return text.encode().lower().decode()


def split_on_whitespace(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def extract_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text or ""))


def sliding_windows(items: Sequence, size: int) -> list[tuple]:
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def find_runs(flags: Iterable[bool]) -> list[tuple[int, int]]:
    runs, start = [], 0
    for flag, group in groupby(flags):
        end = start + sum(1 for _ in group)
        runs += [(start, end)] * bool(flag)
        start = end
    return runs


def near_duplicates(texts: dict[int, str]) -> dict[int, tuple[int, int]]:
    """Return each document's distinct shingle count and connected component id."""
    words_by_id = {
        doc_id: split_on_whitespace(lowered(text)) for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: set(sliding_windows(words, min(5, len(words)))) if words else set()
        for doc_id, words in words_by_id.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        ):
            min_label, max_label = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return {doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in texts}


def repeated_passages(
    texts: dict[int, str], window_size: int = 50
) -> dict[int, tuple[int, list, bytes]]:
    """Return each document's byte length, removed spans and remaining bytes after substring deduplication."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        windows, removal_mask = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ], bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                removal_mask[start : start + window_size] = b"\x01" * window_size
        seen.update(windows)
        result[doc_id] = (
            len(data),
            find_runs(removal_mask),
            bytes(
                b
                for b, is_removed in zip(data, removal_mask, strict=True)
                if not is_removed
            ),
        )
    return result


def contamination(
    texts: dict[int, str], items: Sequence[tuple], window_size: int = 10
) -> dict[int, tuple]:
    """Return each document's word count, matched word count, matched spans and matched benchmark item ids."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if words := extract_normalized_words(text):
            for window in sliding_windows(words, min(window_size, len(words))):
                item_ids_by_window[window].add(item_id)
    result = {}
    for doc_id, text in texts.items():
        words = extract_normalized_words(text)
        match_mask = [False] * len(words)
        matched_ids = set()
        for length in {len(window) for window in item_ids_by_window}:
            for start, window in enumerate(sliding_windows(words, length)):
                if window in item_ids_by_window:
                    match_mask[start : start + length] = [True] * length
                    matched_ids |= item_ids_by_window[window]
        result[doc_id] = (
            len(words),
            sum(match_mask),
            find_runs(match_mask),
            sorted(matched_ids - {None}),
        )
    return result


def remove_boilerplate(
    rows: Sequence[tuple], min_sites: int, keep_first: bool = False
) -> list[tuple]:
    """Return each row's id, text without boilerplate and number of removed lines."""
    sites_by_line = defaultdict(set)
    doc_ids_by_line = defaultdict(set)
    for doc_id, text, site in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            sites_by_line[line.strip(" \t\v\f\r")].add(site)
            doc_ids_by_line[line.strip(" \t\v\f\r")].add(doc_id)

    def should_keep_line(doc_id: int | None, line: str) -> bool:
        key = line.strip(" \t\v\f\r")
        return (
            doc_id is None
            or not key
            or len(sites_by_line[key]) < min_sites
            or keep_first
            and doc_id == min(doc_ids_by_line[key])
        )

    result = []
    for doc_id, text, _ in rows:
        retained_lines = [
            line for line in (text or "").split("\n") if should_keep_line(doc_id, line)
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                (text or "").count("\n") + 1 - len(retained_lines),
            )
        )
    return result


def base_statistics(text: str | None) -> tuple[int, int, int, int, int, bool]:
    words = split_on_whitespace(text or "")
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(sliding_windows(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    fails_rules = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        fails_rules,
    )


def find_phrase_positions(
    text: str | None, phrases: Sequence[tuple[str, str]]
) -> list[tuple[int, str]]:
    words = extract_normalized_words(text)
    return sorted(
        (start, label)
        for label, phrase in phrases
        for start, window in enumerate(sliding_windows(words, len(phrase.split())))
        if list(window) == phrase.split()
    )
