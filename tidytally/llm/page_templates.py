"""Infer a site's page template from token equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens generated by the same part of a template occur equally often on every page, so tokens are grouped by their
*occurrence vector*, their count on each page. A class is valid if its tokens always appear in the same order and
its spans are nested with or disjoint from those of every other class. The valid classes nest to form the
template, and anything in the gaps between their tokens is page content.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping, Sequence
from hashlib import blake2b
from typing import NamedTuple


class TokenClass(NamedTuple):
    """An equivalence class: the ordered tokens sharing an occurrence vector, and the number of pages they occur on."""

    tokens: tuple[Hashable, ...]
    support: int


def fingerprint(*parts: object) -> int:
    """Return a signed 64-bit hash that is stable across processes."""
    payload = "\n".join(map(str, parts)).encode(errors="surrogatepass")
    return int.from_bytes(blake2b(payload, digest_size=8).digest(), "big", signed=True)


def occurrence_vectors(
    pages: Iterable[tuple[int, Sequence[Hashable]]],
) -> tuple[Counter, Counter]:
    """Return each token's support and occurrence vector signature, given ``(page_id, tokens)`` pairs with unique ids.

    Results for disjoint sets of pages can be merged in any order: sum the supports and XOR the signatures.
    """
    supports, signatures = Counter(), Counter()
    for page_id, tokens in pages:
        counts = Counter(tokens)
        hash_by_count = {
            count: fingerprint(page_id, count) for count in set(counts.values())
        }
        supports.update(counts.keys())
        for token, count in counts.items():
            signatures[token] ^= hash_by_count[count]
    return supports, signatures


def deduce_template(
    pages: Sequence[Sequence[Hashable]],
    min_support: int,
    vectors: tuple[Mapping, Mapping] | None = None,
) -> list[TokenClass]:
    """Return the ordered, properly nested multi-token classes that occur on at least ``min_support`` pages.

    If the pages are a subset of a site, ``vectors`` may be the whole site's ``occurrence_vectors``. Classes are
    validated per page, so a class is valid site-wide if every subset containing it returns it in the same order.
    """
    supports, signatures = vectors or occurrence_vectors(enumerate(pages))
    frequent_tokens = {
        token for token, support in supports.items() if support >= min_support
    }
    classes_by_signature = {}
    invalid_signatures = set()
    for tokens in dict.fromkeys(
        tuple(filter(frequent_tokens.__contains__, tokens)) for tokens in pages
    ):
        tokens_by_signature = defaultdict(list)
        token_positions = {}
        for token in tokens:
            tokens_by_signature[signatures[token]].append(token)
        for signature, occurrences in tokens_by_signature.items():
            order = list(dict.fromkeys(occurrences))
            token_class = TokenClass(tuple(order), supports[occurrences[0]])
            repeats_in_order = len(order) > 1 and occurrences == order * (
                len(occurrences) // len(order)
            )
            if repeats_in_order:
                token_positions.update(
                    (token, (token_class, index)) for index, token in enumerate(order)
                )
            if (
                not repeats_in_order
                or classes_by_signature.setdefault(signature, token_class)
                != token_class
            ):
                invalid_signatures.add(signature)
        while invalid_class := _find_first_invalid_class(tokens, token_positions):
            invalid_signatures.add(signatures[invalid_class.tokens[0]])
            for token in invalid_class.tokens:
                del token_positions[token]
    return [
        token_class
        for signature, token_class in classes_by_signature.items()
        if signature not in invalid_signatures
    ]


def _find_first_invalid_class(
    tokens: Sequence[Hashable], token_positions: dict[Hashable, tuple[TokenClass, int]]
) -> TokenClass | None:
    """Find a page's first nesting conflict, if any, and return the class with lower support, then fewer tokens."""
    open_spans: list[tuple[TokenClass, int]] = []
    for token_class, index in filter(None, map(token_positions.get, tokens)):
        if index:
            innermost_class, expected_index = (
                open_spans.pop() if open_spans else (token_class, 0)
            )
            if innermost_class is not token_class or expected_index != index:
                return min(
                    innermost_class,
                    token_class,
                    key=lambda candidate: (candidate.support, len(candidate.tokens)),
                )
        if index + 1 < len(token_class.tokens):
            open_spans.append((token_class, index + 1))
    return None
