"""Extract article text from web pages by inferring each host's template and keeping the text in its main slots."""

from __future__ import annotations

import marshal
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import dropwhile, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)

from tidytally.llm.html_pages import CONTAINER_TAGS, HEADING_TAGS, Block, Element, Page
from tidytally.llm.page_templates import (
    deduce_template,
    fingerprint,
    occurrence_vectors,
)
from tidytally.llm.tables import staged, stage_and_count, workspace
from tidytally.operators.skew.joins import lookup_join

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"
_COHORT_BYTES = 8 << 20

# Minimum distinct pages to infer a template. Text on the article's own path needs twice as many to count as template.
_MIN_SUPPORT = 3
# Share of recurring text that makes a slot boilerplate, and share of link text that makes an element a menu.
_DOMINANT_SHARE = 0.8
# An element is more than a wrapper if its own paragraphs exceed this fraction of its top-scoring child's weight.
_SIGNIFICANT_SHARE = 0.2
# Score factor that boosts containers with a headline and penalizes record lists, such as comments.
_BIAS = 4
# Prose siblings of the top-scoring container are part of the article if they reach this fraction of its weight.
_CONTINUATION_RATIO = 1 / 3
_WRAPPER_TAGS = frozenset("div form section article table tr td".split())
# Maximum non-link characters in a menu, followed by the captions that mark the start of a boilerplate section.
_MAX_CAPTION_CHARS = 40
_CAPTION_TAGS = HEADING_TAGS - {"h1"}
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(?i)(?:\d+ |reader )?(?:comments?|responses|replies)(?: \(\d+\))?:?|leave a (?:comment|reply)"
    r"|advertisement|sponsored|related (?:articles|posts|stories)|share this"
)

# Host statistics: metric name -> values keyed by token, path or role. Host-level values use the root path as key.
_HostStats = defaultdict[str, Counter[int]]
_OUTLINES_SCHEMA = "cohort long, content long, source long, tokens array<long>, paths array<long>, tree binary"


def extract_main_text(pages: DataFrame, cohort_pages: int = 64) -> DataFrame:
    """Return ``page_id, url, text`` for every input row of ``page_id, url, html``.

    Each host's pages are hash-partitioned into cohorts of about ``cohort_pages`` (fewer for very large pages), so
    even a skewed host is spread over many tasks. Cohorts only affect parallelism: all counts are aggregated per
    host and joined back, so the result matches calling ``main_texts`` on all of the host's pages at once.
    Template text is dropped, and the article is the part of the remaining slots with the most variable text.
    Elements marked up as menus, headers, footers, sidebars, notices, adverts, forms or comments are always
    excluded. The article's blocks are decoded, whitespace-normalized and joined with spaces.

    A host with fewer than three distinct pages has no template, so its pages are scored independently. Pages are
    never truncated, and a null or empty ``html`` yields an empty text. Pages without a host are grouped as one
    host. Null ids and duplicate rows pass through, duplicate pages count once towards a template, ties go to the
    first candidate element, and an empty input returns no rows.
    """
    if cohort_pages < 1:
        raise ValueError("cohort_pages must be positive")
    host = xxhash64(lower(regexp_extract(coalesce("url", lit("")), _HOST_PATTERN, 1)))
    pages = pages.select(
        "page_id", "url", coalesce("html", lit("")).alias("html"), host.alias("host")
    )
    cohorts_needed = greatest(
        count("*") / cohort_pages, F.sum(octet_length("html")) / _COHORT_BYTES
    )
    hosts = pages.groupBy("host").agg(ceil(cohorts_needed).alias("n_cohorts"))
    large_hosts, n_large_hosts = stage_and_count(hosts.filter(col("n_cohorts") > 1))

    salt = pmod(xxhash64("page_id", "url"), coalesce("n_cohorts", lit(1)))
    salted_pages = lookup_join(pages, large_hosts, ["host"], "left", n_large_hosts)
    salted_pages = salted_pages.withColumn("cohort", xxhash64("host", salt)).drop(
        "n_cohorts"
    )
    schema = pages.select(
        "page_id", "url", lit(None).cast("string").alias("text")
    ).schema
    return (
        salted_pages.groupBy("cohort")
        .cogroup(_compute_host_stats(salted_pages).groupBy("cohort"))
        .applyInArrow(_extract_cohort, schema)
    )


def main_texts(sources: Iterable[str]) -> list[str]:
    """Return the main text of each HTML page, treating all pages as coming from one host."""
    sources = list(sources)
    pages = {
        source: _Outline.of(source)
        for source in sorted(set(sources), key=fingerprint, reverse=True)
    }
    distinct_pages = list({page.content: page for page in pages.values()}.values())
    host_stats = _HostStats(Counter)
    for count_fn, _ in _PASSES:
        host_stats.update(count_fn(distinct_pages, host_stats))
    return [_PageAnalysis(pages[source], host_stats).text() for source in sources]


def _compute_host_stats(salted_pages: DataFrame) -> DataFrame:
    """Return, for each cohort, the host-wide statistics for the keys that occur in its pages.

    The passes read outlines without text. Pages are deduplicated by content, keeping the smallest source hash.
    """
    with workspace(salted_pages.sparkSession) as keep:
        outlines = staged(
            salted_pages.select("cohort", "host", "html").mapInArrow(
                _outline_pages, _OUTLINES_SCHEMA
            )
        )
        first_page = F.min(struct("source", "cohort", "tokens", "tree")).alias("first")
        distinct_outlines = staged(
            outlines.groupBy("content").agg(first_page).select("content", "first.*")
        )

        # Tokens that occur on only one page do not affect the result, so they need not be joined back.
        token_stats = _run_aggregation_pass(distinct_outlines, None, *_PASSES[0])
        host_stats, n_stats = stage_and_count(
            token_stats.filter((col("support") > 1) | col("shortest").isNotNull())
        )
        keys = outlines.select(
            "cohort", explode(array_union("tokens", "paths")).alias("key")
        )
        cohort_keys = staged(
            lookup_join(
                keys, host_stats.select("key"), ["key"], "left_semi", n_stats
            ).distinct()
        )
        cohort_stats = lookup_join(cohort_keys, host_stats, ["key"], "inner", n_stats)
        for count_fn, agg_fns in _PASSES[1:]:
            host_stats, n_stats = stage_and_count(
                _run_aggregation_pass(
                    distinct_outlines, cohort_stats, count_fn, agg_fns
                )
            )
            cohort_stats = cohort_stats.unionByName(
                lookup_join(cohort_keys, host_stats, ["key"], "inner", n_stats),
                allowMissingColumns=True,
            )
        return keep(cohort_stats)


def _run_aggregation_pass(
    outlines: DataFrame,
    known: DataFrame | None,
    count_fn: Callable,
    agg_fns: dict[str, Callable],
) -> DataFrame:
    """Run ``count_fn`` on each cohort and aggregate its metrics by ``key``. ``known`` holds earlier passes' results."""
    schema = ", ".join(f"{name} long" for name in ["key", *agg_fns])

    def count_cohort(cohort: pa.Table, facts: pa.Table | None) -> pa.Table:
        rows = cohort.select(["content", "tokens", "tree"]).to_pylist()
        counts = count_fn(
            [_Outline.unpacked(**row) for row in rows], _read_host_stats(facts)
        )
        keys = list(set().union(*counts.values()))
        columns = {"key": keys} | {
            name: list(map(counts[name].get, keys)) for name in agg_fns
        }
        return pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )

    cohorts = outlines.groupBy("cohort")
    if known is None:
        partial_stats = cohorts.applyInArrow(
            lambda cohort: count_cohort(cohort, None), schema
        )
    else:
        partial_stats = cohorts.cogroup(known.groupBy("cohort")).applyInArrow(
            count_cohort, schema
        )
    return partial_stats.groupBy("key").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items())
    )


def _read_host_stats(table: pa.Table | None) -> _HostStats:
    host_stats = _HostStats(Counter)
    columns = {} if table is None else table.to_pydict()
    for name in columns.keys() - {"cohort", "key"}:
        pairs = zip(columns["key"], columns[name], strict=True)
        host_stats[name] = Counter(
            {key: value for key, value in pairs if value is not None}
        )
    return host_stats


def _iter_page_sources(pages: pa.Table | pa.RecordBatch) -> Iterator[tuple[str, int]]:
    """Yield the decoded HTML and host hash of each page."""
    for source, host in zip(
        pages["html"].cast(pa.large_binary()).to_pylist(),
        pages["host"].to_pylist(),
        strict=True,
    ):
        yield source.decode(errors="replace"), host


def _outline_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        rows = [
            {
                "cohort": cohort,
                "source": fingerprint(source),
                **_Outline.of(source, host).packed(),
            }
            for cohort, (source, host) in zip(
                batch["cohort"].to_pylist(), _iter_page_sources(batch), strict=True
            )
        ]
        yield pa.RecordBatch.from_pylist(rows).select(
            ["cohort", "content", "source", "tokens", "paths", "tree"]
        )


def _extract_cohort(cohort: pa.Table, known: pa.Table) -> pa.Table:
    host_stats = _read_host_stats(known)
    texts = [
        _PageAnalysis(_Outline.of(source, host), host_stats).text()
        for source, host in _iter_page_sources(cohort)
    ]
    return cohort.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )


class _Outline(NamedTuple):
    """A page's elements, tokens and non-boilerplate blocks. Pages with the same ``content`` hash are duplicates."""

    content: int
    elements: list[Element]
    blocks: list[Block]
    tokens: list[int]

    @classmethod
    def of(cls, source: str, host: int = 0) -> _Outline:
        blocks = _exclude_boilerplate(page := Page(source, host))
        return cls(
            fingerprint(host, *(block.text for block in blocks)),
            page.elements,
            blocks,
            page.tokens,
        )

    def packed(self) -> dict[str, object]:
        """Serialize the outline to column values, omitting the block text."""
        indices = {element: index for index, element in enumerate(self.elements)}
        element_rows = [
            (indices[element.parent], element.tag, element.name, element.is_article)
            for element in self.elements[1:]
        ]
        tree = marshal.dumps(
            (
                element_rows,
                [(indices[block.element], *block[2:]) for block in self.blocks],
            )
        )
        paths = list(dict.fromkeys(element.path for element in self.elements))
        return {
            "content": self.content,
            "tokens": self.tokens,
            "paths": paths,
            "tree": tree,
        }

    @classmethod
    def unpacked(cls, content: int, tokens: list[int], tree: bytes) -> _Outline:
        (element_rows, block_rows), elements = marshal.loads(tree), [
            Element("body", "", None, tokens[0])
        ]
        for parent_index, tag, name, is_article in element_rows:
            elements.append(Element(tag, name, elements[parent_index]))
            elements[-1].is_article = is_article
        return cls(
            content,
            elements,
            [Block(elements[index], "", *fields) for index, *fields in block_rows],
            tokens,
        )

    @property
    def host(self) -> int:
        return self.elements[0].path

    def series(self) -> Iterator[tuple[int, int]]:
        """Yield ``(path, size)`` for each group of siblings that share a path."""
        yield self.host, 1
        for element in self.elements:
            yield from element.kinds.items()


def _count_tokens(pages: Sequence[_Outline], facts: _HostStats) -> _HostStats:
    """Compute occurrence vectors, page counts per block, and the min and max sibling group size per path."""
    counts = _HostStats(Counter)
    counts["support"], counts["signature"] = occurrence_vectors(
        (page.content, page.tokens) for page in pages
    )
    counts["n_pages"].update(
        token for page in pages for token in {block.token for block in page.blocks}
    )
    for path, size in sorted({pair for page in pages for pair in page.series()}):
        counts["shortest"].setdefault(path, size)
        counts["longest"][path] = size
    return counts


def _count_slots(pages: Sequence[_Outline], facts: _HostStats) -> _HostStats:
    """Record the token classes valid on these pages, their order, and how much text per path recurs on the host."""
    counts = _HostStats(Counter)
    page_tokens = [page.tokens for page in pages]
    support = facts["support"]
    n_pages = facts["n_pages"]
    counts["fixed"] = Counter(
        {
            token: 0
            for token in set().union(*page_tokens)
            if support[token] >= _MIN_SUPPORT
        }
    )
    for token_class in deduce_template(
        page_tokens, _MIN_SUPPORT, (support, facts["signature"])
    ):
        order_hash = fingerprint(*token_class.tokens)
        for token in token_class.tokens:
            counts["fixed"][token] = token_class.support
            counts["lowest_order"][token] = counts["highest_order"][token] = order_hash
    for path, size in {pair for page in pages for pair in page.series()}:
        if facts["shortest"][path] < size < facts["longest"][path]:
            counts["has_third_size"][path] = 1
    total_chars = counts["chars"]
    recurring_chars = counts["recurring"]
    for page in pages:
        nonrecurring_chars = Counter()
        for block in page.blocks:
            total_chars[block.element.path] += block.n_chars
            (recurring_chars if n_pages[block.token] > 1 else nonrecurring_chars)[
                block.element.path
            ] += block.n_chars
        for path, _ in nonrecurring_chars.most_common(1):
            counts["leads"][path] += 1
            counts["all_leads"][page.host] += 1
    return counts


def _count_weights(pages: Sequence[_Outline], facts: _HostStats) -> _HostStats:
    """Sum content weight per element role, and count the pages where each block is part of a duplicated article."""
    role_weights, copied_counts = Counter(), Counter()
    for page in pages:
        analysis = _PageAnalysis(page, facts)
        copied_counts.update(analysis.copied_tokens())
        for element, weight in analysis.weights.items():
            role_weights[element.role] += weight
    return _HostStats(Counter, weight=role_weights, copied=copied_counts)


# Pairs of counting function and cross-cohort aggregate per metric. Each pass needs the earlier passes' merged results.
_PASSES = [
    (
        _count_tokens,
        dict(
            support=F.sum,
            signature=bit_xor,
            n_pages=F.sum,
            shortest=F.min,
            longest=F.max,
        ),
    ),
    (
        _count_slots,
        dict(fixed=F.min, lowest_order=F.min, highest_order=F.max, has_third_size=F.max)
        | dict(chars=F.sum, recurring=F.sum, leads=F.sum, all_leads=F.sum),
    ),
    (_count_weights, dict(weight=F.sum, copied=F.sum)),
]


class _PageAnalysis:
    """A page's content blocks and element weights (non-link character counts), derived from its host's statistics."""

    def __init__(self, page: _Outline, facts: _HostStats) -> None:
        self._page, self._facts = page, facts
        self._data = _exclude_menus(page, list(filter(self._is_data, page.blocks)))
        self.weights = _sum_by_element(page, self._data, _count_non_link_chars)

    def text(self) -> str:
        """Return the content text of the page's main elements, including any preceding headline."""
        main_elements = _descendants(self._page, self._main_elements().__contains__)
        blocks = self._data
        end = max(
            (
                position
                for position, block in enumerate(blocks, 1)
                if block.element in main_elements
            ),
            default=len(blocks),
        )
        return " ".join(
            block.text
            for block in blocks[:end]
            if block.element in main_elements or block.element.tag == "h1"
        )

    def copied_tokens(self) -> set[int]:
        """Return the tokens of the blocks that recur with this page's article, if the article is duplicated.

        An article is duplicated if most of its paragraph text recurs, while most of the host's does not. Versions
        of one article form an equivalence class just like a template, and a large host may have many of them.
        """
        host_stats, signatures, net_recurring_chars = self._facts, set(), 0
        for block in self._page.blocks:
            path = block.element.path
            if (
                self._leads(path)
                and 2 * host_stats["recurring"][path] <= host_stats["chars"][path]
            ):
                is_recurring = host_stats["n_pages"][block.token] > 1
                net_recurring_chars += block.n_chars if is_recurring else -block.n_chars
                if is_recurring:
                    signatures.add(host_stats["signature"][block.token])
        return {
            b.token
            for b in self._page.blocks
            if net_recurring_chars > 0
            and host_stats["signature"][b.token] in signatures
        }

    def _leads(self, path: int) -> bool:
        """Return whether the path has the most non-recurring text on a significant share of the host's pages."""
        return (
            self._facts["leads"][path]
            >= _SIGNIFICANT_SHARE * self._facts["all_leads"][self._page.host]
        )

    def _support(self, token: int) -> int:
        """Return the support of the token's equivalence class, or 0 if the token is not part of the template."""
        host_stats = self._facts
        return (
            host_stats["fixed"][token]
            if host_stats["lowest_order"].get(token)
            == host_stats["highest_order"].get(token)
            else 0
        )

    def _has_fixed_role(self, element: Element) -> bool:
        has_constant_size = (
            self._facts["shortest"][element.path]
            == self._facts["longest"][element.path]
        )
        return has_constant_size and self._support(element.role) > 0

    def _is_data(self, block: Block) -> bool:
        """Return whether the block is content, rather than template text or part of a slot of mostly recurring text."""
        if block.element.tag == "h1" and block.element.parent.is_article:
            return True
        host_stats = self._facts
        host = self._page.host
        path = block.element.path
        support = self._support(block.token)
        total_chars = host_stats["chars"][path]
        recurring_chars = host_stats["recurring"][path]
        if 2 * host_stats["copied"].get(block.token, 0) > host_stats["n_pages"].get(
            block.token, 1
        ):
            return True
        if self._leads(path):
            return support < 2 * _MIN_SUPPORT or 2 * recurring_chars > total_chars
        return not support and (
            host_stats["support"][host] < _MIN_SUPPORT
            or recurring_chars < _DOMINANT_SHARE * total_chars
        )

    def _main_elements(self) -> set[Element]:
        """Select the top-scoring article element, falling back to the innermost container that outscores its siblings.

        Siblings with the same kind of paragraphs, such as an introduction or a continuation, are included.
        """
        page, page_weights = self._page, self.weights
        headline_counts = _sum_by_element(
            page, self._data, lambda block: block.element.tag == "h1"
        )

        def get_weight(element: Element) -> float:
            """Return the host-wide mean weight for a container with a fixed role, otherwise the weight on this page."""
            if element.tag in CONTAINER_TAGS and self._has_fixed_role(element):
                return self._facts["weight"][element.role] / self._support(element.role)
            return page_weights[element]

        def score(element: Element) -> float:
            return (
                get_weight(element)
                * (_BIAS if headline_counts[element] else 1)
                / (_BIAS if _is_record_list(element) else 1)
            )

        def is_prose(element: Element) -> bool:
            prose_weight = sum(
                page_weights[child]
                for child in element.children
                if child.tag not in CONTAINER_TAGS
            )
            return (
                element.tag in ("div", "section")
                and prose_weight >= _DOMINANT_SHARE * page_weights[element]
            )

        element = page.elements[0]
        article = max(
            (
                candidate
                for candidate in page.elements
                if candidate.is_article and page_weights[candidate]
            ),
            key=score,
            default=None,
        )
        if article and (
            headline_counts[article]
            or score(article) >= _SIGNIFICANT_SHARE * sum(map(score, element.children))
        ):
            return {article}
        selected: set[Element] = set()
        while best := max(
            (child for child in element.children if self._may_enter(child)),
            key=score,
            default=None,
        ):
            direct_weight = page_weights[element] - sum(
                page_weights[child] for child in element.children
            )
            paragraph_weight = direct_weight + sum(
                page_weights[child] for child in element.children if child.tag == "p"
            )
            lacks_majority = 2 * score(best) <= direct_weight + sum(
                map(score, element.children)
            )
            if (
                lacks_majority
                or element.parent
                and paragraph_weight > _SIGNIFICANT_SHARE * page_weights[best]
            ):
                break
            if is_prose(best):
                preceding_siblings = takewhile(
                    lambda child: child is not best, element.children
                )
                selected.update(
                    filter(
                        is_prose,
                        dropwhile(
                            lambda child: not headline_counts[child], preceding_siblings
                        ),
                    )
                )
                selected.update(
                    child
                    for child in element.children
                    if is_prose(child)
                    and get_weight(child) >= _CONTINUATION_RATIO * get_weight(best)
                )
            element = best
        return selected | {element}

    def _may_enter(self, element: Element) -> bool:
        """Return whether the element could contain a whole article, rather than one of its paragraphs or sections."""
        if element.tag not in CONTAINER_TAGS or element.parent.kinds[element.path] == 1:
            return element.tag in CONTAINER_TAGS
        if (
            self._has_fixed_role(element)
            and not element.name
            and element.tag != "section"
        ):
            return True
        has_variable_size = self._facts["has_third_size"][element.path]
        is_section = (
            element.name
            or element.tag == "section"
            or element.parent.parent
            and has_variable_size
        )
        return bool(element.children) and not is_section


def _count_non_link_chars(block: Block) -> int:
    return block.n_chars - block.link_chars


def _sum_by_element(
    page: Page | _Outline, blocks: Iterable[Block], metric_fn: Callable[[Block], int]
) -> Counter[Element]:
    """Sum ``metric_fn`` over the given blocks in each element's subtree."""
    totals: Counter[Element] = Counter()
    for block in blocks:
        totals[block.element] += metric_fn(block)
    for element in page.elements[:0:-1]:
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


def _descendants(
    page: Page | _Outline, predicate: Callable[[Element], bool]
) -> set[Element]:
    """Return the elements that match ``predicate`` and all their descendants."""
    matched: set[Element] = set()
    for element in page.elements:
        if element.parent in matched or predicate(element):
            matched.add(element)
    return matched


def _exclude_boilerplate(page: Page) -> list[Block]:
    """Return the blocks outside any section that its markup or caption identifies as boilerplate.

    An article's headline is kept even if it is inside the article's own header.
    """
    wrappers = _find_content_wrappers(page)
    captions = [
        block.element
        for block in page.blocks
        if _BOILERPLATE_CAPTION_PATTERN.fullmatch(block.text)
    ]
    captioned = {
        caption.parent
        for caption in captions
        if caption.tag in _CAPTION_TAGS and caption.parent.children[0] is caption
    }

    def is_boilerplate(element: Element) -> bool:
        is_captioned = element in captioned and element.tag in ("div", "section")
        return (element.is_furniture or is_captioned) and element not in wrappers

    boilerplate = _descendants(page, is_boilerplate)
    if headlines := {element for element in boilerplate if element.tag == "h1"}:
        article_elements = _descendants(page, lambda element: element.is_article)
        article_headers = {
            element
            for element in article_elements
            if element.tag == "header" or "header" in element.name
        }
        boilerplate -= headlines - _descendants(
            page,
            lambda element: is_boilerplate(element) and element not in article_headers,
        )
    return [block for block in page.blocks if block.element not in boilerplate]


def _find_content_wrappers(page: Page) -> set[Element]:
    """Find the elements that wrap the content, which are not boilerplate even with a class like ``sidebar-left``.

    These are ``main`` and any wrapper with most of the text that contains the headline, ``main`` or the first article.
    Reader comments can be articles too, so an element named as a comment must be an article containing the headline.
    """
    char_counts = _sum_by_element(page, page.blocks, _count_non_link_chars)
    wrappers = set()
    for tag in ("h1", "main", "article"):
        ancestor = next(
            (element for element in page.elements if element.tag == tag), None
        )
        while ancestor:
            has_most_text = 2 * char_counts[ancestor] > char_counts[page.elements[0]]
            is_comment = "comment" in ancestor.name and not (
                tag == "h1" and ancestor.is_article
            )
            if (
                ancestor.tag == "main"
                or has_most_text
                and ancestor.tag in _WRAPPER_TAGS
                and not is_comment
            ):
                wrappers.add(ancestor)
            ancestor = ancestor.parent
    return wrappers


def _exclude_menus(page: _Outline, blocks: Sequence[Block]) -> list[Block]:
    """Filter out blocks in menus (elements with several links and little other text), except link-free paragraphs."""
    n_links = _sum_by_element(page, blocks, lambda block: block.n_links)
    if n_links[page.elements[0]] < 2:
        return list(blocks)
    link_chars = _sum_by_element(page, blocks, lambda block: block.link_chars)
    total_chars = _sum_by_element(page, blocks, _length_without_separators)

    def is_menu(element: Element) -> bool:
        non_link_chars = total_chars[element] - link_chars[element]
        return n_links[element] > 1 and non_link_chars <= min(
            _MAX_CAPTION_CHARS, (1 - _DOMINANT_SHARE) * total_chars[element]
        )

    menus = _descendants(page, is_menu)
    return [
        block
        for block in blocks
        if block.element not in menus or not block.n_links and block.element.tag == "p"
    ]


def _length_without_separators(block: Block) -> int:
    """Estimate a block's length excluding the separators between menu links."""
    return max(block.link_chars, block.n_chars - 3 * block.n_links)


def _is_record_list(element: Element) -> bool:
    """Return whether the element has no paragraphs and repeats a group of blocks that does not start with a heading."""

    def is_record(child: Element) -> bool:
        return (
            element.kinds[child.path] > 1
            and len(child.children) > 1
            and child.children[0].tag not in ("h2", "h3")
        )

    return any(map(is_record, element.children)) and not any(
        child.tag == "p" for child in element.children
    )
