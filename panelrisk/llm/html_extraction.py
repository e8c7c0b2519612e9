"""Extract the main text of web pages with a two-pass block classifier (after Pomikálek, 2011).

The first pass classifies blocks by length, stop-word density and link density. In the second, short
and ambiguous blocks take the label of their nearest classified neighbours. Semantic markup is
trusted where present: menus, adverts, forms and comments are dropped regardless of content, and the
boundaries of a declared article count as good neighbours. An element whose name only hints at
boilerplate is checked against the text it contains.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import Enum, auto
from itertools import groupby, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import map_texts
from panelrisk.llm.html_blocks import UNMARKED, Block, parse_blocks
from panelrisk.llm.stop_words import STOP_WORDS

# Comment section headings in English, German, French and Spanish, with an optional count.
_COMMENTS_WORD = re.compile(
    r"comments|kommentare|commentaires|comentarios", re.IGNORECASE
)
_COMMENTS_HEADING = re.compile(
    rf"(?:\d+ )?(?:reader |user )?(?:{_COMMENTS_WORD.pattern})(?: \(\d+\))?"
    r"|\d+ (?:comment|replies|reply|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_SENTENCE_ENDS = tuple(".!?…。")


class Label(Enum):
    """First-pass block label. `NEARLY_GOOD` and `SHORT` are resolved in the second pass."""

    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification."""

    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.08
    high_stop_density: float = 0.16
    max_link_density: float = 0.35
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS

    def labels(self, blocks: list[Block]) -> list[Label]:
        """Run the first pass, ignoring stop words if the page appears to be in another language."""
        densities = list(map(self._stop_density, blocks))
        sizes = [(len(b.text), d) for b, d in zip(blocks, densities) if d is not None]
        matching_chars = sum(
            size for size, density in sizes if density >= self.high_stop_density
        )
        if 4 * matching_chars < sum(size for size, _ in sizes):
            densities = [self.high_stop_density] * len(blocks)
        return list(map(self._label, blocks, densities))

    def _stop_density(self, block: Block) -> float | None:
        if block.furniture or len(block.text) < self.short_chars:
            return None
        words = block.text.lower().split()
        return sum(map(self.stop_words.__contains__, words)) / len(words)

    def _label(self, block: Block, density: float | None) -> Label:
        if block.furniture:
            return Label.BAD
        declared = block.region != UNMARKED
        link_threshold = (
            self.max_article_link_density if declared else self.max_link_density
        )
        is_article_text = declared and (block.heading or block.tag == "p")
        if block.link_density > link_threshold and not is_article_text:
            return Label.BAD
        if "©" in block.text and len(block.text) < self.long_chars and not declared:
            return Label.BAD
        if len(block.text) < self.short_chars:
            return Label.SHORT
        if density >= self.high_stop_density and len(block.text) >= self.long_chars:
            return Label.GOOD
        return (
            Label.NEARLY_GOOD
            if declared or density >= self.low_stop_density
            else Label.BAD
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return each page's `page_id`, `url` and main `text`, extracted from its full `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null, empty or textless markup yields an empty string, and malformed markup is
    parsed on a best-effort basis. Pages are processed independently, so null ids, null URLs and
    duplicate rows are preserved. Other columns are ignored, and empty input yields empty output.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[extract_page_text(html, rules) for html in html_batch.to_pylist()]]

    html_df = pages.select("page_id", "url", F.col("html").alias("text"))
    return map_texts(html_df, ["page_id", "url"], extract_batch, "text string")


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text of a single page."""
    blocks = _mark_bylines(_mark_teasers(_mark_comments(parse_blocks(html))), rules)
    labels = rules.labels(blocks)
    _resolve_boilerplate_hints(blocks, labels, rules)
    region = _find_main_region(blocks, labels)
    if region != UNMARKED:
        in_region = [
            i for i, b in enumerate(blocks) if b.region >= region and not b.furniture
        ]
        blocks, labels = [blocks[i] for i in in_region], [labels[i] for i in in_region]
    keep = _classify_by_context(blocks, labels, declared=region != UNMARKED)
    return "\n\n".join(
        block.text for block, is_main in zip(blocks, keep, strict=True) if is_main
    )


def _mark_comments(blocks: list[Block]) -> list[Block]:
    """Mark a heading such as "3 comments", and its section, as boilerplate.

    The section is the element the heading opens, or else its following siblings up to a heading of
    the same or a higher level. A bare "Comments" may also be an article subheading, so it only
    counts when it opens an element.
    """
    marked, outer_depth, heading_tag = [], None, ""
    for block, next_block in zip_longest(blocks, blocks[1:]):
        if outer_depth is not None:
            ends_section = (
                block.heading
                and block.tag <= heading_tag
                and block.depth == outer_depth + 2
            )
            outer_depth = (
                None if block.fork <= outer_depth or ends_section else outer_depth
            )
        is_candidate = (
            outer_depth is None
            and marked
            and next_block
            and block.heading
            and block.tag != "h1"
        )
        if is_candidate and _COMMENTS_HEADING.fullmatch(block.text):
            if next_block.fork > block.fork:
                outer_depth, heading_tag = block.fork, ""
            elif not _COMMENTS_WORD.fullmatch(block.text):
                outer_depth = block.depth - 2
                heading_tag = block.tag
        marked.append(block if outer_depth is None else replace(block, furniture=True))
    return marked


def _mark_bylines(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Mark article header blocks as boilerplate, except for headings and the lead paragraph."""

    def is_byline(block: Block) -> bool:
        is_prose = len(block.text) >= rules.short_chars or block.text.endswith(
            _SENTENCE_ENDS
        )
        return not (block.heading or is_prose)

    return [
        replace(b, furniture=True) if b.lead and is_byline(b) else b for b in blocks
    ]


def _resolve_boilerplate_hints(
    blocks: list[Block], labels: list[Label], rules: BlockRules
) -> None:
    """Reclassify, in place, the elements whose names hint at boilerplate.

    An element looks like article content if it has few links and has a content hint, a heading or a
    good paragraph. It keeps its labels inside a declared article, and is classified by its
    neighbours elsewhere. All other hinted elements are boilerplate. The hint is ignored if a
    content-like element has more prose than all unhinted elements combined.
    """

    def count_prose_chars(indices: Iterable[int]) -> int:
        prose_indices = (
            i for i in indices if labels[i] in (Label.GOOD, Label.NEARLY_GOOD)
        )
        return sum(len(blocks[i].text) for i in prose_indices)

    hinted_elements = defaultdict(list)
    total_chars = count_prose_chars(range(len(blocks)))
    for index, block in enumerate(blocks):
        if block.suspect and not block.furniture:
            hinted_elements[block.suspect].append(index)
    unhinted_chars = total_chars - sum(map(count_prose_chars, hinted_elements.values()))
    for indices in hinted_elements.values():
        group = [blocks[index] for index in indices]
        link_density = sum(len(b.text) * b.link_density for b in group) / sum(
            len(b.text) for b in group
        )
        is_content_like = group[0].claims_text or any(block.heading for block in group)
        is_content_like |= any(
            blocks[i].tag == "p" and labels[i] is Label.GOOD for i in indices
        )
        if is_content_like and count_prose_chars(indices) > unhinted_chars:
            continue
        for index in indices:
            if link_density > rules.max_link_density or not is_content_like:
                blocks[index], labels[index] = (
                    replace(blocks[index], furniture=True),
                    Label.BAD,
                )
            elif blocks[index].region == UNMARKED and labels[index] is not Label.BAD:
                labels[index] = Label.SHORT


def _mark_teasers(blocks: list[Block]) -> list[Block]:
    """Mark articles that start with a linked heading as boilerplate if a much longer one exists."""
    sizes, first_blocks = Counter(), {}
    for block in blocks:
        if block.article and not block.furniture:
            sizes[block.article] += len(block.text)
            first_blocks.setdefault(block.article, block)
    max_size = max(sizes.values(), default=0)
    linked_headings = (
        b for b in first_blocks.values() if b.heading and b.link_density > 0.5
    )
    teasers = {b.article for b in linked_headings if 2 * sizes[b.article] < max_size}
    return [replace(b, furniture=True) if b.article in teasers else b for b in blocks]


def _find_main_region(blocks: list[Block], labels: list[Label]) -> int:
    """Return the most explicitly declared region with enough text to be more than a teaser."""
    sizes = [
        (b.region, len(b.text))
        for b, label in zip(blocks, labels)
        if label is not Label.BAD
    ]
    good_chars = sum(
        len(block.text) for block, label in zip(blocks, labels) if label is Label.GOOD
    )
    for region in sorted({region for region, _ in sizes}, reverse=True):
        if (
            5 * sum(size for block_region, size in sizes if block_region >= region)
            >= good_chars
        ):
            return region
    return UNMARKED


def _classify_by_context(
    blocks: list[Block], labels: list[Label], declared: bool
) -> list[bool]:
    """Run the second pass and return whether each block is main text."""
    keep = [label is Label.GOOD for label in labels]
    if not declared and not any(
        keep
    ):  # Fall back to nearly good blocks if none are good
        labels = [
            Label.GOOD if label is Label.NEARLY_GOOD else label for label in labels
        ]
        keep = [label is Label.GOOD for label in labels]

    runs = groupby(range(len(blocks)), lambda i: labels[i] in (Label.GOOD, Label.BAD))
    for run in (list(run) for is_classified, run in runs if not is_classified):
        start, end = run[0], run[-1] + 1
        good_before = keep[start - 1] if start else declared
        good_after = keep[end] if end < len(blocks) else declared
        if good_before == good_after:
            keep[start:end] = [good_before] * len(run)
        else:
            boundary = _find_content_boundary(blocks, start, end, good_before, declared)
            keep[start:end] = [good_before if i < boundary else good_after for i in run]
        for i in run:
            keep[i] |= declared and labels[i] is Label.NEARLY_GOOD
        if (
            blocks[end - 1].heading and not good_after
        ):  # A heading belongs to the block after it
            keep[end - 1] = False
    return keep


def _find_content_boundary(
    blocks: list[Block], start: int, end: int, good_before: bool, declared: bool
) -> int:
    """Return the index at which to split a run between a good and a bad neighbour.

    The split falls where adjacent blocks have the shallowest common ancestor. Blocks between tied
    split points go to the good side if they are the good block's siblings, and to the bad side
    otherwise. In a declared article, the whole run goes to the good side. The page boundary is
    treated as a split between the good block and a sibling.
    """
    splits = range(end, start - 1, -1) if good_before else range(start, end + 1)
    if declared:
        return splits[0]
    parent_depth = blocks[start - 1 if good_before else end].depth - 1
    depths = {
        i: blocks[i].fork if 0 < i < len(blocks) else parent_depth for i in splits
    }
    return min(
        splits if min(depths.values()) >= parent_depth else reversed(splits),
        key=depths.get,
    )
