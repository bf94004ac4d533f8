"""Main text extraction from web pages using two-pass block classification.

The first pass classifies each block independently by link density, length and stop-word density.
Prose is long, with many stop words and few links; menus and notices are the opposite. The second
pass labels the undecided blocks from their nearest classified neighbors.

Markup is also used. Reader comments and cookie notices look like prose, so blocks marked up as
boilerplate are labeled bad regardless of their text. The boundaries of a declared article count as
good neighbors, which preserves its headline and a short last line.
"""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import Column

from rowtide.llm.batches import Ragged, make_text_udf
from rowtide.llm.html_blocks import MAX_NESTING, Block, Region, parse_blocks
from rowtide.llm.stop_words import ALL_STOP_WORDS

_WORD_STRIP_CHARS = string.punctuation + "«»„“”‘’¿¡…"
# Full stops and commas in Chinese, Japanese, Arabic and Indic scripts are a proxy for stop words.
_CLAUSE_MARKS = re.compile("[。，、！？،؛؟।]")
# Matches comment section headings in the languages covered by the stop-word lists.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*(reader |leave a )?"
    r"(comments?|repl(y|ies)|kommentare?|commentaires?|coment[aá]rios?"
    r"|commenti|reacties|комментарии)"
    r"[\d\W]*",
    re.IGNORECASE,
)
# Weight multiplier for text directly below a headline, so that a long comment does not outweigh it.
_WEIGHT_UNDER_HEADLINE = 4


class Label(Enum):
    BAD = auto()
    SHORT = auto()
    NEAR_GOOD = auto()
    GOOD = auto()


@dataclass(frozen=True)
class BlockRules:
    """First-pass classification thresholds. Lengths are in characters; densities are ratios."""

    max_link_density: float = 0.5
    short_length: int = 70
    long_length: int = 180
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    stop_words: frozenset[str] = ALL_STOP_WORDS

    def stop_density(self, text: str) -> float:
        words = text.lower().split()
        n_stop_words = sum(
            word.strip(_WORD_STRIP_CHARS) in self.stop_words for word in words
        )
        n_clause_marks = 0 if text.isascii() else len(_CLAUSE_MARKS.findall(text))
        return (n_stop_words + 3 * n_clause_marks) / len(words)

    def judge(self, block: Block) -> Label:
        """Classify a block without context. ``SHORT`` means there is too little evidence."""
        if block.link_density > self.max_link_density:
            return Label.BAD
        if len(block.text) < self.short_length or block.heading:
            return Label.SHORT
        density = self.stop_density(block.text)
        if density < self.low_stop_density:
            return Label.SHORT
        is_confident = (
            len(block.text) >= self.long_length and density >= self.high_stop_density
        )
        return Label.GOOD if is_confident else Label.NEAR_GOOD


def _enclosing_regions(region: Region | None) -> list[Region]:
    regions = []
    while region and len(regions) < MAX_NESTING:
        regions.append(region)
        region = region.outer
    return regions


def _non_link_text_length(blocks: Sequence[Block]) -> float:
    return sum(len(block.text) * (1 - block.link_density) for block in blocks)


def _has_headline(blocks: Sequence[Block]) -> bool:
    return any(block.heading == 1 for block in blocks)


def _flag_boilerplate(blocks: Sequence[Block]) -> list[bool]:
    """Flag blocks inside boilerplate regions, ignoring regions that only wrap the page.

    Some sites put everything in a form, or in an element with a class such as ``sidebar-layout``.
    A region is a wrapper if it contains the main element, or if it contains most of the page's
    text and is either a form or includes the headline.
    """
    blocks_by_region = defaultdict(list)
    wrappers = set()
    for block in blocks:
        for region in _enclosing_regions(block.furniture):
            blocks_by_region[region].append(block)
    length_threshold = 0.6 * _non_link_text_length(blocks)
    for region, members in blocks_by_region.items():
        is_candidate = region.name == "form" or _has_headline(members)
        if (
            region.holds_main
            or is_candidate
            and _non_link_text_length(members) > length_threshold
        ):
            wrappers.update(_enclosing_regions(region))
    return [
        not wrappers.issuperset(_enclosing_regions(block.furniture)) for block in blocks
    ]


def _drop_comments_section(blocks: list[Block]) -> list[Block]:
    """Remove reader comment sections, identified by their headings."""
    filtered, comments_level = [], 0
    for block in blocks:
        if 0 < block.heading <= comments_level:
            comments_level = 0
        if (
            not comments_level
            and block.heading > 1
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            comments_level = 0 if block.furniture else block.heading
        if not comments_level:
            filtered.append(block)
    return filtered


def _find_declared_article(blocks: Sequence[Block]) -> tuple[str | None, list[Block]]:
    """Return the name and blocks of the primary article, main or content element, in that order.

    An element must have a headline or a large enough share of the text, which excludes teasers.
    """
    blocks_by_region = defaultdict(list)
    for block in blocks:
        for region in _enclosing_regions(block.content):
            blocks_by_region[region].append(block)
    min_length = _non_link_text_length(blocks) / 3
    for name in ("article", "main", "named"):
        candidates = [
            members
            for region, members in blocks_by_region.items()
            if region.name == name
        ]
        titled = [
            members
            for members in candidates
            if len(members) > 1 and _has_headline(members)
        ]
        large = [
            members
            for members in titled or candidates
            if _non_link_text_length(members) >= min_length
        ]
        if titled and large:
            return name, min(large, key=len)
        if titled or large and not _has_headline(blocks):
            return name, max(titled or large, key=_non_link_text_length)
    return None, []


def _find_headline_indices(
    blocks: Sequence[Block], labels: Sequence[Label]
) -> list[int]:
    """Return the indices of the h1 headings, falling back to the h2 if there is exactly one."""
    levels = [
        block.heading * (label is not Label.BAD) for block, label in zip(blocks, labels)
    ]
    headline_level = 2 if 1 not in levels and levels.count(2) == 1 else 1
    return [i for i, level in enumerate(levels) if level == headline_level]


def _find_article_span(blocks: Sequence[Block], labels: Sequence[Label]) -> slice:
    """Return the span from the headline to the end of the container it shares with the body.

    The body is the largest group of sibling blocks. Good blocks immediately after the container
    are included too. Prose anywhere else is treated as a notice or a comment.
    """
    headlines, weights = _find_headline_indices(blocks, labels), Counter()
    for block, label in zip(blocks, labels):
        weights[block.family] += len(block.text) * (
            label is not Label.BAD and not block.heading
        )
    for group in {block.family for i in headlines for block in blocks[i + 1 : i + 2]}:
        weights[group] *= _WEIGHT_UNDER_HEADLINE
    body_group = max(weights, key=weights.get, default=None)
    body = [
        i
        for i, block in enumerate(blocks)
        if block.family == body_group and not block.heading
    ]
    if not (headlines := [i for i in headlines if body and i < body[0]]):
        return slice(None)
    ancestors = set(blocks[headlines[-1]].boxes) & set(blocks[body[0]].boxes)
    end = body[-1]
    while end < len(blocks) and (
        ancestors.issubset(blocks[end].boxes) or labels[end] is Label.GOOD
    ):
        end += 1
    return slice(headlines[-1], end)


def _good_neighbor_flags(
    labels: Sequence[Label], edge: Label
) -> list[tuple[bool, bool]]:
    """Return whether the nearest classified blocks before and after each block are good."""

    def scan_preceding(labels: Sequence[Label]) -> list[bool]:
        flags = [edge is Label.GOOD]
        for label in labels:
            flags.append(label is Label.GOOD or label is not Label.BAD and flags[-1])
        return flags[:-1]

    return list(zip(scan_preceding(labels), scan_preceding(labels[::-1])[::-1]))


def propagate_labels(
    blocks: Sequence[Block], labels: Sequence[Label], edge: Label
) -> list[Label]:
    """Run the second pass, resolving every label to good or bad.

    An undecided block is good if it is between good neighbors or next to a good sibling. A heading
    only needs a good block after it. Near-good blocks are resolved first and then count as
    neighbors. ``edge`` is the label assumed before the first block and after the last.
    """
    sibling_groups = defaultdict(list)
    for index, block in enumerate(blocks):
        sibling_groups[block.family].append(index)
    labels = list(labels)
    for undecided in (Label.NEAR_GOOD, Label.SHORT):
        page_flags = _good_neighbor_flags(labels, edge)
        for group in sibling_groups.values():
            group_flags = _good_neighbor_flags([labels[index] for index in group], edge)
            for index, sibling_flags in zip(group, group_flags):
                if labels[index] is undecided:
                    good_before, good_after = page_flags[index]
                    is_good = good_after and (good_before or blocks[index].heading)
                    labels[index] = (
                        Label.GOOD if is_good or any(sibling_flags) else Label.BAD
                    )
    return labels


def extract_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the article text from a single HTML page."""
    blocks = _drop_comments_section(parse_blocks(html))
    flagged = list(zip(blocks, _flag_boilerplate(blocks)))
    region_name, article = _find_declared_article(
        [block for block, is_boilerplate in flagged if not is_boilerplate]
    )
    if article:
        blocks, labels = article, list(map(rules.judge, article))
    else:
        labels = [
            Label.BAD if is_boilerplate else rules.judge(block)
            for block, is_boilerplate in flagged
        ]
    if region_name != "article":
        span = _find_article_span(blocks, labels)
        blocks, labels = blocks[span], labels[span]
    candidates = [index for index, label in enumerate(labels) if label is not Label.BAD]
    if candidates and Label.GOOD not in labels:
        # A short article has no high-confidence block, so promote the best candidate.
        best = max(candidates, key=lambda i: (labels[i].value, len(blocks[i].text)))
        if labels[best] is Label.NEAR_GOOD or _has_headline(
            [blocks[i] for i in candidates]
        ):
            labels[best] = Label.GOOD
    labels = propagate_labels(blocks, labels, edge=Label.GOOD if article else Label.BAD)
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label is Label.GOOD
    )


def main_text(html: Column | str, rules: BlockRules = BlockRules()) -> Column:
    """Extract each page's article as plain text, one block per line in page order.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages return an empty string. Pages are never truncated and are processed
    independently, so duplicate rows and other columns do not affect the result.
    """

    def extract_articles(pages: Ragged) -> pa.Array:
        decoded = (page.tobytes().decode(errors="replace") for page in pages.rows())
        return pa.array(
            [extract_main_text(page, rules) for page in decoded], pa.string()
        )

    return make_text_udf(extract_articles, "string")(html)
