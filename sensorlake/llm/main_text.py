"""Extract the main text of web pages with two-pass block classification (Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density.
The second resolves undecided blocks using the labels of their nearest good or bad neighbours.

Markup provides additional signals. Boilerplate such as menus, adverts and comments is rejected
regardless of its text, as is everything outside a marked-up article. Inside an article, a block
without stop words is left undecided, and the article boundaries count as good neighbours.
Elsewhere, a neighbour in the same container element takes precedence over one outside it.

Some sites wrap the article in a form, or in an element with a name like "content-sidebar-wrap".
As a fallback for pages that yield no text, such an element is treated as a layout wrapper if it
contains both the headline and a good block of its own.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from enum import Enum, auto
from itertools import compress, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.html_blocks import Block, extract_text_blocks
from sensorlake.llm.stop_words import STOP_WORDS

PUNCTUATION = ".,;:!?\"'()«»“”‘’¿¡"


class Label(Enum):
    GOOD = auto()
    NEAR_GOOD = auto()
    SHORT = auto()
    BAD = auto()


@dataclass(frozen=True)
class BlockRules:
    """First-pass thresholds. Lengths are in characters and densities are fractions."""

    max_link_density: float = 0.2
    max_article_link_density: float = 0.6
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.12
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace `html` with a `text` column containing the good blocks in order, one per line.

    Returns one row per input row, including duplicates, without a shuffle. Pages are never
    truncated. Null or empty HTML and pages without main text produce an empty string. Other columns
    are preserved, except that an existing `text` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py() or "", rules) for html in html_batch], pa.string()
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of its result.
    text = extract.asNondeterministic()(F.make_valid_utf8("html"))
    return pages.withColumn("text", text).drop("html")


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract the main text from a single HTML page."""
    blocks = extract_text_blocks(html)
    good_blocks = _select_main_blocks(blocks, rules) or _select_main_blocks(
        _unmark_content_wrappers(blocks, rules), rules
    )
    return "\n".join(block.text for block in good_blocks)


def classify_block(block: Block, rules: BlockRules, marked: bool) -> Label:
    """The first pass. `marked` says that the block lies in a marked article."""
    max_link_density = (
        rules.max_article_link_density if marked else rules.max_link_density
    )
    if block.context.furniture or block.link_density > max_link_density:
        return Label.BAD
    if not marked and block.text.startswith("©"):
        return Label.BAD
    if len(block.text) < rules.short_length:
        return Label.SHORT
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(PUNCTUATION) in rules.stop_words for word in words
    ) / len(words)
    if stop_density >= rules.high_stop_density and len(block.text) > rules.long_length:
        return Label.GOOD
    if stop_density >= rules.low_stop_density or marked:
        return Label.NEAR_GOOD
    return Label.BAD if len(block.text) > rules.long_length else Label.SHORT


def resolve_labels_by_context(labels: list[Label], edge: Label) -> list[bool]:
    """Return a mask of blocks to keep (second pass). `edge` is the label assumed beyond each end.

    A near-good block needs a good neighbour on one side. A short block needs the same and, unless
    `edge` is good, a good or near-good block before any bad one on the other side.
    """

    def find_preceding_labels(
        sequence: Iterable[Label], skipped: set[Label]
    ) -> list[Label]:
        preceding = [edge]
        for label in sequence:
            preceding.append(preceding[-1] if label in skipped else label)
        return preceding[:-1]

    def find_neighbour_labels(skipped: set[Label]) -> Iterable[tuple[Label, Label]]:
        return zip(
            find_preceding_labels(labels, skipped),
            reversed(find_preceding_labels(reversed(labels), skipped)),
        )

    def should_keep(
        label: Label, decided: tuple[Label, Label], non_short: tuple[Label, Label]
    ) -> bool:
        if label in (Label.GOOD, Label.BAD):
            return label is Label.GOOD
        allow_bad_neighbour = label is Label.NEAR_GOOD or edge is Label.GOOD
        return Label.GOOD in decided and (
            allow_bad_neighbour or Label.BAD not in non_short
        )

    decided = find_neighbour_labels({Label.SHORT, Label.NEAR_GOOD})
    return list(map(should_keep, labels, decided, find_neighbour_labels({Label.SHORT})))


def _select_main_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    content_blocks = [block for block in blocks if not block.context.furniture]
    article_blocks = [block for block in content_blocks if block.context.in_article]
    main_blocks = [block for block in content_blocks if block.context.in_main]
    return (
        _select_good_blocks(article_blocks, rules, marked=True)
        or _select_good_blocks(
            _select_named_content(main_blocks or content_blocks, rules),
            rules,
            marked=True,
        )
        or _select_good_blocks(main_blocks, rules, marked=True)
        or _select_good_blocks(blocks, rules, marked=False)
    )


def _unmark_content_wrappers(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Clear the boilerplate flag on blocks whose wrapper contains a headline and a good block."""

    def clear_boilerplate(block: Block) -> Block:
        return replace(block, context=block.context._replace(furniture=False))

    headline_wrappers = {
        block.context.wrapper for block in blocks if block.context.headline
    } - {0}
    layout_wrappers = {
        block.context.wrapper
        for block in blocks
        if block.context.wrapper in headline_wrappers
        and classify_block(clear_boilerplate(block), rules, False) is Label.GOOD
    }
    return [
        clear_boilerplate(block) if block.context.wrapper in layout_wrappers else block
        for block in blocks
    ]


def _select_named_content(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return blocks marked as content by a class or id, or none if most good text is elsewhere."""
    good_blocks = (
        block
        for block in blocks
        if classify_block(block, rules, marked=False) is Label.GOOD
    )
    char_margin = sum(
        len(block.text) * (1 if block.context.named_content else -1)
        for block in good_blocks
    )
    return (
        [block for block in blocks if block.context.named_content]
        if char_margin >= 0
        else []
    )


def _select_good_blocks(
    blocks: list[Block], rules: BlockRules, marked: bool
) -> list[Block]:
    labels = [classify_block(block, rules, marked) for block in blocks]
    keep_mask = resolve_labels_by_context(labels, Label.GOOD if marked else Label.BAD)
    indices = range(len(blocks))
    for neighbour, index in [*pairwise(indices), *pairwise(reversed(indices))]:
        context = blocks[index].context
        neighbour_context = blocks[neighbour].context
        same_section = 0 < context.container == neighbour_context.container or (
            context.heading and index < neighbour
        )
        if same_section and labels[index] is not Label.BAD:
            keep_mask[index] |= keep_mask[neighbour]
    return list(compress(blocks, keep_mask))
