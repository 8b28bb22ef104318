"""Extract the main text of web pages using two-pass, rule-based block classification.

The first pass classifies each block independently by length, link density and stop word density. This resolves long
prose and link lists, but leaves short blocks undecided. The second pass reclassifies those using their nearest good or
bad neighbours (Pomikálek, "Removing boilerplate and duplicate content from web corpora", 2011).

A page's blocks stay in one array and both passes are array expressions, so no shuffle is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltrace.llm.corpus import read_table
from reeltrace.llm.html_blocks import html_blocks
from reeltrace.operators.rows import computed_once

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near_good"
SHORT = "short"

# The most common function words of each language.
STOP_WORDS = {
    "en": "a an and are as at be but by for from had has have he i in is it not of on or she that the they this to was "
    "we were which will with you",
    "de": "als am auch auf aus bei das dass dem den der des die ein eine er es für im in ist mit nicht sich sie und "
    "von war zu",
    "fr": "à au avec ce d dans de des du elle en est et il l la le les ne par pas pour que qui se sur un une",
    "es": "a al como con de del el en es la las lo los más no para pero por que se su un una y",
    "pt": "a ao as com da das de do dos e é em foi mais na não no o os para por que se um uma",
}

_PROSE_TAGS = "'blockquote', 'dd', 'dt', 'li', 'p', 'pre'"
_SUBHEADINGS = "'h2', 'h3', 'h4', 'h5', 'h6'"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first, context-free classification pass.

    A block is bad above ``max_link_density``, or ``max_article_link_density`` inside an article. Otherwise it is short
    below ``short_chars``. At ``long_chars`` or more, it is good if it meets ``min_stop_density`` and bad if not;
    medium-length blocks are near-good or short, respectively. If a page's overall stop word density is below half that
    threshold, its language is assumed not to be covered by ``stop_words`` and the stop word check is skipped.
    """

    short_chars: int = 70
    long_chars: int = 200
    max_link_density: float = 0.3
    max_article_link_density: float = 0.6
    min_stop_density: float = 0.12
    stop_words: Sequence[str] = tuple(
        sorted({word for words in STOP_WORDS.values() for word in words.split()})
    )


def label_blocks(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Parse each row of ``pages(page_id, url, html)`` into ``blocks`` with a first-pass ``label`` and a ``kept`` flag.

    Semantic markup is used when present. The boundaries of an ``article`` or ``main`` element count as good neighbours,
    as does the page title, and blocks inside the element are not labelled bad for lacking stop words. If the element
    contains the title or over a third of the text, all text outside it is bad. See ``html_blocks`` for the other fields
    and ``extract_main_text`` for edge cases.
    """
    parsed_df = pages.select(
        "page_id", "url", html_blocks(F.col("html")).alias("blocks")
    )
    features_df = _with_columns_no_inline(
        parsed_df,
        blocks=F.transform(
            "blocks", lambda block: _with_stop_word_count(block, rules.stop_words)
        ),
    )
    return _reclassify_by_context(_classify_blocks(features_df, rules)).select(
        *parsed_df.columns
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Extract the main ``text`` (one line per kept block) and its ``n_chars`` from ``pages(page_id, url, html)``.

    Character references are decoded and whitespace within a block is collapsed. Null pages, empty pages and pages
    without main text produce empty text. There is no limit on page length or nesting depth. Rows are processed
    independently, even with null or duplicate ids. A block between a good and a bad neighbour is classified like the
    one it shares an element with. Other columns are ignored, and empty input produces empty output.
    """
    text_expr = "array_join(filter(blocks, block -> block.kept AND block.n_words > 0).text, '\\n') AS text"
    texts = label_blocks(pages, rules).selectExpr("page_id", "url", text_expr)
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every page, removing menus, adverts, notices, comments and markup."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def _with_columns_no_inline(pages: DataFrame, **columns: Column | str) -> DataFrame:
    """Add ``columns`` and prevent Spark from inlining them.

    A column referenced only once would otherwise be inlined into its lambda and recomputed for every block.
    """
    new_columns = {
        name: F.expr(column) if isinstance(column, str) else column
        for name, column in columns.items()
    }
    return computed_once(pages.withColumns(new_columns), *new_columns)


def _with_stop_word_count(block: Column, stop_words: Sequence[str]) -> Column:
    matches = F.filter(
        F.split(F.lower(block["text"]), r"\P{L}+"), lambda word: word.isin(*stop_words)
    )
    return block.withField("n_stop_words", F.size(matches)).withField(
        "n_chars", F.length(block["text"])
    )


def _sum_over_blocks(value_expr: str) -> str:
    return f"aggregate(blocks, 0L, (total, block) -> total + {value_expr})"


def _set_block_field(name: str, values_expr: str) -> Column:
    return F.zip_with(
        "blocks", F.expr(values_expr), lambda block, value: block.withField(name, value)
    )


def _classify_blocks(pages: DataFrame, rules: BlockRules) -> DataFrame:
    non_link_chars = "(block.n_chars - block.link_chars)"
    stop_word_count, word_count = (
        _sum_over_blocks(f"int(block.link_chars = 0) * block.{name}")
        for name in ("n_stop_words", "n_words")
    )
    pages = _with_columns_no_inline(
        pages,
        article_has_title="exists(blocks, block -> block.in_article AND block.tag = 'h1')",
        article_has_text=f"3 * {_sum_over_blocks(f'int(block.in_article) * {non_link_chars}')} > {_sum_over_blocks(non_link_chars)}",
        is_foreign=f"2 * {stop_word_count} < {rules.min_stop_density}D * {word_count}",
    )
    max_link_density = f"if(block.in_article, {rules.max_article_link_density}D, {rules.max_link_density}D)"
    is_long = f"block.n_chars >= {rules.long_chars}"
    label_expr = f"""
        CASE
            WHEN block.in_article AND (block.n_words = 0 OR block.tag = 'h1') THEN '{GOOD}'
            WHEN block.link_chars > {max_link_density} * block.n_chars THEN '{BAD}'
            WHEN block.tag = 'h1' AND NOT article_has_title THEN '{GOOD}'
            WHEN NOT block.in_article AND (article_has_title OR article_has_text OR contains(block.text, '©'))
                THEN '{BAD}'
            WHEN block.n_chars < {rules.short_chars} THEN '{SHORT}'
            WHEN is_foreign OR block.n_stop_words >= {rules.min_stop_density}D * block.n_words
                THEN if({is_long}, '{GOOD}', '{NEAR_GOOD}')
            WHEN {is_long} AND NOT block.in_article THEN '{BAD}'
            ELSE '{SHORT}'
        END
    """
    return _with_columns_no_inline(
        pages,
        blocks=_set_block_field("label", f"transform(blocks, block -> {label_expr})"),
    )


def _reclassify_by_context(pages: DataFrame) -> DataFrame:
    """Add ``kept`` to each block. The page boundaries, at indices -1 and ``size(blocks)``, count as bad neighbours."""

    def is_good(index: str) -> str:
        return f"(get(blocks, {index}).label <=> '{GOOD}')"

    def in_container(block: str, index: str) -> str:
        return f"({index} >= {block}.box_start AND {index} <= {block}.box_end)"

    def belongs_to_content(good_idx: str, bad_idx: str) -> str:
        return f"""
            {in_container(f"blocks[{good_idx}]", "at")} AND ({in_container("block", good_idx)} OR NOT {in_container("block", bad_idx)})
            AND (block.in_article OR block.label = '{NEAR_GOOD}' OR block.tag IN ({_PROSE_TAGS}, blocks[{good_idx}].tag))
        """

    is_decided = f"block.label IN ('{GOOD}', '{BAD}')"
    decided_indices = (
        f"array_compact(transform(blocks, (block, at) -> if({is_decided}, at, NULL)))"
    )
    neighbour_indices = """
        flatten(zip_with(concat(array(-1), decided), concat(decided, array(size(blocks))),
                         (earlier, later) -> array_repeat(array(earlier, later), later - earlier)))
    """
    prev_idx = "nearest[at][0]"
    next_idx = "nearest[at][1]"
    keep_expr = f"""
        CASE
            WHEN {is_decided} THEN block.label = '{GOOD}'
            WHEN {is_good(prev_idx)} = {is_good(next_idx)} OR block.tag IN ({_SUBHEADINGS}) THEN {is_good(next_idx)}
            WHEN {is_good(prev_idx)} THEN {belongs_to_content(prev_idx, next_idx)}
            ELSE {belongs_to_content(next_idx, prev_idx)}
        END
    """
    pages = _with_columns_no_inline(
        _with_columns_no_inline(pages, decided=decided_indices),
        nearest=neighbour_indices,
    )
    return pages.withColumn(
        "blocks",
        _set_block_field("kept", f"transform(blocks, (block, at) -> {keep_expr})"),
    )
