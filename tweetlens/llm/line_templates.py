"""Remove boilerplate lines whose template recurs across documents, even if names, dates or numbers in them vary.

As in the Drain log parser (He et al., ICWS 2017), a fixed-depth tree routes each line to a leaf by its token count and
leading tokens. Drain then merges a leaf's lines sequentially. This module counts token support instead, which is
order-independent and runs in parallel: a token that is frequent at its position in the leaf is constant, and any other
is a variable field. Everything is a DataFrame expression, and no leaf is ever collected into a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tweetlens.functions.expressions import let
from tweetlens.llm import corpus
from tweetlens.support.distribution import join_aggregate
from tweetlens.support.scratch import release

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for parsing lines and detecting recurring templates."""

    min_documents: int = 3
    leading_tokens: int = 3
    constant_percent: int = 70
    """Minimum percentage of tokens a line must share with other lines for the rest to be treated as variable."""
    min_constants: int = 5
    """Minimum number of shared tokens. Prevents short sentences from matching by chance."""

    def tokens(self, line: Column) -> Column:
        """Tokenize a line, masking words that contain a digit unless they make up most of the line."""

        def mask_numeric_tokens(words: Column) -> Column:
            masked = transform(
                words, lambda word: when(word.rlike("[0-9]"), WILDCARD).otherwise(word)
            )
            return let(
                masked,
                lambda tokens: when(_is_mostly_constant(tokens), tokens).otherwise(
                    words
                ),
            )

        return when(
            line.rlike("[0-9]"), let(corpus.words(line), mask_numeric_tokens)
        ).otherwise(corpus.words(line))

    def leaf(self, tokens: Column) -> Column:
        """Hash the root-to-leaf path: the token count followed by the leading tokens."""
        return xxhash64(size(tokens), F.slice(tokens, 1, self.leading_tokens))


def _is_mostly_constant(tokens: Column) -> Column:
    return 2 * size(array_remove(tokens, WILDCARD)) >= size(tokens)


def _parse_lines(documents: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the document ``key``, line ``number``, ``leaf`` and token hash (``wording``) of each line with a word."""
    lines = documents.select(corpus.document_key(), corpus.text())
    lines = lines.select("key", posexplode(split("text", "\n")).alias("number", "line"))
    parsed = lines.filter(col("line").rlike(corpus.WORD_PATTERN)).withColumn(
        "tokens", config.tokens(col("line"))
    )
    leaf = config.leaf(col("tokens")).alias("leaf")
    return parsed.select("key", "number", leaf, xxhash64("tokens").alias("wording"))


def _join_document_lines(
    documents: DataFrame, annotations: DataFrame, how: str
) -> DataFrame:
    """Join each document's ``key``, ``text`` and ``lines`` with ``annotations``, which is too large to broadcast."""
    texts = documents.select(corpus.document_key(), col("text").cast("string"))
    return texts.join(annotations.hint("merge"), "key", how).withColumn(
        "lines", split("text", "\n")
    )


def _find_candidate_variants(
    documents: DataFrame, lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return the line variants of leaves with multiple variants and at least ``min_documents`` lines.

    Each variant has a line count (``weight``) and one hash of leaf, position and token per token (``cells``). Only one
    representative line per variant is tokenized to compute these hashes.
    """
    example = F.min(struct("key", "number")).alias("example")
    variants = corpus.store(
        lines.groupBy("leaf", "wording").agg(count("*").alias("weight"), example)
    )
    is_candidate = (count("*") > 1) & (F.sum("weight") >= config.min_documents)
    candidates = join_aggregate(
        variants,
        variants.groupBy("leaf").agg(is_candidate.alias("votes")).filter("votes"),
        ["leaf"],
    )
    example_lines = collect_list(
        struct("example.number", "leaf", "wording", "weight")
    ).alias("wanted")
    examples = corpus.store(candidates.groupBy("example.key").agg(example_lines))

    def add_token_hashes(entry: Column) -> Column:
        tokens = let(col("lines")[entry["number"]], config.tokens)
        token_hashes = transform(
            tokens, lambda token, position: xxhash64(entry["leaf"], position, token)
        )
        return entry.withField("cells", token_hashes).dropFields("number")

    joined = _join_document_lines(documents, examples, "inner")
    hashed_variants = corpus.store(
        joined.select(inline(transform("wanted", add_token_hashes)))
    )
    release(variants, examples)
    return hashed_variants


def _extract_templates(variants: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Compute the ``template``, a hash of the constant tokens, for each variant that shares enough tokens with others.

    The reference support is the lowest support among a line's top ``needed`` tokens. A token with less than half of it
    is variable. The threshold is relative, so a field stays variable even if its values recur often in a large corpus.
    """
    deduplicated = variants.dropDuplicates(["leaf", "wording"])
    min_shared = greatest(
        ceil(size("cells") * config.constant_percent / 100), lit(config.min_constants)
    )
    tokens = (
        deduplicated.withColumn("needed", min_shared.cast("int"))
        .withColumn("cell", explode("cells"))
        .drop("cells")
    )
    support = tokens.groupBy("cell").agg(F.sum("weight").alias("support"))
    frequent = join_aggregate(
        tokens.drop("weight"),
        support.filter(col("support") >= config.min_documents),
        ["cell"],
    )
    ranked = sort_array(collect_list(struct("support", "cell")), asc=False).alias(
        "ranked"
    )
    eligible = (
        frequent.groupBy("leaf", "wording", "needed")
        .agg(ranked)
        .filter(size("ranked") >= col("needed"))
    )
    reference_support = element_at("ranked", col("needed"))["support"]
    constants = F.filter(
        "ranked", lambda token: 2 * token["support"] >= reference_support
    )["cell"]
    return eligible.select(
        "leaf", "wording", xxhash64(sort_array(constants)).alias("template")
    )


def find_recurring_lines(
    documents: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return the ``key``, zero-based ``number``, ``template`` and ``documents`` count of each recurring line."""
    lines = corpus.store(_parse_lines(documents, config))
    variants = _find_candidate_variants(documents, lines, config)
    templates = corpus.store(_extract_templates(variants, config))
    template = coalesce("template", "wording").alias("template")
    matched = lines.join(templates, ["leaf", "wording"], "left")
    line_templates = corpus.store(matched.select("key", "number", "leaf", template))
    release(lines, variants, templates)
    doc_counts = line_templates.groupBy("leaf", "template").agg(
        count_distinct("key.content").alias("documents")
    )
    recurring = doc_counts.filter(col("documents") >= config.min_documents)
    return join_aggregate(line_templates, recurring, ["leaf", "template"]).select(
        "key", "number", "template", "documents"
    )


def drop_recurring_lines(
    documents: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove recurring lines, returning ``doc_id``, ``text``, the original ``n_lines`` and ``n_dropped`` per document.

    A template found in at least ``min_documents`` distinct texts is removed from all of them. Duplicate texts and rows
    count once, so duplication alone never removes a line. Lines without words are always retained, and retained lines
    keep their content and order. A null text stays null and has zero lines. Long texts and lines are not truncated.
    Null IDs get no special handling, extra columns are ignored, and empty input returns no rows.
    """
    line_numbers = collect_set("number").alias("dropped")
    lines_to_drop = corpus.store(
        find_recurring_lines(documents, config).groupBy("key").agg(line_numbers)
    )
    joined = _join_document_lines(documents, lines_to_drop, "left")
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "dropped"
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    return joined.select(
        "key.doc_id",
        when(col("dropped").isNull(), col("text"))
        .otherwise(cleaned_text)
        .alias("text"),
        zeroifnull(array_size("lines")).cast("long").alias("n_lines"),
        zeroifnull(array_size("dropped")).cast("long").alias("n_dropped"),
    )
