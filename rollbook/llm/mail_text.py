"""Parse email text into quote levels, sentences and word windows with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimum number of words needed to match a sentence fragment.
WINDOW_WORDS = 4

# Email clients mark quoted text with a line prefix and an introductory attribution line.
_QUOTE_PREFIX_CHARS = "> \t"
_ATTRIBUTION_PATTERN = (
    r"(?dm)^(?=.*+(?<=[: \t])\n[ \t\n]*+>)"
    r".*(?:wrote|writes|said|schrieb.{0,80}|a écrit|escribió) ?:(?:[ \t]*+\n)++"
)
_QUOTED_BLOCK_PATTERN = r"(?dm)(?:^[ \t]*+>.*+\n?)++"
# Placeholder for an attribution line: a quoted paragraph with no words.
_ATTRIBUTION_MARKER = ">\n>\x01\n>\n"
_SENTENCE_END_PATTERN = r"[.!?。！？](?:(?<![.!?])|\s)"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]++"


def normalise_text(text: Column) -> Column:
    """Normalise nulls, line endings and attribution lines for the other functions in this module."""
    normalised = F.regexp_replace(F.coalesce(text, F.lit("")), r"\r\n?", "\n")
    return F.regexp_replace(normalised, _ATTRIBUTION_PATTERN, _ATTRIBUTION_MARKER)


def extract_quoted_blocks(text: Column) -> Column:
    """Extract blocks of consecutive lines that start with a quote prefix."""
    return F.regexp_extract_all(text, F.lit(_QUOTED_BLOCK_PATTERN), 0)


def has_attribution(block: Column) -> Column:
    """Return whether a block has an attribution line, such as "Ann wrote:"."""
    return block.contains(_ATTRIBUTION_MARKER)


def strip_quoted_blocks(text: Column, keep_indices: Column | None = None) -> Column:
    """Remove the blocks found by ``extract_quoted_blocks``, except those at ``keep_indices``."""
    stripped = F.regexp_replace(text, _QUOTED_BLOCK_PATTERN, "")
    if keep_indices is not None:
        retained = F.transform(
            extract_quoted_blocks(text),
            lambda block, i: F.when(F.array_contains(keep_indices, i), block),
        )
        segments = F.zip_with(
            F.split(text, _QUOTED_BLOCK_PATTERN),
            retained,
            lambda a, b: F.concat_ws("", a, b),
        )
        stripped = F.when(keep_indices.isNull(), stripped).otherwise(
            F.array_join(segments, "")
        )
    return F.btrim(F.regexp_replace(stripped, r"\n{3,}+", "\n\n"), F.lit(" \t\n"))


def explode_sentences(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per ``sentence``, with quote ``level`` and position ``place``.

    ``passage`` hashes the row's ``scope`` and the sentence's lowercased alphanumeric characters, so
    it is stable under line rewrapping. ``weight`` is the number of those characters.
    """
    paragraph_parts = F.split("paragraph", "\t", 2)
    without_spaces = F.replace(F.col("sentence"), F.lit(" "))
    alphanumeric = F.lower(
        F.regexp_replace(without_spaces, _NON_ALPHANUMERIC_PATTERN, "")
    )
    return (
        df.select(
            "*",
            F.posexplode(_split_paragraphs(F.col("text"))).alias("major", "paragraph"),
        )
        .withColumn("level", paragraph_parts[0].cast("int"))
        .select(
            "*",
            F.posexplode(F.split(paragraph_parts[1], _SENTENCE_END_PATTERN)).alias(
                "minor", "sentence"
            ),
        )
        .withColumn("letters", F.explode(F.array_remove(F.array(alphanumeric), "")))
        .selectExpr(
            *df.columns,
            *("level", "sentence", "struct(major, minor) AS place"),
            "xxhash64(scope, letters) AS passage",
            "length(letters) AS weight",
        )
    )


def explode_word_windows(df: DataFrame, text: Column) -> DataFrame:
    """Explode text into sliding windows of ``WINDOW_WORDS`` words, each hashed as ``passage``.

    ``start`` is the window's zero-based word offset, and ``n_windows`` is the text's window count.
    """
    normalised = F.trim(
        F.lower(
            F.regexp_replace(
                text, f"(?! [\\p{{L}}\\p{{N}}]){_NON_ALPHANUMERIC_PATTERN}", " "
            )
        )
    )
    window_sql = ", ".join(f"words[start + {offset}]" for offset in range(WINDOW_WORDS))
    return (
        df.withColumn("words", F.explode(F.array(F.split(normalised, " "))))
        .withColumn("n_windows", F.size("words") - WINDOW_WORDS + 1)
        .where("n_windows > 0")
        .selectExpr("*", "explode(sequence(0, n_windows - 1)) AS start")
        .selectExpr(
            *df.columns,
            "start",
            "n_windows",
            f"xxhash64(scope, {window_sql}) AS passage",
        )
    )


def _split_paragraphs(text: Column) -> Column:
    """Group consecutive lines by quote level into tab-separated (level, text) strings."""

    def strip_quote_prefix(line: Column) -> Column:
        return F.ltrim(line, F.lit(_QUOTE_PREFIX_CHARS))

    def get_quote_level(line: Column) -> Column:
        prefix = F.left(
            line, F.octet_length(line) - F.octet_length(strip_quote_prefix(line))
        )
        return F.when(
            prefix != line, F.length(prefix) - F.length(F.replace(prefix, F.lit(">")))
        )

    def format_line(entry: Column) -> Column:
        new_paragraph = F.concat(F.lit("\n"), entry.level.cast("string"), F.lit("\t"))
        separator = F.when(entry.level == entry.level_before, " ").otherwise(
            new_paragraph
        )
        return F.concat(separator, strip_quote_prefix(entry.line))

    # A blank line has a null level, so it is dropped and the next line starts a new paragraph.
    lines = F.split(text, "\n")
    levels = F.transform(lines, get_quote_level)
    entries = F.arrays_zip(
        lines.alias("line"),
        levels.alias("level"),
        F.concat(F.array(F.lit(None)), levels).alias("level_before"),
    )
    return F.array_remove(
        F.split(F.array_join(F.transform(entries, format_line), ""), "\n"), ""
    )
