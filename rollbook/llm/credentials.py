"""Secret scanning that links the parts of a credential, using only built-in Spark functions.

Strong matches are reported on their own. Weak matches, such as ``user = ann`` or ``pwd = hunter2``,
are too common to report alone and only form a credential together. They are range-joined with the
other parts on their text offsets, and reported if a complementary part is close enough and in the
same scope. A blank line or a ``[section]`` line starts a new scope.
Settings (labelled parts in a key position) link to each other anywhere in their scope.
An access key id has an unambiguous format, so it links to any part in its scope.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import string_literal
from rollbook.llm.rows import stage_with_row_ids, pack_rows, packed_text, unpack_rows
from rollbook.sources.workspace import stage

MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[SECRET]"

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_BREAK = "scope_break"


class Detector(NamedTuple):
    """A rule that detects one kind of credential part by leftmost non-overlapping regex matches.

    The value is the full match, or its trailing capture group if ``has_label`` is set, and must
    match ``value_test``. A detector with ``needs`` is weak: its matches are reported only when
    linked to a part with one of those roles. ``is_unmistakable`` links to every part in the scope.
    """

    kind: str
    role: str
    pattern: str
    has_label: bool = False
    value_test: str = ""
    needs: tuple[str, ...] = ()
    is_unmistakable: bool = False


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_STRONG_LABEL_PATTERN = (
    rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}"
)
_TOKEN_CHARACTERS = "A-Za-z0-9+/_.=-"
# A quoted value ends at its closing quote. An unquoted value ends at whitespace, or at a separator
# followed by the end of the list or the next setting.
_FULL_VALUE_PATTERN = (
    r"""((?<=")(?:[^"\\\n]|\\.)++(?=")|(?<=')(?:[^'\\\n]|\\.)++(?=')"""
    r"""|(?:[^\s"',;]++|["',;](?![\s"',;)\]}]|\z|[\w.-]{1,40}+["']? ?[:=]))++)"""
)
# A name starts after a non-letter, at a camelCase boundary, or after a database prefix.
_NAME_START_PATTERN = (
    "(?:(?<![A-Za-z])|(?=[A-Z][a-z])|(?<=[a-z])(?=[A-Z])|(?<=(?i:db|pg)))"
)
_URL_USER_PATTERN = r"[^\s:/\"'<>]*+:"
# A setting follows a line start (with optional punctuation and declaration keywords), a separator
# or another setting. Its name may have a qualifier, as in ``spring.datasource.user``.
_SETTING_PREFIX_PATTERN = (
    r"(?:\n[^\w\n]*+(?:\w++ ++){0,4}|[{(,;&?:=][ \t]*+|=[^\s=]*+ )"
    r"""[\w.$/\[\]"'-]*+\z"""
)

# Detectors for credential parts. Their order breaks ties between spans with the same start.
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        f"{_STRONG_LABEL_PATTERN}([{_TOKEN_CHARACTERS}]+)",
        has_label=True,
        value_test="^.{6}",
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", is_unmistakable=True),
    Detector("hex", SECRET, "[0-9a-f]{24,}"),
    Detector(
        "whole_value",
        SECRET,
        f"{_STRONG_LABEL_PATTERN}(?=[{_TOKEN_CHARACTERS}]{{6}}){_FULL_VALUE_PATTERN}",
        has_label=True,
        value_test=f"[^{_TOKEN_CHARACTERS}]",
    ),
    Detector(
        "linked_secret",
        SECRET,
        f"(?!{_STRONG_LABEL_PATTERN}[{_TOKEN_CHARACTERS}]{{6}})(?:(?i:pass(?:word|wd|phrase|code)|pwd)"
        f"|{_NAME_START_PATTERN}(?i:pass|pin|key|secret|token|auth|credentials?)){_ASSIGNMENT_PATTERN}{_FULL_VALUE_PATTERN}",
        has_label=True,
        value_test=r"^(?![$<{*%]|(?i:none|null|true|false)$).{4}",
        needs=(IDENTIFIER, ENDPOINT),
    ),
    Detector(
        "url_password",
        SECRET,
        rf"(?<=://){_URL_USER_PATTERN}([^\s/\"<>]+)(?=@)",
        has_label=True,
        needs=(ENDPOINT,),
    ),
    Detector(
        "random_string",
        SECRET,
        "[A-Za-z0-9+/_-]{20,}={0,2}",
        value_test="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        needs=(IDENTIFIER,),
    ),
    Detector(
        "identifier",
        IDENTIFIER,
        rf"{_NAME_START_PATTERN}(?i:user(?:_?name)?|login|uid|account"
        rf"|(?:client|app|account|user|key|tenant)[ _-]?s?id){_ASSIGNMENT_PATTERN}([A-Za-z0-9_.@-]{{2,}})",
        has_label=True,
        needs=(SECRET,),
    ),
    Detector(
        "key_id",
        IDENTIFIER,
        r"\bASIA[A-Z0-9]{16}\b",
        needs=(SECRET,),
        is_unmistakable=True,
    ),
    Detector(
        "endpoint",
        ENDPOINT,
        r"(?<![a-z0-9+])[a-z][a-z0-9+]*+://(?:[^\s/\"<>]*@)?[A-Za-z0-9.-]++(?::[0-9]++)?"
        rf"|{_NAME_START_PATTERN}(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}[A-Za-z0-9.-]++(?!://)",
        needs=(SECRET,),
    ),
    Detector("scope", SCOPE_BREAK, r"\n[ \t\r]*+(?=\n|\[[^\]\n]++\][ \t\r]*+\n)"),
)
# Kinds reported without a linked part. A ``whole_value`` only extends an ``assign`` to its end.
STRONG_KINDS = ("assign", "access", "hex")

# Any text with a finding matches a prefilter. Most texts match none and are never shuffled. Labels
# are matched by lookbehind from a colon or equals sign, which is far rarer than their first letters.
_LABEL_SUFFIXES = (
    "pass|password|passwd|passphrase|passcode|secret|token|pwd|pin|key|auth|credential|credentials"
    "|user|username|user_name|login|account|id"
)
_PREFILTER_PATTERNS = (
    rf"""[:=](?:(?<=(?i:{_LABEL_SUFFIXES})["']? ?.|  .)|//{_URL_USER_PATTERN}[^\s/@]*+@)""",
    "A[KS]IA[A-Z0-9]{16}",
    "[0-9a-f]{24}",
)
# Pairs of (part, partner) conditions under which two parts in a scope link at any distance.
_SCOPE_LINK_CONDITIONS = (
    ("is_setting", "is_setting"),
    ("is_unmistakable", "true"),
    ("true", "is_unmistakable"),
)
_SPANS_SCHEMA = "ARRAY<STRUCT<start: LONG, end: LONG, kind: STRING, role: STRING, value_start: LONG>>"


def with_secrets(
    docs: DataFrame, text_col: str = "text", max_distance: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """Add each text's findings as ``secrets``, replacing any column of that name.

    A finding has a ``kind``, a ``role`` and three code point offsets: ``start``, an exclusive
    ``end`` and the ``value_start`` after its label. Findings are sorted by start, then by
    ``DETECTORS`` order. Two parts in a scope are linked if both are settings, if one is an access
    key id, or if they are at most ``max_distance`` code points apart.

    A null or empty text has no findings, and empty input gives empty output. Texts are scanned in
    full regardless of length. Duplicate rows are preserved.
    """
    return unpack_rows(_scan(docs, text_col, max_distance).drop("text"))


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    max_distance: int = MAX_LINK_DISTANCE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Return all rows, replacing the values found by ``with_secrets`` with a placeholder.

    Labels and endpoints are preserved. Overlapping or adjacent values merge into one placeholder.
    Null texts and texts without findings are unchanged.
    """
    scanned_df = _scan(docs, text_col, max_distance).selectExpr(
        "row",
        "text",
        f"filter(secrets, s -> s.role != {string_literal(ENDPOINT)}) AS hidden",
    )
    # With starts and ends sorted separately, keep the text between the n-th end and the next start.
    gaps_sql = """arrays_zip(
        concat(array(0L), sort_array(hidden.end)),
        concat(sort_array(hidden.value_start), array(CAST(length(text) AS BIGINT))))"""
    retained_gaps_sql = f"filter({gaps_sql}, (gap, n) -> gap.`0` < gap.`1` OR n = 0 OR n = size(hidden))"
    # Slicing an array is linear in the slice length, whereas a substring scans from the text's start.
    segment_sql = (
        "array_join(slice(letters, INT(gap.`0`) + 1, INT(gap.`1` - gap.`0`)), '')"
    )
    segments_sql = f"transform(array(split(text, '')), letters -> transform({retained_gaps_sql}, gap -> {segment_sql}))[0]"
    redacted = F.when(
        F.size("hidden") > 0, F.array_join(F.expr(segments_sql), placeholder)
    )
    row = F.col("row").withField(f"`{text_col}`", F.coalesce(redacted, "text"))
    return unpack_rows(scanned_df.select(row.alias("row")))


def _scan(docs: DataFrame, text_col: str, max_distance: int) -> DataFrame:
    """Return each input row as a ``row`` struct, with its ``text`` and detected ``secrets``."""
    packed_df = pack_rows(docs)
    text = packed_text(text_col)
    matches_prefilter = F.coalesce(
        reduce(or_, map(text.rlike, _PREFILTER_PATTERNS)), F.lit(False)
    )
    candidates_df = stage_with_row_ids(packed_df.where(matches_prefilter), "suspects")
    texts_df = candidates_df.select("row_id", text)
    findings_df = stage(
        _resolve_findings(stage(_parts(texts_df), "parts"), max_distance), "findings"
    )
    empty_spans = F.array().cast(_SPANS_SCHEMA)
    return (
        candidates_df.join(findings_df, "row_id", "left")
        .select("row", text, F.coalesce("secrets", empty_spans).alias("secrets"))
        .union(packed_df.where(~matches_prefilter).select("row", text, empty_spans))
    )


def _extract_matches(detector_index: int, detector: Detector) -> Column:
    """Extract a detector's matches from ``text``, each with the length of the preceding gap."""
    pattern = F.lit(detector.pattern)

    def is_setting(gap: Column, match_index: Column) -> Column:
        if not detector.has_label and detector.role != ENDPOINT:
            return F.lit(False)
        # The first gap starts a line, and each later gap follows a value.
        return F.concat(F.when(match_index == 0, "\n").otherwise("=value"), gap).rlike(
            _SETTING_PREFIX_PATTERN
        )

    def with_gaps_and_values(matches: Column) -> Column:
        values = (
            F.regexp_extract_all("text", pattern, 1) if detector.has_label else matches
        )
        zipped = F.arrays_zip(
            F.split("text", pattern).alias("gap"),
            matches.alias("whole"),
            values.alias("value"),
        )
        return F.when(F.size(matches) > 0, zipped).otherwise(F.array())

    # Wrap the matches in a single-element array so they are evaluated once and then reused.
    wrapped_matches = F.array(F.regexp_extract_all("text", pattern, 0))
    return F.transform(
        F.transform(wrapped_matches, with_gaps_and_values)[0],
        lambda match, match_index: F.struct(
            F.lit(detector_index).alias("detector"),
            match_index.alias("number"),
            F.length(match.gap).alias("gap"),
            F.length(match.whole).alias("length"),
            F.length(match.value).alias("value_length"),
            match.value.rlike(detector.value_test).alias("is_valid"),
            is_setting(match.gap, match_index).alias("is_setting"),
        ),
    )


def _parts(texts_df: DataFrame) -> DataFrame:
    """Return every candidate part with its offsets, ``scope``, ``role`` and ``needs``.

    Spark does not expose match offsets, so they come from a running sum of gap and match lengths.
    Each window partition is limited to the matches of a single text.
    """

    def lookup_by_detector(values: list[Column]) -> Column:
        return F.array(*values)[F.col("detector")]

    matches = F.concat(
        *(_extract_matches(index, detector) for index, detector in enumerate(DETECTORS))
    )
    text_window = "PARTITION BY row_id ORDER BY start, detector"
    return (
        texts_df.select("row_id", F.inline(matches))
        .where("length IS NOT NULL")
        .selectExpr(
            "*",
            "sum(gap + length) OVER (PARTITION BY row_id, detector ORDER BY number) AS end",
        )
        .where("is_valid")
        .select(
            "row_id",
            "detector",
            F.expr("end - length AS start"),
            "end",
            F.expr("end - value_length AS value_start"),
            "is_setting",
            lookup_by_detector([F.lit(d.kind) for d in DETECTORS]).alias("kind"),
            lookup_by_detector([F.lit(d.role) for d in DETECTORS]).alias("role"),
            lookup_by_detector([F.lit(list(d.needs)) for d in DETECTORS]).alias(
                "needs"
            ),
            lookup_by_detector([F.lit(d.is_unmistakable) for d in DETECTORS]).alias(
                "is_unmistakable"
            ),
        )
        .selectExpr(
            "*",
            f"count_if(role = {string_literal(SCOPE_BREAK)}) OVER ({text_window}) AS scope",
            f"""max(end) OVER ({text_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > start
                OR lead(start) OVER ({text_window}) < end AS overlaps_another""",
        )
        # Drop unlabelled strings that overlap another part, so that a part cannot link to itself.
        .where("kind != 'random_string' OR overlaps_another IS NOT TRUE")
        .where(F.col("role") != SCOPE_BREAK)
    )


def _resolve_findings(parts_df: DataFrame, max_distance: int) -> DataFrame:
    """Collect each text's strong parts and the weak parts linked to a complementary part.

    The range join is binned by text offset, and the parts of each role in a bin are first
    aggregated to their bounding range. A candidate's search range is wider than a bin, so it
    overlaps that range only if it overlaps a part. This bounds join fan-out regardless of match
    density. Parts already linked at scope level need no join.
    """
    bin_width = max_distance + 1
    bin_bounds_df = (
        parts_df.selectExpr(
            "*", f"explode(sequence(start div {bin_width}, end div {bin_width})) AS bin"
        )
        .groupBy("row_id", "scope", "bin", F.col("role").alias("needed"))
        .agg(F.min("start").alias("first_start"), F.max("end").alias("last_end"))
    )
    search_bins_sql = f"sequence((start - {max_distance}) div {bin_width}, (end + {max_distance}) div {bin_width})"
    span_sql = "struct(start, end, kind, role, value_start)"
    has_scope_link_sql = " OR ".join(
        f"""{part_condition} AND arrays_overlap(
            needs, collect_set(IF({partner_condition}, role, NULL)) OVER (PARTITION BY row_id, scope))"""
        for part_condition, partner_condition in _SCOPE_LINK_CONDITIONS
    )
    return (
        parts_df.selectExpr("*", f"{has_scope_link_sql} AS is_complete")
        .selectExpr("*", "explode_outer(IF(is_complete, NULL, needs)) AS needed")
        .selectExpr(
            "*", f"explode_outer(IF(needed IS NULL, NULL, {search_bins_sql})) AS bin"
        )
        .join(bin_bounds_df, ["row_id", "scope", "bin", "needed"], "left")
        .where(
            f"needed IS NULL OR (first_start <= end + {max_distance} AND last_end >= start - {max_distance})"
        )
        .groupBy("row_id")
        .agg(
            F.expr(
                f"sort_array(collect_set(struct(start, detector, {span_sql} AS span))) AS found"
            )
        )
        .selectExpr("row_id", "found.span AS secrets")
    )
