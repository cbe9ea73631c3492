"""Reconstruct conversation threads from quoted text, using only built-in Spark functions.

Mail and forum archives often lack reply headers, but a reply quotes its parent. Each sentence is
normalised and hashed, and quoted sentences are matched to the earlier messages that authored them.
A sentence with no exact match, because the quote was trimmed, is matched by the hashes of its word
n-grams. A message's parent is the message it quotes most.

Within this module, ``message`` is a sequence number: lower numbers are earlier messages.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm import mail_text
from rollbook.llm.rows import join_lookup, stage_with_row_ids
from rollbook.operators.joins import join_group_totals, bloom_prefilter
from rollbook.sources.workspace import stage

_SENTENCE_KEYS = ["row_id", "block", "place"]
_UNMATCHED_SCHEMA = "row_id BIGINT, own_blocks ARRAY<INT>, untraced ARRAY<STRING>"
# A message with a null id has no sequence number, so its quotes may match any message.
_IS_TRACED = "nvl(first_writer < message, first_writer IS NOT NULL)"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def link_quotations(messages: DataFrame, scope_col: str | None = None) -> DataFrame:
    """Group messages (``message_id``, ``sent_at``, ``author``, ``text``) into conversations.

    Returns each message with its ``conversation_id`` (the root message's id), ``turn`` (its depth
    in the thread), ``parent_id`` and ``text``, stripped of quotations and attribution lines. When
    sorted by conversation, turn and time, every reply follows its parent.

    No text is lost. A quote-marked block with no attribution line and no matching source, such as
    ``>>> import os``, is not treated as a quotation and stays in the text. Other quoted sentences
    that match no earlier message are listed in ``untraced``.

    The parent is resolved at the shallowest quote level that is at least half matched, so threads
    survive a missing message. Among earlier messages, ordered by time in seconds and then by id,
    the parent authored the most letters of that quote, including text shared with other messages;
    ties go to the later message. If ``scope_col`` is given, such as a mailing list, only messages
    with the same value are linked.

    Null or empty text is returned as empty and starts a conversation, a null time is treated as the
    Unix epoch, and null scopes compare equal. A message with a null id cannot be a parent or a
    reply, and has a null conversation. Rows with the same id are all returned, at the same thread
    position. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    mail = messages.select(
        *("message_id", "sent_at", "author"),
        mail_text.normalise_text(F.col("text")).alias("text"),
        (F.lit(0) if scope_col is None else messages[scope_col]).alias("scope"),
    )
    mail = stage_with_row_ids(mail, "mail")
    ids = _order_messages_by_time(mail)
    seq_numbers = join_lookup(
        mail.select("row_id", "message_id"), ids, ["message_id"], "left"
    )
    seq_numbers = stage(seq_numbers.drop("message_id"), "numbers")
    passages, unattributed = _extract_passages(mail, seq_numbers)
    threads = join_lookup(
        seq_numbers, _with_thread_roots(_resolve_parents(passages), ids), ["message"]
    )
    threaded_mail = mail.join(threads, "row_id", "left").join(
        unattributed, "row_id", "left"
    )
    return threaded_mail.select(
        F.coalesce("ancestor_id", "message_id").alias("conversation_id"),
        F.expr("nvl(turn, 0) AS turn"),
        *("message_id", "parent_id", "sent_at", "author"),
        mail_text.strip_quoted_blocks(F.col("text"), F.col("own_blocks")).alias("text"),
        F.expr("nvl(untraced, array()) AS untraced"),
    )


def _order_messages_by_time(mail: DataFrame) -> DataFrame:
    """Assign each id a ``message`` number by its earliest time, so it cannot precede itself."""
    min_timestamp = F.expr(
        "min(nvl(unix_seconds(CAST(sent_at AS TIMESTAMP)), 0L)) AS second"
    )
    timestamps = (
        mail.where("message_id IS NOT NULL").groupBy("message_id").agg(min_timestamp)
    )
    sort_keys = ("second", "message_id")
    sorted_ids = (
        timestamps.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("message_id")
    )
    return stage(
        sorted_ids.withColumn("message", F.monotonically_increasing_id()), "ids"
    )


def _extract_passages(
    mail: DataFrame, seq_numbers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return passages with author stats for parent resolution, and the ``_unattributed_text``.

    A sentence with no exact match is replaced by its matched n-grams and its remaining weight.
    """
    hashed = mail_text.explode_sentences(mail).select(
        "row_id", "level", "passage", "weight"
    )
    sentences = _with_author_stats(
        stage(hashed.join(seq_numbers, "row_id"), "sentences")
    )
    is_unmatched = F.expr(f"level > 0 AND NOT {_IS_TRACED}")
    if sentences.where(is_unmatched).isEmpty():
        return sentences, mail.sparkSession.createDataFrame(
            [], _UNMATCHED_SCHEMA
        ).where("false")

    quoted = _get_context_sentences(mail, sentences.where(is_unmatched))
    ngrams = _matching_ngrams(quoted.where("is_unknown"), mail, seq_numbers)
    ngrams = ngrams.where(f"level = 0 OR {_IS_TRACED}")
    matched_weights = (
        ngrams.where("level > 0")
        .groupBy(*_SENTENCE_KEYS)
        .agg(F.sum("weight").alias("traced"))
    )
    quoted = quoted.join(matched_weights, _SENTENCE_KEYS, "left").fillna({"traced": 0})
    unmatched_weights = quoted.where("is_unknown").selectExpr(
        "message", "level", "weight - traced AS weight"
    )
    parts = sentences.where(~is_unmatched), ngrams, unmatched_weights
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, parts), _unattributed_text(quoted)


def _with_author_stats(passages: DataFrame) -> DataFrame:
    """Add author stats to quoted passages, keeping source rows only if there are several sources."""
    source_message = "IF(level = 0, message, NULL)"
    aggs = {
        "first_writer": f"min({source_message})",
        "is_common": f"min({source_message}) < max({source_message})",
        "n_written": f"count({source_message})",
        "is_quoted": "max(level) > 0",
    }
    with_stats = join_group_totals(
        passages, ["passage"], aggs, "is_quoted", scatter_by="row_id"
    )
    return stage(
        with_stats.where("level > 0 OR is_common").drop("is_quoted"), "passages"
    )


def _get_context_sentences(mail: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Return all quoted sentences, by ``block``, for rows with an unmatched (``is_unknown``) one."""
    unmatched = unmatched.selectExpr(
        "row_id", "message", "passage", "true AS is_unknown"
    ).distinct()
    block_cols = F.posexplode(mail_text.extract_quoted_blocks(F.col("text"))).alias(
        "block", "text"
    )
    blocks = mail.join(unmatched, "row_id", "semi").select(
        "row_id", "scope", block_cols
    )
    blocks = blocks.withColumn(
        "is_introduced", mail_text.has_attribution(F.col("text"))
    )
    quoted = (
        mail_text.explode_sentences(blocks)
        .drop("text")
        .join(unmatched, ["row_id", "passage"], "left")
    )
    return stage(
        quoted.drop("passage").fillna({"is_unknown": False}), "quoted-sentences"
    )


def _matching_ngrams(
    sentences: DataFrame, mail: DataFrame, seq_numbers: DataFrame
) -> DataFrame:
    """Return the word n-grams of the given quoted sentences, with author stats.

    A Bloom filter selects matching n-grams during the full scan to avoid shuffling the rest.
    """
    ngram_weight = (
        "(start + 1L) * weight DIV n_windows - (start + 0L) * weight DIV n_windows"
    )
    quoted = mail_text.explode_word_windows(sentences, F.col("sentence"))
    quoted = quoted.selectExpr(
        *_SENTENCE_KEYS, "message", "level", "passage", f"{ngram_weight} AS weight"
    )
    authored = mail_text.explode_word_windows(
        mail, mail_text.strip_quoted_blocks(F.col("text"))
    )
    authored = bloom_prefilter(
        authored.select("row_id", "passage"), quoted, ["passage"]
    )
    authored = authored.join(seq_numbers, "row_id").withColumn("level", F.lit(0))
    return _with_author_stats(
        stage(quoted.unionByName(authored, allowMissingColumns=True), "windows")
    )


def _unattributed_text(quoted: DataFrame) -> DataFrame:
    """Collect each row's non-quotation blocks and the unmatched sentences in its quotations."""
    is_quotation = (
        "bool_or(is_introduced OR is_traced) OVER (PARTITION BY row_id, block)"
    )
    unmatched_sentence = (
        "IF(is_quotation AND NOT is_traced, struct(block, place, sentence), NULL)"
    )
    return (
        quoted.repartition("row_id")
        .selectExpr("*", "NOT is_unknown OR 2 * traced >= weight AS is_traced")
        .selectExpr("*", f"{is_quotation} AS is_quotation")
        .groupBy("row_id")
        .agg(
            F.expr("collect_set(IF(is_quotation, NULL, block)) AS own_blocks"),
            F.expr(
                f"sort_array(collect_list({unmatched_sentence})).sentence AS untraced"
            ),
        )
    )


def _resolve_parents(passages: DataFrame) -> DataFrame:
    """Return the parent, as ``origin``, of every message that has one."""
    passages = passages.where("message IS NOT NULL")
    shared = stage(
        passages.where("level = 0").select("passage", "message").distinct(), "shared"
    )
    origins = stage(
        _trace_passage_origins(passages.where("level > 0"), shared), "origins"
    )
    top_candidates = stage(_top_origin_candidates(origins, shared), "leaders")
    ambiguous = stage(_ambiguous_passages(origins, top_candidates), "contested")
    if not ambiguous.isEmpty():
        top_candidates = stage(
            _top_score_per_message(
                top_candidates.unionByName(_score_competing_origins(ambiguous, shared))
            ),
            "parents",
        )
    return top_candidates.select("message", "origin")


def _trace_passage_origins(quoted: DataFrame, shared: DataFrame) -> DataFrame:
    """Return the matched passages at each message's shallowest qualifying quote level.

    ``origin`` is the passage's latest earlier source. Nearly all passages have a single source and
    are aggregated directly; only the rest need an as-of join.
    """
    quoted = stage(
        quoted.groupBy(
            *("message", "level"),
            F.expr("IF(is_common, passage, NULL) AS passage"),
            F.expr("IF(is_common, n_written, NULL) AS n_written"),
            F.expr("IF(first_writer < message, first_writer, NULL) AS origin"),
        ).agg(F.sum("weight").alias("weight")),
        "quoted",
    )
    multi_source = _with_latest_origin(
        quoted.where("passage IS NOT NULL").drop("origin"), shared
    )
    level_window = "OVER (PARTITION BY message, level)"
    return (
        quoted.where("passage IS NULL")
        .unionByName(multi_source)
        .repartition("message")
        .selectExpr(
            "*",
            f"sum(IF(origin IS NULL, -weight, weight)) {level_window} >= 0 AS is_traced",
        )
        .where("is_traced AND origin IS NOT NULL")
        .selectExpr("*", "min(level) OVER (PARTITION BY message) AS shallowest")
        .where("level = shallowest")
        .drop("level", "is_traced", "shallowest")
    )


def _with_latest_origin(quotes: DataFrame, authored: DataFrame) -> DataFrame:
    """As-of join each quoted ``passage`` to its latest earlier source as ``origin``, or null.

    Passages are skewed (a greeting may be in a third of all messages), so no window spans a whole
    passage. One window runs within each range partition, and another over per-partition results.
    Values carried forward from earlier partitions are broadcast, at most one row per partition.
    """
    authored = authored.selectExpr("passage", "message", "message AS writer")
    local_window = "PARTITION BY passage, stretch ORDER BY message, writer NULLS FIRST"
    history = stage(
        quotes.unionByName(authored, allowMissingColumns=True)
        .repartitionByRange("passage", "message")
        .withColumn("stretch", F.spark_partition_id())
        .selectExpr(
            "*",
            f"max(writer) OVER ({local_window} {_PRECEDING_ROWS_FRAME}) AS in_stretch",
        ),
        "history",
    )
    previous_source = f"max(writer) OVER (PARTITION BY passage ORDER BY stretch {_PRECEDING_ROWS_FRAME})"
    carryover = (
        history.groupBy("passage", "stretch")
        .agg(F.max("writer").alias("writer"))
        .selectExpr("passage", "stretch", f"{previous_source} AS before_stretch")
        .where("before_stretch IS NOT NULL")
    )
    return (
        history.where("writer IS NULL")
        .join(F.broadcast(carryover), ["passage", "stretch"], "left")
        .selectExpr(*quotes.columns, "coalesce(in_stretch, before_stretch) AS origin")
    )


def _top_score_per_message(scores: DataFrame) -> DataFrame:
    top_scores = scores.groupBy("message").agg(
        F.expr("max(struct(weight, origin)) AS best")
    )
    return top_scores.select("message", "best.*")


def _top_origin_candidates(origins: DataFrame, shared: DataFrame) -> DataFrame:
    """Return each message's top origin, scored by the total weight of quoted text it authored."""
    multi_source = origins.where("passage IS NOT NULL").select(
        "message", "passage", "weight"
    )
    candidates = (
        origins.select("message", "origin").distinct().join(multi_source, "message")
    )
    authored = shared.withColumnRenamed("message", "origin")
    matches = join_lookup(candidates, authored, ["passage", "origin"], "semi")
    single_source = origins.where("passage IS NULL").select(*matches.columns)
    by_origin = (
        matches.union(single_source).repartition("message").groupBy("message", "origin")
    )
    return _top_score_per_message(by_origin.agg(F.sum("weight").alias("weight")))


def _ambiguous_passages(origins: DataFrame, top_candidates: DataFrame) -> DataFrame:
    """Return the shared passages of quotes where another source could outscore the top candidate.

    Such a source has at most its rarest passage of the quote plus all more frequent ones, and is no
    later than that passage's origin. ``is_open`` marks passages where this upper bound would win.
    """
    frequency_window = "OVER (PARTITION BY message ORDER BY n_written DESC, passage)"
    return (
        origins.where("passage IS NOT NULL")
        .join(
            top_candidates.selectExpr("message", "struct(weight, origin) AS leader"),
            "message",
        )
        .selectExpr(
            *("message", "passage", "weight", "leader.weight AS to_beat"),
            f"struct(sum(weight) {frequency_window} AS weight, origin) > leader AS is_open",
        )
        .selectExpr("*", "bool_or(is_open) OVER (PARTITION BY message) AS is_contested")
        .where("is_contested")
        .drop("is_contested")
    )


def _score_competing_origins(ambiguous: DataFrame, shared: DataFrame) -> DataFrame:
    """Return the ``weight`` and latest source of each subset of an ambiguous quote that could win.

    Identical quotes are deduplicated, as are sources with the same shared passages. Each overlap
    between a quote and a source is then treated as a single passage in the as-of join.
    """
    replies = ambiguous.groupBy("message", "to_beat").agg(
        F.expr("bit_xor(xxhash64(passage, weight)) AS quote")
    )
    quotes = (
        ambiguous.join(replies.select("message", "quote"), "message")
        .groupBy("quote", "passage", "weight")
        .agg(F.bool_or("is_open").alias("is_open"))
    )
    quotes = stage(quotes, "quotes")
    shared = join_lookup(
        shared, quotes.select("passage").distinct(), ["passage"], "semi"
    )
    fingerprint = "bit_xor(xxhash64(passage)) OVER (PARTITION BY message) AS wording"
    shared = stage(shared.selectExpr("*", fingerprint), "wordings")
    passage_sets = shared.select("wording", "passage").distinct()
    pairs = join_lookup(quotes.where("is_open"), passage_sets, ["passage"]).select(
        "quote", "wording"
    )
    overlaps = stage(
        pairs.distinct()
        .join(quotes, "quote")
        .join(passage_sets, ["wording", "passage"], "semi")
        .groupBy("quote", "wording")
        .agg(
            F.expr("bit_xor(xxhash64(passage)) AS passage"),
            F.sum("weight").alias("weight"),
        ),
        "parts",
    )
    quoted = join_lookup(replies, overlaps.drop("wording").distinct(), ["quote"])
    sources = shared.select("message", "wording").distinct()
    authored = join_lookup(
        sources, overlaps.select("wording", "passage").distinct(), ["wording"]
    )
    candidates = _with_latest_origin(quoted.where("weight >= to_beat"), authored)
    return candidates.where("origin IS NOT NULL").select("message", "weight", "origin")


def _with_thread_roots(parents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return each reply's ``parent_id``, thread root as ``ancestor_id``, and depth as ``turn``.

    Uses pointer jumping: each pass doubles the distance covered and rewrites only unresolved rows.
    """
    with_parent_ids = join_lookup(
        parents, ids.selectExpr("message AS origin", "message_id AS id"), ["origin"]
    )
    pending = with_parent_ids.selectExpr(
        "message",
        "id AS parent_id",
        "origin AS ancestor",
        "id AS ancestor_id",
        "1L AS turn",
    )
    pending, resolved = stage(pending, "replies"), []
    while not pending.isEmpty():
        ancestors = reduce(DataFrame.union, resolved, pending).selectExpr(
            "message AS ancestor", "struct(ancestor, ancestor_id, turn) AS further"
        )
        updated = join_lookup(pending, ancestors, ["ancestor"], "left").selectExpr(
            *("message", "parent_id"),
            "nvl(further.ancestor, ancestor) AS ancestor",
            "nvl(further.ancestor_id, ancestor_id) AS ancestor_id",
            "turn + nvl(further.turn, 0) AS turn",
            "further IS NULL AS has_arrived",
        )
        updated = stage(updated, "replies")
        resolved.append(updated.where("has_arrived").drop("has_arrived"))
        pending = updated.where("NOT has_arrived").drop("has_arrived")
    return reduce(DataFrame.union, resolved, pending)
