"""Record linkage: identify the enrolment records that belong to the same child.

Records are first grouped into chains (the ``trail`` column). A student id is a child's "own id",
and forms a single chain, as long as its records are consistent apart from typos. It is not an own
id if two children share it in one year, and stops being one from the year it is reassigned. The
remaining records are chained by id, school, birth date and gender. Conflicting birth dates are
compared by similarity and by the number of years they appear in, regardless of record counts.

Chains are then linked at their endpoints: a chain missing from the next year is matched to one
missing from the previous year. An unmatched chain may still be a duplicate entry of another in the
same year. Two chains are linked only if each is the other's only candidate. Candidates are
aggregated per match key rather than compared pairwise, so a very common birth date causes no join
explosion and produces no links.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.ages import census_day
from rollbook.functions.text import Sql, all_not_null, string_literal
from rollbook.operators.components import connected_components
from rollbook.operators.counting import count_by
from rollbook.operators.groups import BUSIEST_GROUPS, HOT_GROUP_ROWS
from rollbook.operators.joins import bloom_prefilter, sparse_join
from rollbook.session import (
    run_concurrently,
    get_shuffle_partitions,
    compute_num_partitions,
)
from rollbook.sources.workspace import stage

RECORD_COLUMNS = (
    "student_id",
    "school_year",
    "school_id",
    "class_code",
    "gender",
    "dob",
)
_COUNTED_RECORD_COLUMNS = (*RECORD_COLUMNS, "n_rows", "declares_past")

# Unknown birth dates are entered as a placeholder or as a date within the school year itself.
_IS_INVALID_DOB = f"dob = DATE'1900-01-01' OR dob > {census_day()}"

# An id counts as reassigned if at least this many of six attributes mismatch between its successive
# years: birth year, birth month, birth day, gender, school and class progression.
ID_REUSE_MISMATCH_THRESHOLD = 4

_BIRTH_PARTS = ("year(birth)", "month(birth)", "day(birth)")
# Each pair of birth date parts, to tolerate a typo in the third.
_PARTIAL_BIRTH_KEYS = [", ".join(parts) for parts in combinations(_BIRTH_PARTS, 2)]
# Ranked keys that two endpoints must match on, in addition to gender. Rank 1 is the most reliable.
# The others allow a date typo or a school change, and require ``declares_past`` on the later record.
MATCH_KEYS = (
    (1, "school_id, birth"),
    (1, "student_id, birth"),
    *((2, f"school_id, {birth_key}") for birth_key in _PARTIAL_BIRTH_KEYS),
    (3, "birth"),
)


def link_records(enrolment: DataFrame, hot_id_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Return each distinct record with its ``n_rows``, ``has_own_id`` and ``child_id``.

    ``child_id`` is the lowest of the child's own student ids or, if there are none, a surrogate key
    above 2^62 hashed from a record. No child has two own ids in the same year. Ids with more than
    ``hot_id_rows`` rows are salted across all tasks to avoid skew, which does not affect the result.
    """
    records = _with_record_chains(enrolment, hot_id_rows)
    successor_links, duplicate_links = run_concurrently(
        records.sparkSession,
        lambda: stage(
            _mutual_best_links(_unique_candidate_links(_chain_endpoints(records))),
            "successions",
        ),
        lambda: stage(_duplicate_entry_links(records), "second_entries"),
    )
    matched_chains = successor_links.selectExpr(
        "explode(array(earlier, later)) AS later"
    )
    links = successor_links.unionByName(
        duplicate_links.join(matched_chains, "later", "anti")
    )
    components = connected_components(
        links.selectExpr("0 AS graph", "earlier AS a", "later AS b")
    )
    valid_components = stage(
        _drop_conflicting_components(components, records), "linked"
    )
    return sparse_join(records, valid_components, ["trail"], "left").selectExpr(
        *RECORD_COLUMNS,
        "n_rows",
        "has_own_id",
        "coalesce(component, trail) AS child_id",
    )


def _with_record_chains(enrolment: DataFrame, hot_id_rows: int) -> DataFrame:
    """Return distinct records with their chain's id, ``birth``, ``sex`` and neighbouring years.

    Rows with a regular id are shuffled once and resolved within their partition. Hot ids, null ids
    and ids with multiple birth dates in one year are resolved with joins.
    """
    hot_ids = (
        count_by(enrolment.where(all_not_null("student_id")), "student_id")
        .where(f"n > {hot_id_rows}")
        .orderBy(F.desc("n"), "student_id")
        .limit(BUSIEST_GROUPS)
    )
    hot_ids, num_partitions = run_concurrently(
        enrolment.sparkSession,
        lambda: stage(hot_ids, "hot-ids"),
        lambda: compute_num_partitions(enrolment),
    )
    flagged = enrolment.join(F.broadcast(hot_ids), "student_id", "left")
    is_regular = F.expr("student_id IS NOT NULL AND n IS NULL")
    regular = _deduplicate_records(
        flagged.where(is_regular).repartition(num_partitions, "student_id")
    )
    regular = stage(_resolve_ids_in_place(regular), "trails")
    unresolved = _deduplicate_records(flagged.where(~is_regular))
    unresolved = stage(
        unresolved.union(regular.where("is_doubtful").select(unresolved.columns)),
        "records",
    )

    chain_keys = ("student_id", "school_id", "birth", "sex")
    chain_hash = f"IF({all_not_null(*chain_keys)}, xxhash64({', '.join(chain_keys)}), xxhash64({', '.join(RECORD_COLUMNS)}))"
    chain_id = f"IF(has_own_id, student_id, shiftrightunsigned({chain_hash}, 2) + shiftleft(1L, 62))"
    return (
        regular.where("NOT is_doubtful")
        .drop("is_doubtful")
        .unionByName(stage(_resolve_ids_with_joins(unresolved), "other-trails"))
        .withColumn("trail", F.expr(chain_id))
    )


def _deduplicate_records(enrolment: DataFrame) -> DataFrame:
    return enrolment.groupBy(*RECORD_COLUMNS).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("bool_or(status IN ('P', 'R', 'T')) AS declares_past"),
        F.expr(f"IF({_IS_INVALID_DOB}, NULL, dob) AS birth"),
        F.expr("upper(trim(gender)) AS sex"),
    )


def _resolve_ids_in_place(records: DataFrame) -> DataFrame:
    """Resolve ids by collecting records per id and year; ``is_doubtful`` ids pass through as is."""
    payload_columns = [
        name for name in records.columns if name not in ("student_id", "school_year")
    ]
    return (
        _aggregate_id_years(
            records, f"collect_list(struct({', '.join(payload_columns)})) AS records"
        )
        .selectExpr("*", "inline(records)")
        .selectExpr(*_resolved_columns("is_own AND NOT is_doubtful"), "is_doubtful")
    )


def _resolve_ids_with_joins(records: DataFrame) -> DataFrame:
    """Resolve ids with any number of records using a salted join on id and year.

    Each id-year aggregate is replicated once per salt among its records, so the records of a
    placeholder id can be spread across all tasks.
    """
    salt = f"pmod(hash({', '.join(RECORD_COLUMNS)}), {get_shuffle_partitions(records.sparkSession)})"
    records = records.withColumn("salt", F.expr(salt))
    records_with_id = records.where(all_not_null("student_id"))
    id_years = _aggregate_id_years(records_with_id, "collect_set(salt) AS salts")
    own_id_years = (
        id_years.where("is_own")
        .join(_shared_ids(records_with_id), "student_id", "anti")
        .withColumnsRenamed({"student_id": "own_id", "school_year": "own_year"})
        .withColumn("own_salt", F.explode("salts"))
    )
    join_condition = F.expr(
        "student_id = own_id AND school_year <=> own_year AND salt = own_salt"
    )
    return records.join(own_id_years, join_condition, "left").selectExpr(
        *_resolved_columns("own_id IS NOT NULL")
    )


def _resolved_columns(has_own_id: Sql) -> list[Sql]:
    """Build the select list; own ids get their neighbouring years and modal birth date and sex."""
    return [
        *_COUNTED_RECORD_COLUMNS,
        f"{has_own_id} AS has_own_id",
        *(
            f"IF({has_own_id}, {name}, NULL) AS {name}"
            for name in ("previous_year", "next_year")
        ),
        *(
            f"IF({has_own_id}, usual_{name}, {name}) AS {name}"
            for name in ("birth", "sex")
        ),
    ]


def _aggregate_id_years(records: DataFrame, extra_agg: Sql) -> DataFrame:
    """Aggregate to one row per id and year, including the caller's ``extra_agg`` expression.

    ``is_own`` is true until the id is reassigned to another child. The modal birth date and gender
    are computed over those years only. ``is_doubtful`` flags ids with multiple birth dates in a year.
    """
    running_window = "OVER (PARTITION BY student_id ORDER BY school_year)"
    full_window = """OVER (PARTITION BY student_id ORDER BY school_year
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    bitset_aggs = {
        f"trait_{i}": _bitset_agg(expr)
        for i, expr in enumerate((*_BIRTH_PARTS, "sex", "school_id"))
    }
    comparison_aggs = {
        **bitset_aggs,
        "low_class": "min(class_code)",
        "high_class": "max(class_code)",
    }
    # An attribute mismatches only if no record in the year matches any from the id's previous year.
    mismatches = [
        *(f"{name} & last_{name} = 0" for name in bitset_aggs),
        """high_class < last_low_class
            OR low_class - last_high_class > 1L + school_year - previous_year""",
    ]
    id_years = records.groupBy("student_id", "school_year").agg(
        *(F.expr(expr).alias(name) for name, expr in comparison_aggs.items()),
        *(F.max(name).alias(name) for name in ("birth", "sex")),
        F.expr("(min(birth) != max(birth)) IS TRUE AS has_two_births"),
        F.expr(extra_agg),
    )
    return (
        id_years.selectExpr(
            "*",
            *(
                f"lag({name}) IGNORE NULLS {running_window} AS last_{name}"
                for name in comparison_aggs
            ),
            f"lag(school_year) {running_window} AS previous_year",
        )
        .selectExpr(
            "*",
            f"max({_count_true(mismatches)}) {running_window} < {ID_REUSE_MISMATCH_THRESHOLD} AS is_own",
        )
        .selectExpr(
            "* EXCEPT (birth, sex)",
            f"lead(IF(is_own, school_year, NULL)) {running_window} AS next_year",
            f"mode(IF(is_own, birth, NULL), true) {full_window} AS usual_birth",
            f"mode(IF(is_own, sex, NULL), true) {full_window} AS usual_sex",
            f"max(has_two_births) {full_window} AS is_doubtful",
        )
    )


def _shared_ids(records: DataFrame) -> DataFrame:
    """Return ids whose birth dates in some year cannot all be typos of the best-supported date.

    A date's support is the number of years it appears in for the id. Dates that differ in one part
    count as typos unless their combined support exceeds the best date's. More dissimilar dates count
    only if they have less combined support, never recur, and come from schools with the best date.
    """
    n_differences = _count_true(
        f"min({part}) != max({part})" for part in (*_BIRTH_PARTS, "sex")
    )
    return (
        records.where(all_not_null("birth"))
        .groupBy("student_id", "birth")
        .agg(
            F.expr("collect_set(struct(school_year)) AS years"),
            F.expr(f"nvl({_bitset_agg('school_id')}, 0) AS schools"),
            F.max("sex").alias("sex"),
        )
        .selectExpr("*", "size(years) AS support", "inline(years)")
        .groupBy("student_id", "school_year")
        .agg(
            F.expr(f"{n_differences} <= 1 AS are_close"),
            F.expr("2 * max(support) - sum(support) AS margin"),
            F.expr("sum(support - 1) = max(support - 1) AS never_recur"),
            F.expr(
                "bit_or(schools) = max(struct(support, schools)).schools AS at_its_schools"
            ),
        )
        .where(
            "NOT IF(are_close, margin >= 0, margin > 0 AND never_recur AND at_its_schools)"
        )
        .select("student_id")
    )


def _bitset_agg(expr: Sql) -> Sql:
    """Hash a group's non-null values into a 64-bit bitset; one in 64 pairs of values collides."""
    return f"bit_or(nvl2({expr}, shiftleft(1L, hash({expr})), NULL))"


def _count_true(conditions: Iterable[Sql]) -> Sql:
    return " + ".join(f"IF({condition}, 1, 0)" for condition in conditions)


def _chain_endpoints(records: DataFrame) -> DataFrame:
    """Return chain ends (``is_earlier``) and starts, keyed by the year after the boundary.

    A record without an own id is both a start and an end. Endpoints adjacent to a year with no
    records, such as those at either edge of the dataset, cannot match and are prefiltered.
    """
    endpoints_expr = """stack(2,
        true, school_year + 1L, next_year, next_year = school_year + 1L,
        false, school_year + 0L, previous_year, previous_year = school_year - 1L
    ) AS (is_earlier, year_after, neighbour, goes_on)"""
    years = records.selectExpr("school_year + 0L AS faced_year").distinct()
    return (
        records.where(all_not_null("school_year"))
        .selectExpr("*", endpoints_expr)
        .where("goes_on IS NOT TRUE")
        .withColumn("faced_year", F.expr("IF(is_earlier, year_after, year_after - 1)"))
        .transform(bloom_prefilter, years, ["faced_year"])
        .withColumns(
            {"school_year": F.col("year_after"), "is_outer_end": F.isnull("neighbour")}
        )
    )


def _match_key(key_columns: Sql) -> Sql:
    """Hash the key definition with ``sex`` and the key's values; null if any value is null."""
    values = ["sex", *key_columns.split(", ")]
    return f"IF({all_not_null(*values)}, xxhash64({string_literal(key_columns)}, {', '.join(values)}), NULL)"


def _duplicate_entry_links(records: DataFrame) -> DataFrame:
    """Link chains where exactly two records in a class share a birth date and gender.

    At most one may have an own id. If their student ids match, the dates may differ by a typo.
    """
    class_key = "school_year, school_id, class_code"
    match_keys = [
        _match_key(f"{class_key}, birth"),
        *(
            f"IF(has_own_id, NULL, {_match_key(f'{class_key}, student_id, {birth_key}')})"
            for birth_key in _PARTIAL_BIRTH_KEYS
        ),
    ]
    keyed = records.withColumn("exact_key", F.expr(match_keys[0]))
    without_own_id = keyed.where("NOT has_own_id")
    return (
        bloom_prefilter(keyed.where("has_own_id"), without_own_id, ["exact_key"])
        .unionByName(without_own_id)
        .selectExpr("*", f"explode(array({', '.join(match_keys)})) AS match_key")
        .where(all_not_null("match_key"))
        .groupBy("match_key")
        .agg(
            F.expr("count(*) = 2 AND NOT bool_and(has_own_id) AS is_pair"),
            F.min("trail").alias("lower"),
            F.max("trail").alias("higher"),
            F.expr(
                "coalesce(max(trail) FILTER (WHERE student_id IS NULL), max(trail)) AS later"
            ),
        )
        .where("is_pair")
        .selectExpr("IF(later = higher, lower, higher) AS earlier", "later")
    )


def _unique_candidate_links(endpoints: DataFrame) -> DataFrame:
    """Return a candidate link for each match key with exactly one earlier and one later chain."""
    ranked_keys = ", ".join(
        f"{rank}, {_match_key(key_columns)}" for rank, key_columns in MATCH_KEYS
    )
    agg_exprs = []
    for side, condition in (("earlier", "is_earlier"), ("later", "NOT is_earlier")):
        side_filter = f"FILTER (WHERE {condition})"
        agg_exprs += [
            f"min(trail) {side_filter} AS {side}",
            f"min(trail) {side_filter} = max(trail) {side_filter} AS {side}_is_alone",
            f"max(class_code) {side_filter} AS {side}_class",
        ]
    return (
        endpoints.selectExpr(
            "*", f"stack({len(MATCH_KEYS)}, {ranked_keys}) AS (rank, match_key)"
        )
        .where("match_key IS NOT NULL AND (rank = 1 OR is_earlier OR declares_past)")
        .groupBy("school_year", "rank", "match_key")
        .agg(
            *map(F.expr, agg_exprs),
            # Two own-id chains must be sequential. Only a standalone record may fill a gap.
            F.expr(
                "bool_and(is_outer_end) OR NOT bool_and(has_own_id) AS do_not_overlap"
            ),
        )
        .where("earlier_is_alone AND later_is_alone AND do_not_overlap")
        .where("coalesce(later_class - earlier_class BETWEEN 0 AND 2, true)")
        .select("school_year", "rank", "earlier", "later")
    )


def _mutual_best_links(candidates: DataFrame) -> DataFrame:
    """Keep links where neither endpoint has another candidate of equal or better rank."""
    conditions = []
    for side, other_side in (("earlier", "later"), ("later", "earlier")):
        rank_window = f"OVER (PARTITION BY {side}, school_year ORDER BY rank)"
        conditions.append(
            f"min({other_side}) {rank_window} = max({other_side}) {rank_window}"
        )
    return (
        candidates.repartition("earlier", "school_year")
        .groupBy("earlier", "later", "school_year")
        .agg(F.min("rank").alias("rank"))
        .selectExpr("earlier", "later", f"{' AND '.join(conditions)} AS is_best")
        .where("is_best")
        .drop("is_best")
    )


def _drop_conflicting_components(
    components: DataFrame, records: DataFrame
) -> DataFrame:
    """Map each linked ``trail`` to its ``component``, dropping components with conflicting ids.

    Two own ids in the same year mean that one record was matched to two different children.
    """
    members = components.selectExpr(
        "component", "explode(array(node, component)) AS trail"
    )
    conflicts = (
        records.where(f"has_own_id AND {all_not_null('school_year')}")
        .select("trail", "school_year")
        .transform(sparse_join, members.distinct(), ["trail"])
        .groupBy("component", "school_year")
        .agg(F.expr("min(trail) != max(trail) AS is_clash"))
        .where("is_clash")
    )
    return components.join(conflicts, "component", "anti").selectExpr(
        "node AS trail", "component"
    )
