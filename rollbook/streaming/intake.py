"""Track data entry progress from a stream of student records."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollbook.functions.text import all_not_null
from rollbook.sources.feeds import Feed
from rollbook.streaming.batches import build_counts_writer


def build_daily_intake_writer(enrolment_feed: Feed, folder: str) -> DataStreamWriter:
    """Build a writer that counts new and incomplete records by entry day and school year.

    Rows are deduplicated on all columns, however far apart they arrive. The state store holds each
    distinct record once, plus two counters per day and year.
    """
    records_df = (
        enrolment_feed.rows(needs=["recorded_at"])
        .where(all_not_null("recorded_at"))
        .dropDuplicates()
    )
    is_complete = all_not_null("student_id", "class_code", "gender", "dob")
    counts_df = records_df.groupBy(
        F.expr("CAST(recorded_at AS DATE) AS entry_day"), "school_year"
    ).agg(
        F.expr("count(*) AS n_records"),
        F.expr(f"count_if(NOT ({is_complete})) AS n_incomplete"),
    )
    return build_counts_writer(enrolment_feed, counts_df, folder)
