"""End-to-end tests for the jobs and the pipeline, reading from a source folder."""

from __future__ import annotations

import hashlib
import struct

import duckdb
import pytest

import corpus_pipeline
from rollbook.definitions import load_sql_definition
from rollbook.llm import jobs
from rollbook.llm.bpe import with_decoded_bytes
from rollbook.llm.vocabularies import BYTE_LEVEL_RANKS, tokenizer_file
from rollbook.session import run_concurrently
from tests.llm.support import PROSE, make_documents, make_df, sample, make_source
from tests.support import assert_rows, get_sample_folder

TABLES = ("documents", "pages", "benchmark", "labels", "conversations")
JOBS = [
    jobs.page_texts,
    jobs.token_round_trip,
    jobs.quality_verdicts,
    jobs.secret_findings,
    jobs.duplicate_classes,
    jobs.benchmark_overlap,
    jobs.url_verdicts,
    jobs.personal_data_findings,
    jobs.quality_scores,
    jobs.conversation_faults,
    jobs.strongest_phrases,
]


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.url_verdicts, "url_verdicts"),
        (jobs.benchmark_overlap, "benchmark_hits"),
        (jobs.strongest_phrases, "strongest_phrases"),
    ],
)
def test_job_matches_sql_definition(spark, job, name):
    source = get_sample_folder("sf0.001")
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'"
            )
        expected = connection.sql(load_sql_definition(name))
        assert_rows(job(spark, source), " ".join(expected.columns), expected.fetchall())


def test_reports_secrets_pii_and_tokens_per_document(spark, tmp_path):
    # The password and the address are fake.
    texts = ["a 192.0.2.1 a@b.c passwd=madeup", "a", None]
    source = make_source(tmp_path, documents=make_documents(texts))

    secret_spans = b"assign:18:31"
    pii_spans = b"email:12:17,ip:2:11"
    assert_rows(
        jobs.secret_findings(spark, source).where("doc_id != 1"),
        "n_assign n_access n_hex base_sha256 spans",
        [
            (1, 0, 0, sha256(secret_spans), secret_spans.decode()),
            (0, 0, 0, sha256(b""), ""),
        ],
    )
    assert_rows(
        jobs.personal_data_findings(spark, source).where("doc_id != 1"),
        "n_email n_ip n_card n_phone base_sha256 spans",
        [
            (1, 1, 0, 0, sha256(pii_spans), pii_spans.decode()),
            (0, 0, 0, 0, sha256(b""), ""),
        ],
    )
    assert_rows(
        jobs.token_round_trip(spark, source).where("doc_id != 0"),
        "n_tokens ids_sha256 decoded_sha256",
        [
            (1, sha256(struct.pack("<I", 64)), sha256(b"a")),
            (0, sha256(b""), sha256(b"")),
        ],
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    source = make_source(
        tmp_path, **{name: sample(name).where("false") for name in TABLES}
    )
    actions = [
        lambda job=job: job(spark, source).collect()
        for job in [*JOBS, corpus_pipeline.run]
    ]
    assert run_concurrently(spark, *actions) == [[]] * len(actions)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The texts are synthetic and the embedded token is fake.
    question = (
        "Which river runs through the old town before it reaches the southern lake?"
    )
    clean_text = "Gardeners usually plant tulips in autumn, when the soil has cooled but is still soft."
    texts = [
        PROSE,
        PROSE,
        PROSE.replace("coast", "shore"),
        None,
        "",
        "buy now " * 100_000,
        f"Our teacher asked a hard question today. {question}",
        f"{clean_text} The shop's token = madeup123 was printed on every receipt last year.",
        PROSE,
    ]
    docs = make_documents(texts, doc_id=[*range(8), 0]).selectExpr(
        "*",
        "STRING(NULL) AS lang",
        "'web' AS source",
        "0L AS n_chars",
        "'r' AS row",
        "0 AS kept",
    )
    source = make_source(
        tmp_path, documents=docs, benchmark=make_df(item_id=[0], text=[question])
    )

    result = corpus_pipeline.run(spark, source)

    decoded_df = with_decoded_bytes(result, tokenizer_file(BYTE_LEVEL_RANKS))
    expected_texts = {0: PROSE, 7: texts[7].replace("madeup123", "[SECRET]")}
    expected = [
        (doc_id, text.encode(), len(text), "r", 0)
        for doc_id, text in expected_texts.items()
    ]
    assert_rows(decoded_df, "doc_id decoded n_chars row kept", expected)


@pytest.mark.parametrize(
    ("name", "staying"),
    [
        ("quality_rules", [2, 2, 2, None]),
        ("near_duplicates", [0, 2, 3, None]),
        ("decontamination", [0, 1, 2, 2, 2, None]),
        ("secret_scan", [0, 1, 2, 2, 2, 3, None]),
        ("byte_bpe", [0, 1, 2, 2, 2, 3, None]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, staying):
    # The token is fake.
    texts = [
        None,
        "",
        PROSE,
        PROSE,
        f"{PROSE} So.",
        "buy now " * 50_000 + "token=madeup",
        PROSE,
    ]
    docs = make_documents(texts, doc_id=[0, 1, 2, 2, 2, 3, None]).selectExpr(
        *(
            "*",
            "STRING(NULL) AS lang",
            "STRING(NULL) AS source",
            "BIGINT(NULL) AS n_chars",
        ),
        *("'r' AS row", "'n' AS node"),
    )
    source = make_source(
        tmp_path, benchmark=make_df(item_id=[0, 1], text=["now token", None])
    )

    result = dict(corpus_pipeline.STAGES)[name](spark, docs, source)
    assert_rows(result, "doc_id row node", [(doc_id, "r", "n") for doc_id in staying])
