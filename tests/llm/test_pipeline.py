"""Tests for each corpus pipeline stage, using targeted synthetic records and edge-case rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from airtally.llm.frames import checkpoint_frame
from airtally.sources.tables import create_literal_df
from tests.llm.corpus import make_documents_df, apply_random_edits, generate_text
from tests.support import collect_sorted_rows

EXTRA_FIELDS = {
    "lang": "string",
    "source": "string",
    "key": "int",
    "row": "int",
    "language": "int",
}
CLEAN_DOC_IDS = set(range(40))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    rng = random.Random(23)
    benchmark_text = generate_text(rng, 20, "abcde")
    texts = [
        generate_text(rng, 200, "abcde" if n % 2 else "vwxyz") for n in CLEAN_DOC_IDS
    ]
    rows = [
        (n, text, "aa" if n % 2 else "zz", f"s{n % 3}") for n, text in enumerate(texts)
    ]
    rows += [
        rows[0],
        (None, generate_text(rng, 20_000, "abcde"), None, None),
        (50, None, "aa", "s0"),
        (51, "", None, "s0"),
        (52, "1 2 3", "zz", "s0"),
        (60, texts[1], "aa", "s1"),
        (61, apply_random_edits(rng, texts[2], 1), "zz", "s1"),
        (
            70,
            f"{generate_text(rng, 90, 'abcde')} {benchmark_text} {generate_text(rng, 90, 'abcde')}",
            "aa",
            "s2",
        ),
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    docs = make_documents_df(spark, [(*row, 1, 2, 3) for row in rows], **EXTRA_FIELDS)
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = create_literal_df(
        spark, [(0, benchmark_text)], {"item_id": "bigint", "text": "string"}
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_matches_end_to_end_run(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    input_dtypes, id_counts_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_frame(stage(spark, docs, planted))
        assert docs.dtypes == input_dtypes
        id_counts_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")
        )
    assert id_counts_by_stage["language_id"] == Counter(
        [*CLEAN_DOC_IDS, None, 0, 60, 61, 70]
    )
    assert id_counts_by_stage["near_duplicates"] == Counter([*CLEAN_DOC_IDS, None, 70])
    assert id_counts_by_stage["decontamination"] == Counter([*CLEAN_DOC_IDS, None])
    assert id_counts_by_stage["source_mix"] == Counter(
        [*CLEAN_DOC_IDS, *CLEAN_DOC_IDS, None]
    )

    stored_rows = sorted(
        corpus_pipeline.run(spark, planted).collect(), key=lambda row: row.start
    )
    assert (
        Counter(row.doc_id for row in stored_rows) == id_counts_by_stage["source_mix"]
    )
    assert [row.start for row in stored_rows] == [
        0,
        *(row.start + row.n_tokens for row in stored_rows[:-1]),
    ]


def test_every_stage_handles_empty_input(spark, planted):
    empty_df = make_documents_df(spark, [], **EXTRA_FIELDS)
    assert all(
        stage(spark, empty_df, planted).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
