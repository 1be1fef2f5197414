"""Tests for the corpus pipeline, using sample documents with injected synthetic cases."""

from collections import Counter

import corpus_pipeline
from patronmap.llm.staging import store
from tests.llm import plain
from tests.llm.corpus import documents, make_edge_case_rows, prose, read_sample_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_removes_its_injected_case_and_keeps_the_rest(spark, data_dir):
    sample = [tuple(row.values()) for row in read_sample_table(data_dir, "documents")]
    high_quality_ids = {
        row["doc_id"]
        for row in read_sample_table(data_dir, "labels")
        if row["quality"] == 1
    }
    words = [
        word
        for row in sample
        if row[0] in high_quality_ids and row[2] == "en"
        for word in row[1].split()
    ]
    first, second, third = (" ".join(words[start::3][:2000]) for start in range(3))
    benchmark_text = read_sample_table(data_dir, "benchmark")[0]["text"]
    injected = {
        -21: prose(1, 300, "абвгд"),
        -23: first,
        -22: first,
        -24: f"{second} and",
        -25: second,
    }
    injected[-26] = f"{third} {benchmark_text}"
    extra_rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected.items(), (-22, first), *make_edge_case_rows()]
    ]
    docs_df = documents(spark, [*sample, *extra_rows], SCHEMA)
    ids_by_stage = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, data_dir), name)
        rows = docs_df.collect()
        ids_by_stage[name] = sorted(
            row.doc_id for row in rows if row.doc_id in injected
        )
        assert docs_df.dtypes == input_dtypes and len(rows) > 0.75 * len(sample)
    assert ids_by_stage == {
        "language_id": [-26, -25, -24, -23, -22, -22],
        "exact_dedup": [-26, -25, -24, -22],
        "simhash_near_dedup": [-26, -25, -22],
        "decontamination": [-26, -25, -22],
    }
    (decontaminated,) = (row for row in rows if row.doc_id == -26)
    assert plain.tokenize_for_decontamination(
        decontaminated.text
    ) == plain.tokenize_for_decontamination(third) and decontaminated.n_chars == len(
        decontaminated.text
    )

    packed_token_counts = Counter()
    for piece in (
        corpus_pipeline.pack(spark, docs_df, data_dir)
        .selectExpr("inline(pieces)")
        .collect()
    ):
        packed_token_counts[piece.doc_id] += piece.length
    encoded = plain.token_ids([(row.doc_id, row.text) for row in rows], 2)
    assert packed_token_counts == Counter(
        doc_id for doc_id, ids in encoded for _ in ids
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
