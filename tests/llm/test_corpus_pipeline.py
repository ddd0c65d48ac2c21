"""Test that each stage's output feeds the next and that reports cover every input row."""

import hashlib
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import DOCUMENTS_SCHEMA, generate_text
from tripyard.llm import queries
from tripyard.sources import scratch
from tripyard.sources.scratch import materialize


def test_each_stage_removes_its_injected_defects(spark, odd_docs, frame):
    long_text = generate_text(200, 4000)
    injected = [
        (200, long_text),
        (201, f"{long_text} indeed"),
        (202, " ".join(["spam and eggs"] * 40)),
    ]
    injected += [
        (210 + n, f"{generate_text(210 + n)}\nThis page was seen {n} times")
        for n in range(4)
    ]
    injected_df = frame([(*row, "en", "s1") for row in injected], DOCUMENTS_SCHEMA)
    docs = odd_docs.unionByName(injected_df, allowMissingColumns=True)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == odd_docs.dtypes
        outputs[name] = collect_sorted_rows(docs, "doc_id", "text")

    assert set(injected) - set(outputs["quality_rules"]) == {injected[2]}
    assert {injected[3], (211, generate_text(211)), injected[1]} <= set(
        outputs["line_dedup"]
    )
    dropped = Counter(outputs["line_dedup"]) - Counter(outputs["simhash_near_dedup"])
    assert sorted(doc_id for doc_id, _ in dropped.elements()) == [2, 201]
    sample_counts = Counter(outputs["source_mixing"])
    assert (
        set(sample_counts) <= set(outputs["simhash_near_dedup"])
        and max(sample_counts.values()) == 2
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs, "unused").where("start = 0")
    assert collect_sorted_rows(pieces_df, "doc_id") == [
        row[:1] for row in outputs["source_mixing"]
    ]


def test_keeps_shared_passage_once_and_drops_near_duplicate(spark, texts):
    passage = generate_text(300, 60).replace("\n", " ")
    long_text = generate_text(200, 4000)
    pages = [
        f"{generate_text(1)}\n{passage}",
        f"{generate_text(2)}\n{passage}",
        long_text,
        f"{long_text} indeed",
    ]
    stripped_df = materialize(
        corpus_pipeline.strip_boilerplate(spark, texts(*pages), "unused")
    )
    deduplicated_df = corpus_pipeline.keep_one_of_each(spark, stripped_df, "unused")
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (0, pages[0]),
        (1, generate_text(2)),
        (2, long_text),
    ]


def read_parquet_columns(folder) -> set[str]:
    return {
        name
        for path in folder.rglob("*.parquet")
        for name in pq.read_schema(path).names
    }


def test_dedup_leaves_no_text_or_tokens_in_scratch(spark, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    deduplicated_df = corpus_pipeline.keep_one_of_each(
        spark, texts(generate_text(1), generate_text(1)), "unused"
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (0, generate_text(1))
    ]
    assert read_parquet_columns(tmp_path) & {"dropped", "text", "hashes"} == {"dropped"}


def test_run_cleans_up_intermediate_outputs(spark, texts, tmp_path, monkeypatch):
    texts(generate_text(1), generate_text(2)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(scratch, "shared_root", lambda _: f"{tmp_path}/scratch")
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert set(collect_sorted_rows(pieces_df, "doc_id")) == {(0,), (1,)}
    assert read_parquet_columns(tmp_path / "scratch") == set(pieces_df.columns)


def test_empty_input_produces_empty_output(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.fixture
def folder(texts, tmp_path) -> str:
    # The IP address, email address and phone number are synthetic.
    pii_text = "é 10.0.0.1 a@b.example +1 555 010 0199"
    license_text = "MIT License, not GNU Lesser General Public License"
    texts(pii_text, license_text, None).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_pii_report_hashes_matched_spans(spark, folder):
    expected_spans = "email:11:22,ip:2:10,phone:23:38"
    first, _, last = collect_sorted_rows(queries.personal_data_spans(spark, folder))
    assert first == (
        0,
        1,
        1,
        0,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
    assert last == (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), "")


def test_license_report_locates_common_notices(spark, folder):
    assert collect_sorted_rows(queries.license_findings(spark, folder))[1:] == [
        (1, 8, 2, 0, 5, "gpl,mit", "gpl,lgpl,mit", 0.5, "weak_copyleft"),
        (2, 0, 0, None, None, "", "", 0.0, None),
    ]


def test_simhash_report_pads_fingerprint_to_sixteen_digits(spark, folder):
    assert collect_sorted_rows(queries.simhash_groups(spark, folder))[2] == (
        2,
        "0" * 16,
        2,
        True,
    )


def test_language_model_training_excludes_held_out_documents(spark, frame, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(30)]
    rows = [
        (n, generate_text(n), "secret" if is_held_out else "en", "s")
        for n, is_held_out in enumerate(held_out)
    ]
    frame(rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = collect_sorted_rows(queries.predicted_languages(spark, str(tmp_path)))
    assert [row[1:3] for row in predictions] == [
        (is_held_out, "en") for is_held_out in held_out
    ]


@pytest.mark.parametrize(
    "report, table",
    [
        (queries.url_verdicts, "pages"),
        (queries.embedding_groups, "embeddings"),
        (queries.source_mix, "documents"),
        (queries.quality_verdicts, "documents"),
        (queries.texts_without_boilerplate, "documents"),
    ],
)
def test_report_returns_one_row_per_input_row(spark, sample_dir, report, table):
    input_df = queries.read_table(spark, sample_dir, table)
    key_col = input_df.columns[0]
    assert collect_sorted_rows(
        report(spark, sample_dir), key_col
    ) == collect_sorted_rows(input_df, key_col)
