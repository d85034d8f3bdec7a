"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import generate_text, table

COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
ITEM = generate_text(1000, 20)
PASSAGE = generate_text(1001, 60)
ORIGINAL = generate_text(1002, 3000)
TOXIC_DOC_IDS = set(range(0, 200, 5))
TEXTS = {
    doc_id: generate_text(doc_id, 60, 500) + " grobnak" * 2 * (doc_id in TOXIC_DOC_IDS)
    for doc_id in range(200)
} | {
    300: ORIGINAL,
    301: ORIGINAL,
    302: f"{ORIGINAL} more",
    303: f"{generate_text(303, 80)}<{PASSAGE}>",
    304: f"{generate_text(304, 80)}({PASSAGE})",
    305: f"{generate_text(305, 80)} {ITEM}",
    306: None,
    307: "",
    None: generate_text(308, 50),
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        dict(zip(COLUMN_TYPES, (doc_id, text, None, "web", len(text or ""))))
        for doc_id, text in TEXTS.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(rows + rows[1:2], pa.schema(COLUMN_TYPES)),
        data_dir / "documents.parquet",
    )
    toxic_labels = pa.array(
        [int(doc_id in TOXIC_DOC_IDS) for doc_id in range(200)], pa.int32()
    )
    pq.write_table(
        pa.table({"doc_id": range(200), "toxic": toxic_labels}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_stages_produce_expected_output_and_rerun_skips_completed_stages(
    spark, tables, tmp_path, monkeypatch
):
    packed_pieces = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    non_toxic, doc_deduped, substring_deduped, decontaminated = (
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:4]
    )
    ids_by_stage = [
        set(output["doc_id"].to_pylist())
        for output in (non_toxic, doc_deduped, substring_deduped, decontaminated)
    ]
    assert all(
        output.schema.names == list(COLUMN_TYPES)
        for output in (non_toxic, doc_deduped, substring_deduped, decontaminated)
    )
    assert [
        before - after
        for before, after in zip([set(TEXTS), *ids_by_stage], ids_by_stage)
    ] == [TOXIC_DOC_IDS, {301, 302, 307}, set(), {305}]
    assert len(doc_deduped) == len(ids_by_stage[1])
    changed_rows = [
        (row["text"], row["n_chars"])
        for row in substring_deduped.to_pylist()
        if row["text"] != TEXTS[row["doc_id"]]
    ]
    assert changed_rows == [
        (f"{generate_text(304, 80)}()", len(generate_text(304, 80)) + 2)
    ]
    assert {piece.doc_id for piece in packed_pieces} == ids_by_stage[3]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, tables, str(tmp_path)).count() == len(
        packed_pieces
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_accepts_empty_input_with_extra_columns(spark, tables, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, table(spark, [], **COLUMN_TYPES), tables
        ).count()
        == 0
    )
