import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallymill.llm import jobs
from tallymill.llm.byte_bpe import decode_ids
from tallymill.llm.corpus import SCHEMAS
from tallymill.sources.warehouse import Outputs
from tests.llm.samples import make_documents, make_edge_case_rows, prose
from tests.support import Stopped, make_arrow_table, values

BENCHMARK_TEXT = prose(500, 30)
# The token is a fake credential.
TEXT_WITH_SECRET = f'{prose(3, 150)} token = "{"5eed" * 10}"'


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts = {n: prose(n, 150) for n in range(40)} | {
        n: prose(n, 150).replace(" ", "$$$ ") for n in range(40, 70)
    }
    texts |= {
        2: f"{prose(2, 150)} {BENCHMARK_TEXT}",
        3: TEXT_WITH_SECRET,
        70: texts[1],
        71: f"{texts[1]} more",
        72: texts[45],
    }
    tables = {
        "documents": [
            {"doc_id": n, "text": text, "n_chars": len(text)}
            for n, text in texts.items()
        ],
        "labels": [{"doc_id": n, "quality": int(n < 40)} for n in range(70)],
        "benchmark": [(1, BENCHMARK_TEXT)],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(SCHEMAS[name], rows), path / f"{name}.parquet")
    return str(path)


def test_pipeline_applies_all_stages_and_resumes_after_interruption(
    spark, folder, tmp_path, stop_at
):
    stop_at("decontamination")
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    encoded_df = corpus_pipeline.run(spark, folder, str(tmp_path))

    stage_tables = [
        Outputs(spark, str(tmp_path)).table(name) for name, _ in corpus_pipeline.STAGES
    ]
    assert [
        (len(table.live_versions()), table.read().count()) for table in stage_tables
    ] == [(1, n) for n in (42, 40, 39, 39, 39)]
    assert all(
        table.read().columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for table in stage_tables[:-1]
    )
    expected = {n: prose(n, 150) for n in range(40) if n != 2} | {
        3: f'{prose(3, 150)} token = "<secret>"'
    }
    decoded = values(
        decode_ids(encoded_df, jobs.load_byte_vocabulary()), "doc_id", "decoded"
    )
    assert {doc_id: text.decode() for doc_id, text in decoded} == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    docs = make_documents(make_edge_case_rows())
    result_df = stage(spark, docs, folder)
    assert result_df.dtypes == docs.dtypes or name == "byte_bpe"
    if name == "quality_classifier":
        assert set(values(result_df, "doc_id", "text")) <= set(make_edge_case_rows())
    else:
        assert len(result_df.collect()) == len(make_edge_case_rows()) - 2 * (
            name == "near_dedup"
        )
    assert stage(spark, make_documents([]), folder).collect() == []
