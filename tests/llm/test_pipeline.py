"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from clicksieve.llm.pieces import default_model_path
from clicksieve.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    collect_documents,
)
from tests.support import read_records


def test_each_stage_processes_previous_stage_output(spark, medium_dir):
    input_rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_records(medium_dir, "documents")
    ]
    # The injected documents, including the insults, are synthetic test data.
    injected_rows = {
        "toxic": (
            8000,
            f"{random_text(10, 50)}. You stupid idiot, you worthless pathetic loser. {random_text(11, 50)}",
            "a",
        ),
        "older copy": (8001, random_text(12, 300), "a"),
        "newer copy": (8002, random_text(12, 300).upper(), "a"),
        "near copy": (8003, random_text(12, 300).replace(" ", "\n"), "a"),
    }
    df = make_documents(
        spark, input_rows + EDGE_CASE_ROWS + list(injected_rows.values())
    )
    stage_counts = []
    stage_counts.append(Counter(collect_documents(df)))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, medium_dir))
        stage_counts.append(Counter(collect_documents(df)))
        assert set(stage_counts[-1]) < set(stage_counts[-2])
    retained_names = [
        {name for name, row in injected_rows.items() if row in counts}
        for counts in stage_counts[1:4]
    ]
    assert retained_names == [
        {"older copy", "newer copy", "near copy"},
        {"newer copy", "near copy"},
        {"newer copy"},
    ]
    assert set(stage_counts[3].values()) == {1} and set(stage_counts[4].values()) == {
        1,
        2,
        3,
    }

    tokenized = corpus_pipeline.tokenize(spark, df, medium_dir).collect()
    decode = sentencepiece.SentencePieceProcessor(
        model_file=default_model_path()
    ).decode
    assert Counter((row.doc_id, decode(row.token_ids)) for row in tokenized) == Counter(
        r[:2] for r in stage_counts[4].elements()
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)] * 2, [(1, "one text", None)]]
)
def test_handles_empty_null_and_single_row_input(spark, tmp_path, rows):
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens", "lossless"]
    assert [row.doc_id for row in result_df.collect()] == [
        doc_id for doc_id, text, _ in rows if text
    ]
