"""Check end to end that each pipeline stage processes the previous stage's output."""

from collections import defaultdict

import corpus_pipeline
from tests.llm.corpus import make_documents, edge_case_rows, generate_prose
from tests.support import make_df, collect_dicts


def _run(spark, data_dir, rows, labels):
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return collect_dicts(corpus_pipeline.run(spark, str(data_dir)))


def test_removes_low_quality_and_duplicate_text_and_preserves_clean_documents(
    spark, tmp_path, library_tokenizer
):
    clean = {n: generate_prose(100 + n, 40 + 30 * n) for n in range(30)}
    # Simulate low-quality text with uppercase words and exclamation marks.
    low_quality = {
        n: "!! ".join(generate_prose(n).split()).upper() for n in range(30, 45)
    }
    duplicates = {
        50: clean[3],
        51: clean[4].replace(". ", ".\n"),
        52: f"{generate_prose(52, 300)}|{clean[1]}",
    }
    labels = [(n, 1) for n in range(25)] + [(n, 0) for n in range(30, 40)]
    pieces = _run(
        spark,
        tmp_path,
        [*(clean | low_quality | duplicates).items(), *edge_case_rows()],
        labels,
    )

    token_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids[piece["doc_id"]] += piece["ids"]
    texts = {
        n: library_tokenizer.decode(token_ids[n][:-1])
        for n in range(100)
        if n in token_ids
    }
    assert texts == clean | {52: f"{generate_prose(52, 300)}|"}


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert _run(spark, tmp_path, [], []) == []
