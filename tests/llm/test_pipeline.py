"""Test that each pipeline stage is applied to the previous stage's output. The email address is synthetic."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpus import make_documents_df, generate_text, records
from tripkit.llm.tables import stored


def test_stages_apply_in_order(spark):
    clean_texts = {i: generate_text(i, 200) for i in range(1, 9)}
    rows = [(i, text, "web" if i % 2 else None) for i, text in clean_texts.items()]
    rows += [
        (10, None, "web"),
        (11, "", "web"),
        (12, "spam " * 100, None),
        rows[0],
        (None, generate_text(50, 50), "web"),
    ]
    rows += [
        (13, clean_texts[2].upper().replace("É", "é"), "web"),
        (14, clean_texts[3] + " and more", None),
    ]
    rows += [(15, f"{generate_text(15, 20_000)} someone@mail.example", "books")]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    outputs = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, ""), name)
        outputs[name] = records(docs_df)

    assert {row["doc_id"] for row in outputs["quality_rules"]} == {
        *clean_texts,
        None,
        13,
        14,
        15,
    }
    assert sorted(row["doc_id"] for row in outputs["jaccard_join"]) == [
        *clean_texts,
        15,
    ]
    masked_texts = clean_texts | {15: f"{generate_text(15, 20_000)} [EMAIL]"}
    assert {r["doc_id"]: (r["text"], r["n_chars"]) for r in outputs["pii"]} == {
        i: (t, len(t)) for i, t in masked_texts.items()
    }
    # The two small sources are upsampled to two epochs, leaving just under 1.5 epochs for the long book.
    copy_counts = Counter(row["doc_id"] for row in outputs["mixing"])
    assert copy_counts == dict.fromkeys(clean_texts, 2) | {15: 1}
    assert (
        Counter(chunk["doc_id"] for chunk in outputs["packing"] if chunk["start"] == 0)
        == copy_counts
    )


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_mixing_and_packing_are_deterministic_after_shuffle_file_loss(spark, request):
    docs_df = make_documents_df(
        spark, [(i, generate_text(i, 40 + i), f"source {i % 3}") for i in range(150)]
    ).repartition(4)

    def mix_and_pack():
        return to_tuples(
            corpus_pipeline.pack(spark, corpus_pipeline.mix(spark, docs_df, ""), "")
        )

    baseline = mix_and_pack()
    request.getfixturevalue("losing_shuffle_files")
    assert_same_rows(mix_and_pack(), baseline)
