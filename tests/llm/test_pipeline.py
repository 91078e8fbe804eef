import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tabfit.llm import queries
from tabfit.tables.workspace import materialize
from tests.llm.corpus import edge_case_rows, random_text, table

REPORT_QUERIES = [
    queries.repeated_text_removal,
    queries.source_mix,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.near_copy_components,
    queries.packed_sequences,
    queries.url_verdicts,
    queries.document_languages,
    queries.near_duplicate_embeddings,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_tables(small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        small_tables.frame(name).limit(0).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("report", REPORT_QUERIES, ids=lambda report: report.__name__)
def test_empty_tables_produce_empty_results(spark, empty_tables, report):
    assert report(spark, empty_tables).collect() == []


def test_each_stage_processes_previous_stage_output(spark, folder):
    # "zonk" is a synthetic toxic term.
    texts = {n: random_text(n, 100) + " zonk" * (n % 4 == 0) for n in range(1, 120)}
    passage = random_text(500, 150, "klmnop")
    texts |= {200: texts[1].replace("a", "A"), 201: passage}
    texts |= {
        202: f"{random_text(202, 200)}<{passage}",
        203: f"{passage}>{random_text(203, 200)}",
    }
    labels_df = spark.range(100).selectExpr("id AS doc_id", "int(id % 4 = 0) AS toxic")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    docs_df = table(spark, [*texts.items(), *edge_case_rows(300)]).withColumns(
        {
            "source": F.nullif(F.col("doc_id") % 3, F.lit(0)).cast("string"),
            "n_chars": F.lit(-1),
        }
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")

    columns, outputs = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, folder), name)
        outputs.append(docs_df.collect())
    non_toxic, deduped, trimmed, mixed, packed = (
        [row.doc_id for row in rows] for rows in outputs
    )

    assert (
        set(texts) - set(non_toxic) == set(range(4, 120, 4))
        and non_toxic.count(306) == 3
    )
    assert set(non_toxic) - set(deduped) == {200, 301, 302} and deduped.count(306) == 2
    assert set(deduped) - set(trimmed) == {201}
    changed = {row.doc_id: row.text for row in outputs[2] if row.n_chars >= 0}
    assert changed == {
        202: f"{random_text(202, 200)}<",
        203: f">{random_text(203, 200)}",
    }
    assert set(mixed) <= set(trimmed) and len(set(mixed)) < len(mixed)
    assert {(row.score, row.copies, row.document) for row in outputs[3]} == {
        ("score", "copies", "document")
    }
    assert set(packed) == set(mixed) and sum(
        row.piece == 0 for row in outputs[4]
    ) == len(mixed)


def test_removes_duplicate_passage_over_50_words_below_byte_threshold(spark, folder):
    passage = random_text(1, 51, "klmnop")
    at_limit = random_text(2, 50, "klmnop")
    assert len(passage) + 2 < queries.MIN_REPEAT_BYTES
    texts = [
        f"one {passage} two",
        f"três\n{passage}",
        passage,
        f"a {at_limit} b",
        f"c {at_limit} d",
    ]
    docs_df = table(spark, enumerate(texts)).withColumn("n_chars", F.length("text"))
    trimmed_df = corpus_pipeline.cut_repeats(spark, docs_df, folder)
    expected = {0: "one  two", 1: "três\n", 3: texts[3], 4: texts[4]}
    assert trimmed_df.columns == docs_df.columns
    assert sorted(trimmed_df.select("doc_id", "text", "n_chars").collect()) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]
