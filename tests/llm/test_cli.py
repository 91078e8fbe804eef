import os

import numpy as np
import pytest

from tabfit.llm.cli import main
from tabfit.llm.queries import TOKENIZER_FILE
from tabfit.tables.bounded import create_local_df
from tabfit.tables.versions import VersionedTable
from tests.llm.corpus import random_text, table
from tests.support import assert_same_rows


@pytest.fixture
def run(spark, folder):
    def run_job(job, input_path, output_table, *options):
        main([job, input_path, f"{folder}/{job}", *map(str, options)])
        return VersionedTable(spark, f"{folder}/{job}/{output_table}").latest()

    return run_job


def test_each_job_reads_latest_upstream_version(spark, folder, run):
    passage = random_text(0, 100, "klmnop")
    texts = [
        random_text(1, 300),
        random_text(1, 300),
        f"{random_text(2, 300)}<{passage}",
        f"{passage}>end",
        None,
    ]
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(texts)] + [
        (9, "other", "mail")
    ]
    table(spark, rows, "doc_id bigint, text string, source string").write.parquet(
        f"{folder}/in"
    )
    VersionedTable(spark, f"{folder}/drop-copies/documents").publish(spark.range(3))

    assert run("drop-copies", f"{folder}/in", "documents").count() == 5
    trimmed_df = run("cut-repeats", f"{folder}/drop-copies/documents", "documents")
    assert trimmed_df.filter("doc_id = 3").first().text == ">end"
    mixed_df = run(
        "mix-sources",
        f"{folder}/cut-repeats/documents",
        "documents",
        "--weight",
        "web",
        1,
    )
    assert {row.doc_id for row in mixed_df.collect()} == {0, 2, 3, 4}
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    options = "--tokenizer", tokenizer_path, "--end-id", 1, "--capacity", 256
    sequences_df = run(
        "pack-sequences", f"{folder}/mix-sources/documents", "sequences", *options
    )
    tokens = [np.frombuffer(row.ids, "<u4") for row in sequences_df.collect()]
    assert (
        max(map(len, tokens)) == 256
        and (np.concatenate(tokens) == 1).sum() == mixed_df.count()
    )


def test_tagging_jobs_train_on_separate_table(spark, folder, run):
    # "zonk" is a synthetic toxic term.
    rows = [
        (n, random_text(n, 30) + " zonk" * (n % 4 == 0), "aa", int(n % 4 == 0))
        for n in range(120)
    ]
    rows += [(n, random_text(n, 30, "qrstuv"), "bb", 0) for n in range(120, 140)]
    train_path = f"{folder}/known"
    input_path = f"{folder}/new"
    table(
        spark, rows, "doc_id bigint, text string, lang string, toxic int"
    ).write.parquet(train_path)
    table(
        spark, [(1, f"{random_text(-1, 30)} zonk"), (4, random_text(-2, 30, "qrstuv"))]
    ).write.parquet(input_path)

    tagged_df = run(
        "tag-toxicity",
        input_path,
        "documents",
        "--train",
        train_path,
        "--labels",
        train_path,
    )
    assert_same_rows(
        tagged_df.selectExpr("doc_id", "score >= 0.5"), [(1, True), (4, False)]
    )
    tagged_df = run("tag-languages", input_path, "documents", "--train", train_path)
    assert_same_rows(tagged_df.select("doc_id", "lang_pred"), [(1, "aa"), (4, "bb")])


def test_filter_pages_blocks_redirects_to_blocked_urls(spark, folder, run):
    pages = [(1, "http://a/", ""), (2, "http://c/", "")]
    for name, rows, schema in [
        ("pages", pages, "page_id int, url string, html string"),
        ("rules", [("block", "b", "/")], "action string, host string, path string"),
        ("redirects", [("http://a/", "http://b/")], "url string, target string"),
    ]:
        create_local_df(spark, rows, schema).write.parquet(f"{folder}/{name}")
    options = "--rules", f"{folder}/rules", "--redirects", f"{folder}/redirects"
    verdicts_df = run("filter-pages", f"{folder}/pages", "verdicts", *options)
    assert_same_rows(
        verdicts_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")]
    )


@pytest.mark.parametrize(
    ("job", "source", "result", "key"),
    [
        ("fingerprint", "documents", "fingerprints", "doc_id"),
        ("score-texts", "documents", "scores", "doc_id"),
        ("group-vectors", "embeddings", "groups", "vec_id"),
    ],
)
def test_reports_have_one_row_per_input_row(
    small_tables, run, job, source, result, key
):
    report_df = run(job, f"{small_tables.folder}/{source}.parquet", result)
    assert_same_rows(report_df.select(key), small_tables.frame(source).select(key))
