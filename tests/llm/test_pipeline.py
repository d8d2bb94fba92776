from itertools import cycle

import corpus_pipeline
from scoreloom.llm.queries import read_table
from scoreloom.sources.scratch import materialize
from tests.compare import as_multiset
from tests.llm.samples import make_df, prose, with_conflicting_columns

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# The insults and the email address are synthetic test data.
INSULTS = "grumpf snarkle"
ADDRESS = "zorblat@mail.example"
BENCHMARK_ITEM = prose(10**6, 30)


def write_corpus(spark, folder, texts):
    sources = cycle([None, "a", "b"])
    rows = [
        (doc_id, text, None, next(sources), len(text) if text else None)
        for doc_id, text in texts
    ]
    docs = with_conflicting_columns(
        make_df(spark, rows, CORPUS_SCHEMA),
        "score row_key leaks pii original plan size",
    )
    labels = [
        (doc_id, int(INSULTS in text))
        for doc_id, text in texts
        if doc_id is not None and doc_id < 300
    ]
    docs.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    clean = [(n, prose(n)) for n in range(260)] + [
        (400, None),
        (None, prose(401)),
        (402, prose(402, 100_000)),
    ]
    toxic = [(n, f"{prose(n)} {INSULTS}") for n in [*range(260, 300), 500]]
    duplicates = [
        (1, prose(1)),
        (600, prose(2).upper()),
        (601, prose(402, 100_000) + " more"),
        (602, ""),
    ]
    contaminated = [(700, f"{prose(700)} {BENCHMARK_ITEM} {prose(701)}")]
    with_pii = [(800, f"{prose(800)} {ADDRESS}")]
    redacted = [(800, f"{prose(800)} <EMAIL>")]
    folder = write_corpus(
        spark, tmp_path, clean + toxic + duplicates + contaminated + with_pii
    )

    docs = input_docs = read_table(spark, folder, "documents")
    remaining_by_stage = [
        duplicates + contaminated + with_pii,
        contaminated + with_pii,
        with_pii,
        redacted,
    ]
    for (_, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_docs.dtypes
        assert as_multiset(docs.select("doc_id", "text")) == as_multiset(
            clean + remaining
        )
    assert docs.filter("n_chars != length(text) OR original != 'mine'").isEmpty()

    mixed = corpus_pipeline.run(spark, folder)
    assert as_multiset(mixed) == as_multiset(
        corpus_pipeline.mix_sources(spark, docs, folder)
    )
    assert set(as_multiset(mixed.drop("epoch"))) <= set(as_multiset(docs)) and {
        row.epoch for row in mixed.collect()
    } == {1, 2, 3}


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
