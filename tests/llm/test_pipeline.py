import random
from base64 import b64encode
from string import ascii_lowercase

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.sources.tables import table_path
from skyledger.storage.scratch import materialize
from tests.llm.corpus import to_sorted_tuples, generate_text, count_text_shuffles

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def write_folder(spark, tmp_path):
    def write(documents: list[tuple], benchmark_rows: list[tuple]) -> str:
        rows = [
            (doc_id, text, lang, None, len(text or ""))
            for doc_id, text, lang in documents
        ]
        spark.createDataFrame(rows, SCHEMA).write.parquet(
            table_path(str(tmp_path), "documents")
        )
        benchmark_df = spark.createDataFrame(
            benchmark_rows, "item_id long, text string"
        )
        benchmark_df.write.parquet(table_path(str(tmp_path), "benchmark"))
        return str(tmp_path)

    return write


def test_each_stage_removes_expected_documents(spark, write_folder, capsys):
    rng = random.Random(0)
    long_text, passage, benchmark_text, unique_text, null_id_text = (
        generate_text(rng, n) for n in (60_000, 70, 20, 100, 30)
    )
    first_text = f"{generate_text(rng, 200)}\n\n{passage}"
    texts = [
        (1, first_text),
        (1, first_text),
        (2, long_text),
        (3, f"{long_text} more"),
        (4, f"{passage} {unique_text}"),
    ]
    texts += [
        (5, passage),
        (6, f"{generate_text(rng, 99)} {benchmark_text}"),
        (7, None),
        (8, "1 + 2"),
    ]
    unlabelled = [(9, "ωμέγα " * 9, None), (None, null_id_text, None)]
    data_dir = write_folder(
        [(*row, "xx") for row in texts] + unlabelled, [(1, benchmark_text)]
    )
    expected_ids_by_stage = [
        [1, 1, 2, 3, 4, 5, 6],
        [1, 2, 4, 5, 6],
        [1, 2, 4, 6],
        [1, 2, 4],
    ]

    extra_columns = dict.fromkeys(
        ["score", "row", "rest", "n_words", "kept_text"], F.lit("mine")
    )
    docs_df = spark.read.parquet(table_path(data_dir, "documents")).withColumns(
        extra_columns
    )
    input_dtypes = docs_df.dtypes
    for (name, stage), ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=False
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == input_dtypes
        assert to_sorted_tuples(docs_df.select("doc_id").collect()) == to_sorted_tuples(
            zip([*ids, None])
        )
    retained_rows = [
        (1, first_text, "xx"),
        (2, long_text, "xx"),
        (4, unique_text, "xx"),
        (None, null_id_text, None),
    ]
    expected = [(*row, None, len(row[1]), *["mine"] * 5) for row in retained_rows]
    assert to_sorted_tuples(docs_df.collect()) == to_sorted_tuples(expected)

    corpus_pipeline.main(["--data", data_dir, "--output", f"{data_dir}/tokens"])
    assert capsys.readouterr().out.split()[1::2] == ["11", "8", "6", "5", "4", "4"]
    tokenized = spark.read.parquet(f"{data_dir}/tokens").collect()
    assert to_sorted_tuples(zip(row.doc_id for row in tokenized)) == to_sorted_tuples(
        zip([1, 2, 4, None])
    )
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0 for row in tokenized
    )


def test_language_filter_drops_unknown_latin_script_texts_and_keeps_short_valid_texts(
    spark, sample_dir, sample_texts
):
    rng = random.Random(0)
    # Synthetic samples: Polish, Indonesian, Finnish, Base64-encoded random bytes, random letters.
    unknown_texts = [
        "Wczoraj wieczorem poszliśmy z przyjaciółmi do małej restauracji nad rzeką, gdzie długo "
        "rozmawialiśmy o podróżach, książkach i planach na przyszłe wakacje. Pogoda była piękna, "
        "więc wróciliśmy do domu pieszo przez stary park.",
        "Kemarin sore kami pergi bersama teman-teman ke sebuah warung kecil di tepi sungai, tempat "
        "kami berbicara lama tentang perjalanan, buku, dan rencana liburan berikutnya. Cuacanya "
        "sangat cerah sehingga kami pulang berjalan kaki melewati taman.",
        "Eilen illalla menimme ystävien kanssa pieneen ravintolaan joen rannalle, jossa "
        "keskustelimme pitkään matkoista, kirjoista ja ensi kesän suunnitelmista. Sää oli kaunis, "
        "joten kävelimme kotiin vanhan puiston läpi.",
        b64encode(rng.randbytes(900)).decode(),
        generate_text(rng, 300, ascii_lowercase),
    ]
    short_texts = [
        " ".join(text.split()[:n]) for text in sample_texts.values() for n in (1, 3, 10)
    ]
    rows = [(-1, text, None, "foreign", len(text)) for text in unknown_texts]
    rows += [(-2, text, None, "short", len(text)) for text in short_texts]
    docs_df = spark.read.parquet(table_path(sample_dir, "documents"))
    docs_df = docs_df.unionByName(spark.createDataFrame(rows, SCHEMA))
    retained_rows = corpus_pipeline.keep_known_languages(
        spark, docs_df, sample_dir
    ).collect()
    assert sum(row.source == "foreign" for row in retained_rows) == 0
    assert len(retained_rows) == len(sample_texts) + len(short_texts)


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, write_folder
):
    texts = ["plain words", "ωμέγα", "1 + 2", "", None]
    data_dir = write_folder(
        [(doc_id, text, None) for doc_id, text in enumerate(texts)], []
    )
    docs_df = spark.read.parquet(table_path(data_dir, "documents"))
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, data_dir)
    assert to_sorted_tuples(filtered_df.collect()) == to_sorted_tuples(
        docs_df.filter("doc_id < 2").collect()
    )


def test_empty_tables_pass_through(spark, write_folder):
    assert corpus_pipeline.run(spark, write_folder([], [])).collect() == []


def test_passage_dedup_shuffles_text_once(spark, sample_dir, no_broadcasts):
    docs_df = spark.read.parquet(table_path(sample_dir, "documents"))
    assert (
        count_text_shuffles(
            corpus_pipeline.cut_repeated_passages(spark, docs_df, sample_dir)
        )
        == 1
    )
