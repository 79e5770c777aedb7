"""Cases that once went wrong: model loaders that share a name, unclosed quotes, tables of several files."""

import time

import pytest
from pyspark.sql import functions as F
from sample_tables import sf_dir

from tagweave.operators.annotate import extract_distinct, extract_entities
from tagweave.operators.extractors import LexiconExtractor, ModelExtractor
from tagweave.plans import  streams
from tagweave.sources.tables import read_table


def test_loaders_with_one_name_keep_their_own_models(spark):
    class WordModel:
        """Finds one made-up word."""

        def __init__(self, word):
            self.word = word

        def predict_entities(self, text, labels, threshold):
            at = text.find(self.word)
            return [{"start": at, "end": at + len(self.word), "label": labels[0], "score": 0.9}] if at >= 0 else []

    def extractor(word):
        return ModelExtractor(lambda: WordModel(word))

    df = spark.createDataFrame([("aaa bbb",)], "text string").coalesce(1)
    for word in ("aaa", "bbb"):
        row = extract_entities(df, "text", extractor(word), ["x"]).first()
        assert [e.text for e in row.entities] == [word]


def test_model_from_a_folder(spark, tmp_path):
    folder = tmp_path / "word-model"
    folder.mkdir()
    (folder / "word.txt").write_text("bbb")

    def load(path):
        class WordModel:
            """Finds the made-up word that its file holds."""

            with open(path + "/word.txt") as f:
                word = f.read()

            def predict_entities(self, text, labels, threshold):
                at = text.find(self.word)
                return [{"start": at, "end": at + len(self.word), "label": labels[0], "score": 0.9}]

        return WordModel()

    df = spark.createDataFrame([("aaa bbb",)], "text string")
    found = extract_entities(df, "text", ModelExtractor.from_folder(spark, str(folder), load), ["x"])
    assert [(e.start, e.text) for e in found.first().entities] == [(4, "bbb")]


def test_whole_error_message_of_a_failed_text(spark):
    class Failing:
        def predict_entities(self, text, labels, threshold):
            raise ValueError("m" * 2000)

    df = spark.createDataFrame([("aaa",)], "text string")
    row = extract_entities(df, "text", ModelExtractor(Failing), ["x"], error_col="error").first()
    assert row.error == "ValueError: " + "m" * 2000


def test_dictionary_runs_once_per_text(spark):
    terms = LexiconExtractor([(1, "fever", "symptom", 0.9)])
    df = spark.createDataFrame([("a fever",), ("a fever",)], "text string")
    found = extract_entities(df, "text", terms, ["symptom"]).select(F.explode("entities.text"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("match_terms(") == 1
    assert [r[0] for r in found.collect()] == ["fever", "fever"]
    assert extract_distinct(df, "text", terms, ["symptom"], 0.4).count() == 2


@pytest.fixture
def split_tables(spark, scratch):
    """The streamed tables, each as a folder of three files."""
    for name in ("posts", "run_rows", "spans", "regex_rules"):
        read_table(spark, sf_dir("0.001"), name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job", [
    streams.annotate_post_stream, streams.annotate_with_restart, streams.run_log_stream_counts,
    streams.span_stream_dedupe, streams.label_counts_stream_windowed])
def test_streams_read_tables_of_several_files(spark, split_tables, job):
    def found(folder):
        return sorted(map(str, job(spark, folder).collect()))

    assert found(split_tables) == found(sf_dir("0.001")) != []
