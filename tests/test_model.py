"""The model adapter: mini-batches, word windows, offsets, thresholds and per-row errors."""

import os
import re
import subprocess
import sys
from pathlib import Path

import pyspark
from pyspark import cloudpickle

from tagweave.operators.annotate import annotate
from tagweave.operators.extractors import ModelExtractor, run_model_batch

# The fake model travels to the Python workers by value, as this module is not installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeModel:
    """Made up for the test: tags capitalised words, fails on texts containing 'boom'."""

    def __init__(self, batched=False):
        self.calls = []
        if batched:
            self.batch_predict_entities = self._batch

    def predict_entities(self, text, labels, threshold=0.5):
        self.calls.append(1)
        if "boom" in text:
            raise RuntimeError("model failed")
        out = []
        for m in re.finditer(r"[A-Z][a-z]+", text):
            score = 0.9 if m.group(0).startswith("P") else 0.4
            out.append({"start": m.start(), "end": m.end(), "label": "name", "score": score})
            out.append({"start": m.start(), "end": m.end(), "label": "other", "score": 0.99})
        return out

    def _batch(self, texts, labels, threshold=0.5):
        self.calls.append(len(texts))
        return [self.predict_entities(t, labels, threshold) for t in texts]


def test_batches_errors_and_threshold():
    texts = ["Pfizer met Moderna", None, "", "boom Paris", "Paris"]
    for batched in (False, True):
        model = FakeModel(batched)
        ents, errs = run_model_batch(model, texts, ["name"], 0.5, None, batch_size=2, batch_chars=1000)
        assert [[(e["start"], e["end"], e["text"]) for e in x] for x in ents] == [
            [(0, 6, "Pfizer")], [], [], [], [(0, 5, "Paris")]]
        assert errs[3].startswith("RuntimeError") and errs[0] is None and errs[4] is None


class FakeLoader:
    def __call__(self):
        return FakeModel(batched=True)


def test_model_extractor_in_spark(spark):
    # Made-up texts for the test.
    df = spark.createDataFrame([(1, "Pfizer and Paula"), (2, "boom Pfizer"), (3, None), (4, "x" * 50)],
                               "id long, text string")
    ext = ModelExtractor(FakeLoader(), name="fake", max_chars=40)
    out = {r.id: r for r in annotate(df, "text", ["name"], ext, 0.5, status=True).collect()}
    assert out[1]["name"] == "Pfizer, Paula" and out[1]["status"] == "ok"
    assert out[2]["name"] == "" and out[2]["status"] == "error" and "model failed" in out[2]["error"]
    assert out[3]["name"] == "" and out[3]["status"] == "ok"
    assert out[4]["status"] == "error" and out[4]["error"] == "input too long"


ON_A_CLUSTER = """
import sys
from tagweave.operators.annotate import annotate
from tagweave.operators.extractors import ModelExtractor
from tagweave.session import build_session

class Words:
    def __init__(self, folder):
        self.words = open(folder + "/words").read().split()

    def predict_entities(self, text, labels, threshold):
        return [{"start": text.index(w), "end": text.index(w) + len(w), "label": "word"} for w in self.words if w in text]

spark = build_session("local-cluster[2,1,1024]", extra={"spark.driver.host": "127.0.0.1"})
texts = spark.createDataFrame([("a red house",)], "text string").repartition(2)
for _ in range(2):
    model = ModelExtractor.from_folder(spark, sys.argv[1], Words)
    assert [r.word for r in annotate(texts, "text", ["word"], model, 0.5).collect()] == ["red"]
spark.stop()
"""


def test_a_model_folder_reaches_the_workers_of_a_cluster(tmp_path):
    folder = tmp_path / "my model"
    folder.mkdir()
    (folder / "words").write_text("red blue")
    home = tmp_path / "spark"  # workers keep their logs there
    home.mkdir()
    for part in Path(pyspark.__file__).parent.iterdir():
        if part.name != "work":
            (home / part.name).symlink_to(part)
    done = subprocess.run([sys.executable, "-c", ON_A_CLUSTER, f"{folder}"], capture_output=True, text=True, timeout=300,
                          env=os.environ | {"SPARK_HOME": f"{home}", "PYTHONPATH": os.pathsep.join(sys.path)})
    assert done.returncode == 0, done.stderr[-3000:]
