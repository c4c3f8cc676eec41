"""Executors need not have the package installed: its code travels with the tasks."""

import os
import subprocess
import sys
import textwrap

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

# The driver alone finds the package, through sys.path; its workers start in another folder without it.
SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession, functions as F

spark = (
    SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
    .config("spark.sql.warehouse.dir", {scratch!r} + "/warehouse").config("spark.checkpoint.dir", {scratch!r} + "/shared")
    .getOrCreate()
)


def importable(batches):
    import importlib.util

    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("sensorscope") is not None))


assert spark.range(1).mapInPandas(importable, "id long").first()[0] == 0
from sensorscope.llm import (
    byte_bpe, fingerprints, language_model, line_dedup, near_duplicates, packing, personal_data, quality_rules, toxicity,
    vector_packing,
)
from sensorscope.llm.texts import documents

docs = spark.createDataFrame([(k, "made up text number %d for a test of workers, mail a@b.org" % (k % 7)) for k in range(40)], "doc_id long, text string")
labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"), F.lit(1).alias("quality"))
words, ranks = {tokenizers!r} + "/" + packing.WORD_TOKENIZER, {tokenizers!r} + "/" + byte_bpe.RANKS
pieces = packing.tokenize_pieces(documents(docs), words)
results = [
    packing.pack_pieces(pieces), vector_packing.pack_whole(pieces, 4096), quality_rules.judge_quality(docs, labels),
    near_duplicates.near_duplicates(docs), toxicity.score_toxicity(docs, labels), personal_data.personal_data(docs),
    byte_bpe.decode_texts(byte_bpe.encode_texts(docs, ranks), ranks), language_model.score_texts(docs, docs),
    line_dedup.drop_repeated_lines(docs),
]
assert [len(r.collect()) for r in results] == [40] * len(results)
print("all ran")
"""


def test_operators_run_where_workers_cannot_import_the_package(tmp_path, tokenizer_dir):
    script = tmp_path / "job.py"
    script.write_text(textwrap.dedent(SCRIPT).format(root=ROOT, scratch=str(tmp_path), tokenizers=tokenizer_dir))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"} | {"PYSPARK_PYTHON": sys.executable}
    done = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "all ran" in done.stdout, done.stderr[-3000:]
