import corpus_pipeline as pipeline
from pyspark.sql import functions as F

from sensorscope.llm import personal_data

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, spans string, kept_text string, masked_text string, _gone int"


def _words(k):
    return " ".join(f"w{k}x{i}" for i in range(60))


def _documents(spark):
    """Made-up documents with columns named like those that operators add."""
    line = "This line stands in every one of these documents."
    texts = [f"{line}\nstory {k} tells of {k * 7} birds and {k * 3} boats, write to someone{k}@example.org {_words(k)}" for k in range(12)]
    texts += [None, "", texts[3], "a\n" * 3]
    return spark.createDataFrame([(k, t, "en", "s", len(t or ""), "a", "b", "c", "d", 1) for k, t in enumerate(texts)], SCHEMA)


def test_stages_keep_columns_that_are_named_like_their_own(spark):
    docs = _documents(spark)
    labels = docs.select("doc_id", F.lit(0).alias("toxic"))
    labels.write.parquet(folder := f"{spark.sparkContext.getCheckpointDir()}/made-up/labels.parquet")
    source, before = folder.rpartition("/")[0], docs
    for name, function in pipeline.STAGES[:-1]:
        after = function(spark, before, source)
        assert after.columns == docs.columns, name
        assert {r[:2] for r in after.select("score", "spans").collect()} == {("a", "b")}
        before = after
    rows = {r["doc_id"]: r["text"] for r in before.collect()}
    assert len(rows) == 15 and {12, 13, 15} <= set(rows) and len({3, 14} & set(rows)) == 1
    assert rows[5] == "story 5 tells of 35 birds and 15 boats, write to <email> " + _words(5)
    packed = pipeline.pack_sequences(spark, before, source)
    assert packed.select("doc_id").distinct().count() == 15
    assert pipeline.mask_personal_data(spark, docs.where("doc_id < 0"), source).count() == 0


def test_added_spans_never_overlap_and_long_texts_take_linear_time():
    import time

    # made-up numbers: an account number that also looks like a phone number, repeated
    text = "tel DE89 3704 0044 0532 0130 00 and mail a@b.org, call 555-123-4567. "
    found = [s[:3] for s in personal_data.find_spans(text)]
    assert [k for k, _, _ in found] == ["iban", "email", "local_phone"]
    times = []
    for copies in (2_000, 8_000):
        began = time.process_time()
        assert len(personal_data.find_spans(text * copies)) == 3 * copies
        times.append(time.process_time() - began)
    assert times[1] < 8 * times[0]
