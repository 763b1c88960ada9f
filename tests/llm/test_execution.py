"""Test worker memory usage. Python workers are reused across stages, so they must release unneeded memory."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rpad
from tokenizers import Tokenizer, models, pre_tokenizers

from seriesloom.llm import encoding, execution
from tests.llm.support import make_documents_df


def test_workers_release_memory_before_task_and_after_each_batch(
    spark, tmp_path, monkeypatch
):
    log_path = tmp_path / "steps"
    original_release = execution.release_memory

    def log_step(step):
        with log_path.open("a") as log_file:
            print(step, file=log_file)

    def compute_lengths(texts: pa.Array):
        log_step("work")
        return [[len(text) for text in texts.to_pylist()]]

    monkeypatch.setattr(
        execution, "release_memory", lambda: log_step("release") or original_release()
    )
    result_df = execution.add_kernel_columns(
        make_documents_df(spark, ["a", "bcd"], 1),
        "size int",
        compute_lengths,
        col("text"),
    )
    assert sorted(row.size for row in result_df.collect()) == [1, 3]
    assert log_path.read_text().split() == ["release", "work", "release"]


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_bytes(texts: pa.Array):
        return [[texts.nbytes] * len(texts)]

    texts_df = (
        spark.newSession()
        .range(200, numPartitions=1)
        .select(rpad(col("id"), 100_000, "x").alias("text"))
    )
    result_df = execution.add_kernel_columns(
        texts_df, "held bigint", get_batch_bytes, col("text"), chunk_bytes=1 << 30
    )
    row_count, max_batch_bytes = result_df.agg(count("held"), F.max("held")).first()
    assert row_count == 200 and max_batch_bytes < 5 * execution.MEGABYTE


def test_user_configured_batch_limit_is_preserved(spark):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(conf_key, "32m")
    execution.limit_arrow_batch_size(session)
    assert session.conf.get(conf_key) == "32m"


def test_encoder_word_cache_respects_byte_limit(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 4096, raising=False)
    words = [f"{'long' * 20}{i}" for i in range(500)]
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: token_id for token_id, word in enumerate(words)}, words[0]
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    encoder = encoding._CachingEncoder(
        tokenizer.to_str(), end_id=999, id_bytes=2, by_word=True
    )
    for start in [*range(0, 500, 20)] * 2:
        (ids,) = encoder.encode(
            pa.array([" ".join(words[start : start + 20])])
        ).to_pylist()
        assert np.frombuffer(ids, "<u2").tolist() == [*range(start, start + 20), 999]
        assert encoder._words.nbytes + encoder._ids.nbytes <= 4096
