import pytest

from sensorloom.llm.batches import BATCH_BYTES, BATCH_BYTES_CONF_KEY, map_texts

TEXT_BYTES = 100_000


@pytest.mark.parametrize("own_limit", [None, 1 << 20])
def test_map_texts_limits_batch_bytes_without_truncating_texts(spark, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_CONF_KEY, own_limit)
    texts_df = session.range(0, 120, 1, 1).selectExpr(
        f"lpad(id, {TEXT_BYTES}, 'x') AS text"
    )

    def measure_sizes(chunk):
        chunk_bytes = sum(map(len, chunk["text"].to_pylist()))
        return {"own": [chunk_bytes], "batch": [chunk["text"].buffers()[-1].size]}

    sizes = map_texts(texts_df, measure_sizes, "own long, batch long").collect()
    assert sum(size.own for size in sizes) == 120 * TEXT_BYTES
    assert max(size.batch for size in sizes) <= (own_limit or BATCH_BYTES) + TEXT_BYTES
