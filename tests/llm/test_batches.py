import pyarrow as pa

from sheetfold.llm.batches import PART_BYTES, in_parts


def test_large_batches_come_in_parts():
    texts = [bytes([65 + k % 26]) * 2000 for k in range(3000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(3000)), pa.array(texts)], names=["doc_id", "text"])
    parts = list(in_parts([batch, batch.slice(0, 0)]))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    assert len(parts) > 1 and max(p.nbytes for p in parts) <= PART_BYTES


def test_a_text_above_the_limit_is_a_part_of_its_own():
    batch = pa.RecordBatch.from_arrays([pa.array([b"a" * (PART_BYTES + 1)] * 2)], names=["text"])
    assert [p.num_rows for p in in_parts([batch])] == [1, 1]
