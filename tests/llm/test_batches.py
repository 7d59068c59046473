"""What Python workers keep between the steps of a job."""

from __future__ import annotations

import pyarrow as pa

from tillbook.llm.batches import map_batches
from tillbook.llm.encoding import tokenizer_file
from tillbook.llm.packing import token_pieces


def test_workers_forget_what_only_an_earlier_step_needed(spark, tokenizer_dir, prose):
    documents = spark.createDataFrame([(i, prose(50, i)) for i in range(64)], "doc_id long, text string").repartition(16)
    assert token_pieces(documents, tokenizer_file("word_bpe_49k.json", tokenizer_dir)).count() == 64

    def remembered(batches):
        from tillbook.llm.encoding import encoder

        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([encoder.cache_info().currsize] * batch.num_rows)], ["n"])

    assert {r.n for r in map_batches(documents, remembered, "n long").collect()} == {0}
