import os

import numpy as np
import pyarrow as pa

import corpus_pipeline
from skyledger.llm import jobs
from skyledger.llm.tokens import Encoder, with_end
from skyledger.llm.words import text_bytes

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_keep_columns_and_pass_on_fewer_documents(spark):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    assert corpus_pipeline.run(spark, FOLDER).select("doc_id").distinct().count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, FOLDER)
        assert left.dtypes == docs.dtypes
        assert 0 < left.count() <= docs.count()


def test_packing_returns_the_token_ids(spark, documents):
    texts = ["the cat sat on the mat", "", "a dog " * 5000]
    pieces = corpus_pipeline.pack(spark, documents(texts), FOLDER).orderBy("doc_id", "start").collect()
    encoder = Encoder(jobs._tokenizer(None), True)
    for k, text in enumerate(texts):
        ids, _ = with_end(*encoder.encode(*text_bytes(pa.array([text]))), 2)
        found = b"".join(p.ids for p in pieces if p.doc_id == k)
        assert np.frombuffer(found, "<u4").tolist() == ids.tolist()
