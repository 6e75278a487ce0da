"""The whole pipeline over a small scale: every stage's decisions take effect."""

import corpus_pipeline
from spendweave.llm import bpe
from spendweave.llm.wordids import tokenizer_file
from spendweave.sources.tables import read_table


def test_stages(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    docs = read_table(spark, folder, "documents")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns and docs.count() <= count, name
        count = docs.count()
    assert 100 < count < 200
    encoded = corpus_pipeline.run(spark, folder)
    texts = {r.doc_id: r.text for r in bpe.decode(encoded, tokenizer_file("byte_bpe_50k.json")).collect()}
    assert texts == {r.doc_id: r.text for r in docs.collect()}
    assert not any("@" in t and ".example.com" in t for t in texts.values())
