import corpus_pipeline
from tests.conftest import data_dir
from vellum.sources.tables import read_table


def test_stages_narrow_the_documents(spark):
    root = data_dir("sf0.001")
    docs = read_table(spark, root, "documents")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    current = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, root).cache()
        assert current.columns == docs.columns
        left = {r.doc_id for r in current.select("doc_id").collect()}
        assert left <= ids and len(left) == current.count() > 0.5 * len(ids), name
        ids = left
    mix = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in mix.select("doc_id").collect()} <= ids
    assert mix.columns == [*docs.columns, "repetition"]
