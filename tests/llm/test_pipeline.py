"""The corpus pipeline, its stages and the text operators on odd tables."""

import pytest

import corpus_pipeline
from giftmart.llm import license_scan, line_dedup, piece_codec, quality_classifier, quality_rules, token_counts
from giftmart.llm.jobs import PIECE_MODEL, documents, tokenizer
from giftmart.session import cut_lineage
from tests.llm.samples import texts

OPERATORS = {
    "rules": quality_rules.apply_rules, "licenses": license_scan.scan_licenses, "lines": line_dedup.drop_repeated_lines,
    "pieces": lambda docs: piece_codec.with_pieces(docs, tokenizer(PIECE_MODEL)), "classifier": quality_classifier.classify,
    "tokens": lambda docs: token_counts.with_token_counts(docs, tokenizer(PIECE_MODEL))}


def test_missing_and_repeated_ids(spark):
    long = [text for text in texts() if text and len(text.split()) >= 60 and "\n" not in text]
    rows = [(None, long[0]), (None, long[1]), (1, long[2]), (1, long[2]), (2, long[2] + " end")]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_near_copies):
        docs = cut_lineage(stage(spark, docs, ""))
    assert sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect()) == sorted([(0, long[0]), (0, long[1]), (1, long[2])])


def odd_table(spark, rows):
    """Documents with columns named as those that operators use inside or add, spelt otherwise, and with a dot."""
    schema = "doc_id long, text string, N_Words string, _words int, _doc_id int, `a.b` int, n_chars long"
    return spark.createDataFrame([(i, text, "own", 1, 2, 3, len(text or "")) for i, text in rows], schema)


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_keep_clashing_columns_and_repeated_rows(spark, name, tmp_path):
    some = texts()[:16]
    rows = [(i, text) for i, text in enumerate(some)] + [(3, some[3]), (11, some[11]), (None, None), (None, some[11])]
    for number, table in enumerate((rows, [])):
        OPERATORS[name](odd_table(spark, table)).write.parquet(str(tmp_path / str(number)))  # no name may occur twice
        found = spark.read.parquet(str(tmp_path / str(number)))
        assert found.count() == len(table) and {"_words", "_doc_id", "a.b"} <= set(found.columns)
        assert found.where("_words != 1 or _doc_id != 2 or `a.b` != 3").isEmpty()


@pytest.mark.parametrize("empty", [True, False])
def test_all_stages_in_turn(spark, sf001, empty):
    prose = [(r["doc_id"], r["text"]) for r in documents(spark, sf001).collect()]
    odd = [(10 ** 6 + i, text) for i, text in enumerate(texts())] + [prose[0], (None, prose[1][1]), (None, None)]
    docs = first = odd_table(spark, [] if empty else prose + odd)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = cut_lineage(stage(spark, docs, ""))
        assert kept.columns == docs.columns and kept.where("N_Words != 'own' or n_chars != length(text)").isEmpty(), name
        assert empty or len(prose) / 3 < kept.count() < first.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in docs.collect()}
