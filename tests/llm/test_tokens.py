"""Token ids and counts of cut-up texts equal those that the tokenizer's library gives for whole texts."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tourlake.llm import queries, token_count, token_parts

TEXTS = [
    "a b<|endoftext|>c <|startoftext|> d <|ENDOFTEXT|>", "İstanbul's 12 é \x1c x", "", "再见 world", None, "  \n\t ",
    "It'S don'T y'all 's ''s'll!!'re 'ſo", "café ΣΑΣ ΟΔΟΣ. ﷺ ﬁ Å J̌ ́x", "a\x0b b\xa0c\x85'd　e", "½ ① १२३ 2024",
    "word " * 3000 + "x" * 20_000, "🦅🧐 ¿qué? ¡sí!"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids(library):
    want = [ids_of(library, t) for t in TEXTS]
    for remembered in (token_parts.REMEMBERED_WORDS, 1):
        tokenizer = token_parts.PartTokenizer(token_parts.read_definition(None), remembered)
        for _ in range(2):
            ids, starts = tokenizer.encode(pa.array([t or "" for t in TEXTS], pa.large_string()))
            assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == want


def test_counts(spark, library):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id")]
    counted = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).select(
        "doc_id", "text", token_count.token_count("text", spark).alias("n"))
    assert sorted((r.doc_id or 0, r.n) for r in counted.collect()) == sorted((i or 0, len(ids_of(library, t))) for i, t in rows)
    assert counted.where("doc_id < 0").count() == 0


def test_only_proven_strings_count_as_one_token(library):
    whole = token_count.whole_tokens(token_parts.PartTokenizer(token_parts.read_definition(None)))
    assert len(whole) > 30_000
    draw = np.random.default_rng(0).choice(sorted(whole), 500)
    assert all(len(ids_of(library, str(t))) == 1 for t in draw)


def test_job_marks_documents_over_the_limit(spark, library, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in queries.token_counts(spark, str(tmp_path)).collect():
        n = len(ids_of(library, TEXTS[r.doc_id]))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((TEXTS[r.doc_id] or "").encode()), n, n > 2048)
    assert queries.token_counts(spark, str(tmp_path)).where(F.col("over_limit")).count() == 1
