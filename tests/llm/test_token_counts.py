"""Token counts equal the length of what the tokenizer library returns for the whole text."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from orderlens.llm import queries, token_counts

ODD = [
    None,
    "",
    " ",
    "It's  two  spaces,\n\n a tab\t and more…",
    "x" * 50_000,
    "Ελλάδα, 日本語 и ещё 🙂🙂 n°5 — ½ ٣٤",
    "ends here<|endoftext|> and goes on",
    "a letter since the latest version of Unicode: ꟎꟏, and one without use: \U000e0fff",
    "don't we'll I'VE\x1c\x85\x0b.",
]


def test_counts_equal_the_library(spark, make_docs):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        file = os.path.join(os.environ["TOKENIZER_DIR"], name)
        library = Tokenizer.from_file(file)
        docs = make_docs([*enumerate(ODD), (3, ODD[3]), (None, "twice")], clashing=("n_tokens", "n_bytes"))
        found = token_counts.count_tokens(docs, file, limit=10).collect()
        texts = [text or "" for text in [*ODD, ODD[3], "twice"]]
        expected = [len(library.encode(text, add_special_tokens=False).ids) for text in texts]
        assert [r.n_tokens for r in found] == expected
        assert [r.n_bytes for r in found] == [len(text.encode()) for text in texts]
        assert [r.over_limit for r in found] == [n > 10 for n in expected]
        assert token_counts.count_tokens(make_docs([]), file, limit=10).count() == 0


def test_table_only_saves_time(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).limit(300)
    encoder = token_counts.Encoder(open(queries.tokenizer_file(), encoding="utf-8").read())
    assert len(token_counts.frequent_lengths(docs, encoder, texts=20)) > 500
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, queries.tokenizer_file(), limit=512).collect()}
    library = encoder.tokenizer
    assert counted == {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
