"""Counting the tokens of texts without keeping them.

A byte-level tokenizer splits a text into pre-tokens, such as a word with the space before it, and
encodes each by itself; so a text's count is the sum of its pre-tokens' counts.  Most are looked up in a
table of frequent ones that every executor gets once.  The others are encoded where they turn up and
remembered there.  Pre-tokens are never shuffled.
"""

from __future__ import annotations

import unicodedata
from collections import Counter

import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orderlens.llm.batches import WordMemo, map_rows
from orderlens.llm.packing import SPLIT, Encoder

#: Texts whose pre-tokens fill the table of frequent ones.  They decide what is looked up, not what is counted.
TABLE_TEXTS = 1_000
#: Entries of that table; a few MB.
TABLE_ENTRIES = 1 << 15

PRE_TOKENS = regex.compile(SPLIT)


def length(encoder: Encoder, own: str) -> int:
    """Tokens of one pre-token."""
    return len(encoder.ranks.encode_ordinary(own))


def frequent_lengths(docs: DataFrame, encoder: Encoder, texts: int = TABLE_TEXTS) -> dict[str, int]:
    """Tokens of the most frequent pre-tokens of the first ``texts`` texts."""
    seen: Counter[str] = Counter()
    for row in docs.where("text is not null").select("text").take(texts):
        seen.update(PRE_TOKENS.findall(row.text))
    return {own: length(encoder, own) for own, _ in seen.most_common(TABLE_ENTRIES)}


def plain(text: str, special: list[str]) -> bool:
    """Whether pre-tokens can be told apart here as the tokenizer does it.

    Characters without a category may be letters in a newer version of Unicode than the tokenizer's.
    """
    if not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text)):
        return False
    return not any(token in text for token in special)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """Count the bytes and tokens of every whole text.

    Returns for each row ``doc_id``, ``n_bytes`` (of its UTF-8 form), ``n_tokens`` and ``over_limit``,
    whether it has more than ``limit`` tokens.  Null and empty texts have none; repeated rows are
    counted like others.  Texts that spell out a special token, and all texts where the tokenizer
    isn't a plain byte-level one, are encoded whole.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    encoder = Encoder(definition)
    known = frequent_lengths(docs, encoder) if encoder.ranks else {}
    shared = docs.sparkSession.sparkContext.broadcast((definition, known))

    def start():
        definition, known = shared.value
        encoder = Encoder(definition)
        rare = WordMemo(lambda own: length(encoder, own))

        def counted(doc_id, text):
            text = text or ""
            if encoder.ranks and plain(text, encoder.special):
                n_tokens = sum(known.get(own) or rare[own] for own in PRE_TOKENS.findall(text))
            else:
                n_tokens = len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)
            return [(doc_id, len(text.encode()), n_tokens, n_tokens > limit)]

        return counted

    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("over_limit", T.BooleanType()),
        ]
    )
    return map_rows(docs.select("doc_id", "text"), start, schema)
