"""Fixtures for small corpora that the tests build themselves."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from ``(doc_id, text)`` or whole rows; more columns may clash with an operator's own."""

    def make(rows, clashing: tuple[str, ...] = ()):
        whole = [(*r, "en", f"s{(r[0] or 0) % 3}", len(r[1] or ""))[:5] if len(r) == 2 else tuple(r) for r in rows]
        schema = DOCUMENT + "".join(f", `{name}` string" for name in clashing)
        return spark.createDataFrame([(*r, *("x" for _ in clashing)) for r in whole], schema)

    return make
