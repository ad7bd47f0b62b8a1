from __future__ import annotations

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, prose, write_data_folder

_EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "HTTP://WWW.Example.COM/en/1?next=https://x.net/es/",
    "https://example.com",
    "https://example.com?x=/en/",
    "https://notexample.com/en/2",
    "https://a.www.example.com/en/#top",
    "https://example.com/EN/3",
    "https://Ä.example.net/fr/4.html",
    "https://user@example.net:8080/es/99999999999999999999",
    "x://net/es/\n5",
]


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Create a small corpus directory consisting mostly of edge cases."""
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2)]
    return write_data_folder(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=list(enumerate(texts, -2)),
        labels=[(n, (0, 1, None)[n % 3], (None, 0, 1)[n % 3]) for n in range(20)],
        benchmark=[
            (None, None),
            (1, ""),
            (2, "one"),
            (3, prose(2, 30)),
            (3, prose(2, 30)),
        ],
        pages=[
            (page_id, *page)
            for page_id, page in enumerate(zip(_EDGE_CASE_URLS, EDGE_CASE_TEXTS))
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def null_corpus(tmp_path_factory) -> str:
    """Create a corpus directory in which every column except IDs and labels is null."""
    id_rows = [(1,), (2,)]
    labels = [(1, 0, 1), (2, 1, 0)]
    data_dir = tmp_path_factory.mktemp("null-corpus")
    return write_data_folder(
        data_dir, documents=id_rows, labels=labels, benchmark=id_rows, pages=id_rows
    )


@pytest.fixture(params=["sample_dir", "odd_corpus", "null_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
