import random

import pytest

from tests.llm.corpora import edge_case_texts, generate_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Create a data directory with two copies of every edge-case text, alongside ordinary texts."""
    rng = random.Random(1)
    license_notices = "CC-BY cc by\ncc  by; All Rights Reserved (general public license) écc by cc bye"
    texts = [
        *edge_case_texts(),
        *(generate_text(rng, 80) for _ in range(30)),
        license_notices,
        *edge_case_texts(),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        [
            (3 * index - 20, text, "aa" if index % 5 else None)
            for index, text in enumerate(texts)
        ],
        items=[(0, " ".join(texts[20].split()[10:30])), (1, None), (2, "")],
        labels=[
            (3 * index - 20, [0, 1, 1, None][index % 4], None) for index in range(40)
        ],
        pages=[
            (index, f"http://example.org/{index}" if index else None, text)
            for index, text in enumerate(texts)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["sample_data", "odd_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
