import pytest

from ledger_audit.llm.bpe import Vocabulary
from ledger_audit.llm.queries import RANK_FILE
from tests.llm.corpus import edge_case_rows, load_reference_encoder, write_corpus


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(RANK_FILE)


@pytest.fixture(scope="session")
def encoder():
    return load_reference_encoder()


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus of edge-case texts with unique IDs and some null languages and sources."""
    texts = [text for _, text in edge_case_rows()]
    texts += [f"Home | About \r\n\n{text}\n Home | About" for text in texts[3:8]]
    rows = [
        (i, text, "en" if i % 4 else None, "a" if i % 2 else None)
        for i, text in enumerate(texts)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), rows, ["one two", None, "", texts[12]]
    )
