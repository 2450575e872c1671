import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from wearline.llm.bpe import Vocabulary
from wearline.llm.reports import DOCUMENT_VOCABULARY


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.named(DOCUMENT_VOCABULARY)


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DOCUMENT_VOCABULARY))
    )
