from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from gradelake.llm.tokenization import (
    DEFAULT_TOKENIZER_FILE,
    Vocabulary,
    load_vocabulary,
)
from gradelake.llm.workspace import Workspace


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return load_vocabulary(spark)


@pytest.fixture(scope="session")
def ids_of(tokenizer_dir) -> Callable[[str | None], list[int]]:
    """Return a function that encodes a whole text with ``tokenizers`` and appends the EOS id."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate table written during the test."""
    plans, original_store = [], Workspace.store

    def capture_plan(workspace, df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(workspace, df, **options)

    monkeypatch.setattr(Workspace, "store", capture_plan)
    return plans
