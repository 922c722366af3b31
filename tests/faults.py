"""Fault injection: simulate a job crash at a given commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from postloom.sources.warehouse import Transaction


@contextmanager
def stopped_at_commit(version: int, *, committed: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before ``version`` commits, or after if ``committed``."""
    original_commit = Transaction.commit

    def commit_with_fault(txn: Transaction) -> None:
        is_target_version = txn.version + 1 == version
        if committed or not is_target_version:
            original_commit(txn)
        if is_target_version:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Transaction, "commit", commit_with_fault)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
