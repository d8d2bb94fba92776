"""Fault injection for failing a job at a specific commit."""

from contextlib import contextmanager

import pytest

from scoreloom.sources.files import FileSystem


@contextmanager
def stopping_at_commit(version: int, after_commit: bool = False):
    """Inject a failure just before or after commit `version` takes effect, and assert that the block raises it."""
    original_rename = FileSystem.rename

    def rename_or_fail(fs, source, target):
        is_target_commit = target.endswith(f"{version:010d}.json")
        if after_commit or not is_target_commit:
            original_rename(fs, source, target)
        if is_target_commit:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(FileSystem, "rename", rename_or_fail)
        yield
