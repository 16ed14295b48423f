"""Fault injection helpers for tests."""

from pathlib import Path


def simulate_crash_before_commit(checkpoint_root: Path) -> None:
    """Simulate a crash by deleting the latest commit from each checkpoint under the directory.

    The sink has already written that batch and will receive it again when the query restarts.
    """
    for commits_dir in checkpoint_root.rglob("commits"):
        last_batch_id = max(
            (int(entry.name) for entry in commits_dir.glob("[0-9]*")), default=None
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
