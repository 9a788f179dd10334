"""Checkpoint throttling for long-running fits."""

import time
from collections.abc import Callable

# Pass durations vary widely, so checkpoints are scheduled by elapsed time. Slow checkpoints are spaced further apart
# to keep them within the maximum fraction of the run time.
CHECKPOINT_INTERVAL_SECONDS = 120
MAX_CHECKPOINT_OVERHEAD = 0.05


def throttle_checkpoints(save: Callable[[], object]) -> Callable[[], None]:
    """Return a function to call between passes, which calls ``save`` only when a checkpoint is due."""
    due_at = time.monotonic() + CHECKPOINT_INTERVAL_SECONDS

    def save_if_due() -> None:
        nonlocal due_at
        if (started_at := time.monotonic()) >= due_at:
            save()
            due_at = started_at + max(
                CHECKPOINT_INTERVAL_SECONDS,
                (time.monotonic() - started_at) / MAX_CHECKPOINT_OVERHEAD,
            )

    return save_if_due
