"""Process complete numbered batches in ascending order, regardless of how they span files.

A file source can only split its input at file boundaries, so each trigger reads all available data
and processes it in steps. Before a step starts, its last batch ID is recorded in the checkpoint. A
replay therefore skips completed steps and reruns the last recorded step with the same bounds.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

from pyspark.sql import SparkSession

from sensorlake.errors import SplitBatchError
from sensorlake.primitives import files


class BatchSteps:
    """Splits one trigger into checkpointed steps of at most `max_batches` batches."""

    def __init__(
        self, spark: SparkSession, checkpoint: str, trigger_id: int, max_batches: int
    ):
        self._spark = spark
        self._root = f"{checkpoint}/steps"
        self._trigger_id = trigger_id
        self._max_batches = max_batches

    def has_begun(self) -> bool:
        """Return whether a previous attempt at this trigger reached its first step."""
        return bool(self._noted(self._trigger_id))

    def refuse_stragglers(self, batch_ids: Sequence[int]) -> None:
        """Raise if a previous trigger already processed one of these batches or a later one."""
        if not batch_ids or not files.exists(self._spark, self._root):
            return
        checkpointed_ids = next(
            filter(None, map(self._noted, reversed(range(self._trigger_id)))), None
        )
        if checkpointed_ids and min(batch_ids) <= checkpointed_ids[-1]:
            raise SplitBatchError(
                f"Lines of batch {min(batch_ids)} arrived after batch {checkpointed_ids[-1]} was processed. "
                "Deliver batches whole and in order, and rebuild Silver with a backfill."
            )

    def over(self, batch_ids: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the first and last batch ID of each pending step."""
        pending_ids = sorted(batch_ids)
        checkpointed_ids = self._noted(self._trigger_id)
        for last_id in checkpointed_ids:
            first_id = pending_ids[0]
            pending_ids = pending_ids[pending_ids.index(last_id) + 1 :]
            if last_id == checkpointed_ids[-1]:
                yield first_id, last_id
        for step in batched(pending_ids, self._max_batches):
            files.touch(self._spark, f"{self._root}/{self._trigger_id}/{step[-1]}")
            yield step[0], step[-1]

    def _noted(self, trigger_id: int) -> list[int]:
        return sorted(
            map(
                int,
                files.glob_names(self._spark, f"{self._root}/{trigger_id}", "[!.]*"),
            )
        )
