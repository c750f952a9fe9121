"""Shuffle output recomputed after executor loss must be consistent with the remaining output."""

import pytest
from pyspark.sql import SparkSession

from skyledger.llm.queries import read_corpus_table
from skyledger.llm.simhash import drop_near_duplicates
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import to_sorted_tuples


class ShuffleTracker:
    """Track the shuffles that a session starts after this object is created."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark.sparkContext._jsc.sc()
        self._tracker = self._context.env().mapOutputTracker()
        self._first = self._context.newShuffleId()

    def outputs(self) -> dict[int, int]:
        """Return the number of available map outputs for each shuffle ID."""
        shuffle_ids = range(self._first, self._context.newShuffleId())
        return {
            shuffle_id: self._tracker.getNumAvailableOutputs(shuffle_id)
            for shuffle_id in shuffle_ids
        }

    def lose_every_second_output(self) -> None:
        shuffle_server_id = self._context.env().blockManager().shuffleServerId()
        for shuffle_id, output_count in self.outputs().items():
            for map_index in range(0, output_count, 2):
                self._tracker.unregisterMapOutput(
                    shuffle_id, map_index, shuffle_server_id
                )


@pytest.mark.parametrize(
    "operator", [remove_repeated_bytes, remove_repeated_passages, drop_near_duplicates]
)
def test_result_is_unchanged_after_losing_half_the_shuffle_output(
    spark, sample_dir, no_broadcasts, no_coalescing, operator
):
    result_df = operator(
        read_corpus_table(spark, sample_dir, "documents").repartition(4, "doc_id")
    )
    tracker = ShuffleTracker(spark)
    expected = to_sorted_tuples(result_df.collect())

    tracker.lose_every_second_output()
    remaining_outputs = sum(tracker.outputs().values())
    assert to_sorted_tuples(result_df.collect()) == expected
    assert sum(tracker.outputs().values()) > remaining_outputs > 0
