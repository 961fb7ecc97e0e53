"""Drop replayed copies of feed records, however late they come, in little space.

A feed partition numbers its records, so those seen so far are nearly always one
unbroken run.  They are remembered as intervals of offsets: an ordered feed costs
one interval per block of offsets, not one entry per record, and nothing needs to
be forgotten.  The blocks of a busy partition are handled by different tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 16


def first_copies(feed: DataFrame) -> DataFrame:
    """Of a stream's records, the first copy of each (topic, feed_part, feed_offset), with its value."""

    def unseen(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        # Runs on workers, which need not have this package.
        import numpy as np

        seen = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
        for batch in batches:
            offsets = batch["feed_offset"].to_numpy(np.int64)
            at = np.searchsorted(seen[:, 0], offsets, "right") - 1
            known = np.zeros(len(offsets), bool)
            known[at >= 0] = offsets[at >= 0] < seen[at[at >= 0], 1]
            new = ~known & ~batch["feed_offset"].duplicated().to_numpy()
            both = np.concatenate([seen, np.column_stack([offsets[new], offsets[new] + 1])])
            both = both[np.argsort(both[:, 0])]
            # Intervals are disjoint; those that touch become one.
            apart = both[1:, 0] != both[:-1, 1]
            seen = np.column_stack([both[np.insert(apart, 0, True)[: len(both)], 0], both[np.append(apart, True)[: len(both)], 1]])
            yield batch.loc[new, ["topic", "feed_part", "feed_offset", "value"]]
        state.update((np.ascontiguousarray(seen).tobytes(),))

    keyed = feed.select("topic", "feed_part", "feed_offset", "value", F.shiftright("feed_offset", BLOCK_BITS).alias("_block"))
    return keyed.groupBy("topic", "feed_part", "_block").applyInPandasWithState(
        unseen, "topic string, feed_part int, feed_offset long, value binary", "seen binary", "append", "NoTimeout")
