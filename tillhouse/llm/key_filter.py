"""A bounded-size bitmap filter that drops most non-matching rows before a join to avoid shuffling them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, lit, pmod, shiftright

from tillhouse.llm.tasks import Batches, Columns, map_batches

_MAX_WORDS = 1 << 22


class KeyFilter:
    """Approximate membership filter built from a single-column DataFrame of integer keys.

    There are no false negatives. The false positive rate rises as the key count outgrows the bitmap.
    """

    def __init__(self, keys: DataFrame):
        # Use an odd size so that ids with a power-of-two stride are still evenly distributed.
        self._bit_count = 64 * min(1 + keys.count(), _MAX_WORDS) - 1
        bit_index = pmod(*keys.columns, lit(self._bit_count)).cast("int")
        mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
        word_masks = (
            keys.groupBy(shiftright(bit_index, 6).alias("word"))
            .agg(bit_or(mask).alias("bits"))
            .toArrow()
        )
        bitmap = np.zeros(self._bit_count // 64 + 1, np.int64)
        bitmap[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        self._words = keys.sparkSession.sparkContext.broadcast(bitmap)

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        bit_indices = keys % self._bit_count
        return self._words.value[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1

    def thin_out(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the rows whose ``key_col`` value may be in the filter."""

        def filter_batches(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                yield dict(
                    zip(
                        batch.column_names,
                        batch.filter(
                            self.may_contain(batch[key_col].to_numpy())
                        ).columns,
                    )
                )

        return map_batches(df, filter_batches, df.schema.toDDL())
