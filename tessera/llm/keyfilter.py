"""Read again only those rows whose key is in another table, without shuffling the rest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter that every task gets: 4 MB, whatever the number of keys.
BITS = 1 << 25


def rows_of(rows: DataFrame, wanted: DataFrame, key: str, once: bool = False) -> DataFrame:
    """The inner join of ``rows`` and ``wanted`` (one row per key) on the bigint column ``key``.

    Rows without a partner are dropped before the shuffle, as far as a filter of fixed size can tell; the
    join decides the rest. Use it where ``rows`` are long and few of them are wanted. With ``once`` a single row
    of each key stays; repeated ones go before the shuffle, so a key with many rows doesn't fill one task.
    """
    words = wanted.groupBy(F.expr(f"cast(pmod({key}, {BITS}) div 64 as int)").alias("at"))
    words = words.agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod({key}, 64) as int))")).alias("bits")).toPandas()
    table = np.zeros(BITS // 64, np.int64)
    table[words["at"].to_numpy(int)] = words["bits"].to_numpy(np.int64)
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = shared.value.view(np.uint64)
        for batch in batches:
            at = np.mod(batch[key].to_numpy(np.int64), BITS)
            yield batch[(bits[at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1) > 0]

    found = rows.mapInPandas(run, rows.schema)
    return (found.dropDuplicates([key]) if once else found).join(wanted, key)
