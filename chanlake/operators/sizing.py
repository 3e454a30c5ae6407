"""Size-checked broadcasts.

A join side is broadcast only after its rows and bytes have been measured and
found under a bound; larger sides take a shuffle join, where adaptive execution
splits skewed partitions. The measured side is written once to a new folder, so
that the measurement and the join read the same rows, and a later call reads the
inputs anew.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.session import materialize_once

log = logging.getLogger(__name__)

# Bounds of a broadcast side.
DEFAULT_BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 128 << 20


def measure(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``df`` written once, and whether it is within ``max_rows`` and BROADCAST_BYTES."""
    kept = materialize_once(df, "join-side")
    texts = [F.coalesce(F.octet_length(c.name), F.lit(0)) for c in kept.schema if isinstance(c.dataType, (T.StringType, T.BinaryType))]
    size = sum(texts, F.lit(16 * len(kept.columns)))
    rows, total = kept.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    small = rows <= max_rows and total <= BROADCAST_BYTES
    if not small:
        log.info("join side of %d rows and %d bytes is over the broadcast bound; shuffling", rows, total)
    return kept, small


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else ``df`` as is."""
    kept, small = measure(df, max_rows)
    return F.broadcast(kept) if small else kept


def anti_join_small(candidates: DataFrame, stored: DataFrame, keys: list[str],
                    max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Candidate rows whose key is not in ``stored``, without shuffling ``stored`` when candidates are few.

    A load offers far fewer keys than the table holds. When the candidate
    keys fit the broadcast bound, the stored keys are probed against a
    broadcast of them (a semi join streamed over the stored key columns),
    and only the few matches meet the candidates; otherwise this is a plain
    shuffled anti join.
    """
    kept, small = measure(candidates, max_rows)
    stored_keys = stored.select(*keys)
    if not small:
        return kept.join(stored_keys, keys, "left_anti")
    hits = stored_keys.join(F.broadcast(kept.select(*keys)), keys, "left_semi")
    return kept.join(hits, keys, "left_anti")


def semi_join_small(big: DataFrame, keys_df: DataFrame, keys: list[str],
                    max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` whose key occurs in ``keys_df``, streaming ``big`` past a broadcast when the keys are few."""
    wanted, small = measure(keys_df.select(*keys).distinct(), max_rows)
    return big.join(F.broadcast(wanted) if small else wanted, keys, "left_semi")
