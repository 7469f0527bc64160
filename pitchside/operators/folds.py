"""Ordered folds that are true recurrences (a row's fate depends on earlier
decisions, not just earlier rows), run as one streaming pass per partition.

Rows are hash-partitioned by key and sorted by (key, order) by Spark; each task
then walks its rows once in Arrow batches, carrying the state of the current key
across batch boundaries. No group is ever materialised: memory per task is the
state of one key, however many rows that key has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame


def fold_sorted(df: DataFrame, keys: list[str], order: list[Column | str], step: Callable,
                schema: str) -> DataFrame:
    """Run ``step`` over every key's rows in order.

    ``step(state, key, row) -> (state, out_rows)`` is called per row with the
    row as a dict; ``state`` is None at the start of each key; ``out_rows`` is a
    list of dicts matching ``schema``. ``step(state, key, None)`` is called once
    after a key's last row to flush.
    """
    names = [s.strip().split(" ")[0] for s in _split_schema(schema)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state, current = None, None
        out: list[dict] = []
        for pdf in batches:
            cols = list(pdf.columns)
            for rec in pdf.itertuples(index=False, name=None):
                row = dict(zip(cols, rec))
                k = tuple(row[c] for c in keys)
                if k != current:
                    if current is not None:
                        state, rows = step(state, current, None)
                        out.extend(rows)
                    state, current = None, k
                state, rows = step(state, k, row)
                out.extend(rows)
            if len(out) >= 10000:
                yield pd.DataFrame(out, columns=names)
                out = []
        if current is not None:
            state, rows = step(state, current, None)
            out.extend(rows)
        yield pd.DataFrame(out, columns=names)

    return (df.repartition(*keys).sortWithinPartitions(*keys, *order)
            .mapInPandas(run, schema=schema))


def _split_schema(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur)
    return parts
