"""Two-step links: from a row through the middles it holds to what else hangs on
these, such as users who follow the same people or movies rated by the same users.

Written out, such links are many times the input. Here the rows are dealt over
blocks, each block gets the lists of the middles its rows lead to, and the links of
one row after the other are counted there. Only the lists are shuffled, each at
most once for every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: links from rows to middles in one block, about
BLOCK_LINKS = 500_000
#: two-step links of one row that are held at once, about
HELD_LINKS = 4_000_000


def lists_by_block(links: DataFrame, lists: DataFrame, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Bring ``links`` (``middle``, ``row`` and other columns) to the ``lists``
    (``middle``, ``entry`` and other columns) in blocks of rows.

    One row for each ``block`` and ``middle``, with arrays named after the other
    columns; those of a middle without a list are NULL. All links of a row are in
    one block.
    """
    blocks = max(links.sparkSession.sparkContext.defaultParallelism, -(-links.count() // block_links))

    def gathered(df: DataFrame, *keys) -> DataFrame:
        names = [c for c in df.columns if c != "middle"]
        return (df.groupBy("middle", *keys).agg(F.collect_list(F.struct(*names)).alias("_held"))
                .select("middle", *(["block"] if keys else []), *[F.col(f"_held.{c}").alias(c) for c in names]))

    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block")
    return gathered(links, block).join(gathered(lists), "middle", "left")


def flat(table: pa.Table, name: str) -> np.ndarray:
    """The arrays in a column of a block, end to end."""
    return np.concatenate([chunk.flatten().to_numpy() for chunk in table.column(name).chunks])


def list_sizes(table: pa.Table, name: str) -> np.ndarray:
    """The length of each array in a column of a block."""
    return np.concatenate([np.diff(chunk.offsets.to_numpy()) for chunk in table.column(name).chunks]).astype(np.int64)


class Block:
    """The lists of one block. ``ids`` holds the different entries, ascending, and
    ``entries`` where each list's entries are among them."""

    def __init__(self, table: pa.Table):
        self.sizes = list_sizes(table, "entry")
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids, entries = np.unique(flat(table, "entry"), return_inverse=True)
        self.entries = entries.astype(np.int32)
        self.link_rows = flat(table, "row")
        self.link_lists = np.repeat(np.arange(len(self.sizes)), list_sizes(table, "row"))

    def rows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each row, where its links are among the block's, and their lists."""
        order = np.argsort(self.link_rows, kind="stable")
        ids, first = np.unique(self.link_rows[order], return_index=True)
        for row, links in zip(ids, np.split(order, first[1:])):
            yield row, links, self.link_lists[links]

    def parts(self, lists: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where the entries of ``lists`` are, and which of ``lists`` each is from;
        some lists at a time."""
        ends = np.cumsum(self.sizes[lists])
        for some in np.split(np.arange(len(lists)), np.flatnonzero(np.diff(ends // HELD_LINKS)) + 1):
            sizes = self.sizes[lists[some]]
            before = np.cumsum(sizes) - sizes
            yield np.repeat(self.starts[lists[some]] - before, sizes) + np.arange(sizes.sum()), np.repeat(some, sizes)

    def counts(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different entries of ``lists`` and how many of the lists have each."""
        total = self.sizes[lists].sum()
        if total < min(len(self.ids) // 8, HELD_LINKS):
            entries = np.sort(np.concatenate([self.entries[at] for at, _ in self.parts(lists)]))
            first = np.flatnonzero(np.append(True, entries[1:] != entries[:-1])[:len(entries)])
            return entries[first], np.diff(np.append(first, len(entries)))
        counts = np.zeros(len(self.ids), np.int64)
        for at, _ in self.parts(lists):
            counts += np.bincount(self.entries[at], minlength=len(counts))
        found = np.flatnonzero(counts)
        return found, counts[found]

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Counted two-step links, many rows at a time: the rows, then for each
        different link which of the rows and which entry it joins and over how
        many lists, in this order; last, where the rows' own links are among the
        block's."""
        order = np.argsort(self.link_rows, kind="stable")
        rows, first = np.unique(self.link_rows[order], return_index=True)
        reach = np.add.reduceat(self.sizes[self.link_lists[order]], first)
        cuts = np.flatnonzero(np.diff(np.cumsum(reach) // HELD_LINKS)) + 1
        for some in np.split(np.arange(len(rows)), cuts):
            end = first[some[-1] + 1] if some[-1] + 1 < len(rows) else len(order)
            own = order[first[some[0]]:end]
            lists = self.link_lists[own]
            if len(some) == 1:
                entries, counts = self.counts(lists)
                yield rows[some], np.zeros(len(entries), np.int64), entries, counts, own
                continue
            row_of = np.repeat(np.arange(len(some)), np.diff(np.append(first[some], end)))
            keys = np.sort(np.concatenate([row_of[link] * len(self.ids) + self.entries[at]
                                           for at, link in self.parts(lists)]))
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
            row, entries = np.divmod(keys[new], max(1, len(self.ids)))
            yield rows[some], row, entries, np.diff(np.append(new, len(keys))), own
