"""Bitmap sets of integer ids, used to compare wide rows by id without shuffling them.

A page has one bit for each of 1,024 consecutive ids, so sequentially assigned ids take less than a
byte each. Pages are counted before they are broadcast. If they are too numerous or too sparse, the
operators fall back to a regular shuffle.

If an `ExitStack` is passed as `held`, the pages of a compact set stay cached from that count until
the stack closes. Otherwise, every plan that uses them rescans the ids.
"""

from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.bounds import Bounds
from starmill.operators.skew import fits_broadcast
from starmill.workspace import reused

PAGE_BITS = 10
# At under 300 bytes per page, this caps a broadcast at 150 MB.
MOST_BROADCAST_PAGES = 500_000
MIN_IDS_PER_PAGE = 16

_WORDS_PER_PAGE = (1 << PAGE_BITS) // 64


@dataclass(frozen=True)
class IdSet:
    """A column's ids as bitmap `pages`, each with an index `_page`, 64-bit `_words` and a set-bit count `_ids`."""

    pages: DataFrame
    page_numbers: Bounds
    id_count: int
    row_count: int

    @classmethod
    def of(cls, rows: DataFrame, column: str, held: ExitStack | None = None) -> "IdSet":
        bits = rows.select(
            _page_index(column).alias("_page"),
            _word_index(column).alias("slot"),
            _bit_mask(column).alias("bit"),
        )
        words_sql = ", ".join(
            f"bit_or(if(slot = {word_index}, bit, 0L))"
            for word_index in range(_WORDS_PER_PAGE)
        )
        pages = bits.groupBy("_page").agg(
            F.expr("count(*) AS _rows"), F.expr(f"array({words_sql}) AS _words")
        )
        pages = pages.withColumn("_ids", F.expr(_bit_count_sql("_words")))
        if held is None:
            return cls._counted(pages)
        with ExitStack() as cache_stack:
            id_set = cls._counted(cache_stack.enter_context(reused(pages)))
            if not id_set.is_compact:
                return replace(id_set, pages=pages.drop("_rows"))
            held.push(cache_stack.pop_all())
            return id_set

    @classmethod
    def _counted(cls, pages: DataFrame) -> "IdSet":
        *page_stats, id_count, row_count = pages.selectExpr(
            "count(_page)", "min(_page)", "max(_page)", "sum(_ids)", "sum(_rows)"
        ).first()
        return cls(
            pages.drop("_rows"), Bounds(*page_stats), id_count or 0, row_count or 0
        )

    @property
    def is_unique(self) -> bool:
        """Whether all ids are non-null and distinct."""
        return self.id_count == self.row_count

    @property
    def is_compact(self) -> bool:
        """Whether the bitmap is small and dense enough to broadcast."""
        return self.page_numbers.count <= min(
            MOST_BROADCAST_PAGES, self.id_count // MIN_IDS_PER_PAGE
        )


def deduplicate_by_id(rows: DataFrame, column: str) -> DataFrame:
    """Deduplicate on an integer column, skipping the shuffle for large inputs that are already unique."""
    return (
        rows
        if not fits_broadcast(rows) and IdSet.of(rows, column).is_unique
        else rows.dropDuplicates([column])
    )


def filter_by_ids(
    rows: DataFrame,
    column: str,
    table: DataFrame,
    table_id: str,
    how: str,
    held: ExitStack | None = None,
) -> DataFrame:
    """Apply a 'semi' or 'anti' join on the integer keys `column` and `table_id`. Null keys never match."""
    id_set = None if fits_broadcast(table) else IdSet.of(table, table_id, held)
    if id_set is None or not id_set.is_compact:
        return rows.join(
            table.selectExpr(f"{table_id} AS _listed"),
            F.col(column) == F.col("_listed"),
            how,
        )
    has_match = F.coalesce(
        F.expr("_words[_slot]").bitwiseAND(_bit_mask(column)) != 0, F.lit(False)
    )
    joined_df = _join_bitmap_pages(rows, column, id_set.pages)
    return joined_df.where({"semi": has_match, "anti": ~has_match}[how]).select(
        *rows.columns
    )


def add_id_ranks(rows: DataFrame, column: str, pages: DataFrame) -> DataFrame:
    """Add `_before`, the count of smaller ids in a compact set. Each page must have `_before` for its first id."""
    # Precomputing offsets per page keeps the per-row generated code small enough for the JVM to compile.
    word_offsets_sql = f"transform(_words, (word, slot) -> smallint({_bit_count_sql('slice(_words, 1, slot)')})) AS _starts"
    rank_in_word_sql = f"bit_count(_words[_slot] & ~shiftleft(-1L, int({column} & 63)))"
    joined_df = _join_bitmap_pages(
        rows, column, pages.selectExpr("_page", "_before", "_words", word_offsets_sql)
    )
    return joined_df.withColumn(
        "_before", F.expr(f"_before + _starts[_slot] + {rank_in_word_sql}")
    )


def _join_bitmap_pages(rows: DataFrame, column: str, pages: DataFrame) -> DataFrame:
    """Broadcast-join each row to its id's page in a compact set, adding the word index `_slot`."""
    indexed_df = rows.withColumns(
        {"_page": _page_index(column), "_slot": _word_index(column)}
    )
    return indexed_df.join(F.broadcast(pages), "_page", "left")


def _bit_count_sql(words_sql: str) -> str:
    return f"aggregate({words_sql}, 0, (total, bits) -> total + bit_count(bits))"


def _page_index(column: str) -> Column:
    return F.expr(f"shiftright(bigint({column}), {PAGE_BITS})")


def _word_index(column: str) -> Column:
    return F.expr(f"int(shiftright({column}, 6) & {_WORDS_PER_PAGE - 1})")


def _bit_mask(column: str) -> Column:
    return F.expr(f"shiftleft(1L, int({column} & 63))")
