"""A keyed permutation of an integer range, implemented as a Spark expression.

Uses a Feistel network over two factors of the domain size, so every output stays within the
domain. See Bellare et al., "Format-Preserving Encryption" (SAC 2009).
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def permute(
    number: Column,
    left_size: Column | int,
    right_size: Column | int,
    key: str,
    tweak: Column | str,
) -> Column:
    """Permute a number in `[0, left_size * right_size)`. The domain size must fit in a bigint.

    Each tweak selects its own permutation. If either factor is 1, as for a single symbol, the
    permutation is only a keyed rotation.
    """
    left_size, right_size = F.lit(left_size).cast("bigint"), F.lit(right_size).cast(
        "bigint"
    )

    def make_state(left: Column, right: Column) -> Column:
        return F.struct(left.alias("left"), right.alias("right"))

    def apply_round(state: Column, round_num: Column) -> Column:
        digest = F.sha2(
            F.concat_ws(
                "\0",
                F.lit(key),
                F.lit(tweak),
                left_size,
                right_size,
                round_num,
                state["right"],
            ),
            256,
        )
        offset = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
        return make_state(
            state["right"],
            F.pmod(
                state["left"] + offset,
                F.when(round_num % 2 == 1, left_size).otherwise(right_size),
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(NUM_ROUNDS)),
        let(
            number.cast("bigint"),
            lambda value: make_state(
                integer_divide(value, right_size), value % right_size
            ),
        ),
        apply_round,
        lambda state: state["left"] * right_size + state["right"],
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def permute_symbols(
    symbols: Column, radix: int, key: str, tweak: Column | str
) -> Column:
    """Map a base-`radix` string to one of the same length using a keyed permutation.

    Supports up to 18 decimal digits or 12 base-36 symbols. Output letters are uppercase.
    """

    def encrypt(text: Column) -> Column:
        length = F.length(text)
        left_size, right_size = (
            F.pow(F.lit(radix), rounding_fn(length / 2))
            for rounding_fn in (F.ceil, F.floor)
        )
        permuted = permute(F.conv(text, radix, 10), left_size, right_size, key, tweak)
        return F.lpad(F.conv(permuted.cast("string"), 10, radix), length, "0")

    return let(symbols, encrypt)
