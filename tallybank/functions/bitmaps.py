"""Integer sets represented as bitmaps, with one 64-bit word per row.

Ids are nearly consecutive, so grouping by ``word_index`` shrinks a set by up to 64x before a
shuffle. Sparse values take one row each, which is no worse than storing them directly. These
functions take and return SQL strings because they are applied to dozens of columns at a time.
"""


def word_index(value: str, set_id: int | str = 0) -> str:
    """Return SQL for the value's word index. The low six bits distinguish up to 64 sets."""
    return f"(({value} & -64) | {set_id})"


def bit_mask(value: str) -> str:
    """Return SQL for the value's mask within its word. Aggregate with ``bit_or`` for the bitmap."""
    return f"shiftleft(1L, int({value} & 63))"


def is_bit_set(bitmap: str, value: str) -> str:
    return f"({bitmap} & {bit_mask(value)}) <> 0"
