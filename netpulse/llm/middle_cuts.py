"""Fill-in-the-middle rows: texts cut in three, with the middle moved last.

Cuts fall between units (a word of letters, or any other single character), so
the places where a text may be cut are kept as a compressed set of positions:
one container for each 65,536 of them, as a list, a bitmap or runs, whichever
is smallest.  Running totals over the containers lead to the k-th place.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINER = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CUT = "struct<output: string, form: string, n_units: long, prefix_chars: long, middle_chars: long>"


class Places(NamedTuple):
    """Few positions, one by one."""

    values: np.ndarray

    def select(self, k: int) -> int:
        return int(self.values[k])


class Bitmap(NamedTuple):
    """Many positions: one bit for each possible one."""

    bits: np.ndarray

    def select(self, k: int) -> int:
        upto = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)
        byte = int(np.searchsorted(upto, k, side="right"))
        inside = np.flatnonzero(np.unpackbits(self.bits[byte : byte + 1], bitorder="little"))
        return 8 * byte + int(inside[k - (int(upto[byte - 1]) if byte else 0)])


class Stretches(NamedTuple):
    """Positions in a row: the first of each stretch and how many are before it."""

    begins: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        i = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.begins[i]) + k - int(self.before[i])


def container(present: np.ndarray) -> Places | Bitmap | Stretches:
    """The smallest form of the positions marked in ``present``."""
    values = np.flatnonzero(present)
    opens = np.flatnonzero(np.diff(values, prepend=-2) > 1)
    sizes = {Places: 2 * len(values), Bitmap: (len(present) + 7) // 8, Stretches: 4 * len(opens)}
    kind = min(sizes, key=sizes.get)
    if kind is Bitmap:
        return Bitmap(np.packbits(present, bitorder="little"))
    if kind is Stretches:
        return Stretches(values[opens].astype(np.uint16), opens.astype(np.uint16))
    return Places(values.astype(np.uint16))


def _letters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return ((codes | 32) - np.uint32(97)) < 26


class Boundaries:
    """The places between the units of a text, its begin and end included."""

    def __init__(self, text: str):
        self.containers, totals = [], []
        for begin in range(0, len(text) + 1, CONTAINER):
            end = min(begin + CONTAINER, len(text) + 1)
            present = np.ones(end - begin, bool)
            # Position p lies inside a word if characters p - 1 and p are letters.
            first = max(begin, 1)
            letters = _letters(text[first - 1 : end])
            inside = letters[:-1] & letters[1:]
            present[first - begin : first - begin + len(inside)] &= ~inside
            self.containers.append(container(present))
            totals.append(int(np.count_nonzero(present)))
        self.before = [0, *accumulate(totals)]

    def __len__(self) -> int:
        return self.before[-1]

    def select(self, k: int) -> int:
        """Position of boundary ``k``, counted from 0."""
        i = bisect_right(self.before, k) - 1
        return i * CONTAINER + self.containers[i].select(k - self.before[i])


def cut(text: str | None, first: int | None, second: int | None, moved: bool | None, suffix_first: bool | None) -> tuple:
    """(output, form, units, prefix characters, middle characters) of a text.

    ``first`` and ``second`` are random numbers that pick the two cuts.  Form
    ``psm`` is prefix, suffix, middle; ``spm`` has the suffix first; ``plain``
    is the text itself: where nothing is to be ``moved``, and for texts that
    are empty or hold a marker.
    """
    text = text or ""
    places = Boundaries(text)
    n = len(places) - 1
    if not text or not moved or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return text, "plain", n, None, None
    a, b = (places.select(k) for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if suffix_first:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", n, a, b - a
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", n, a, b - a


def with_middle_last(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, moved_pct: int = 90, suffix_first_pct: int = 20
) -> DataFrame:
    """``docs`` with the column ``cut``: a struct of the training text
    ``output``, its ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    What happens to a text depends on its id and the seed only, so reruns
    agree, and rows with the same id are cut by the same numbers; a null id
    counts as the text ``null``.  A column ``cut`` is replaced.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("null"))), 256)
    h = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    run = F.udf(cut, CUT, useArrow=True)
    return docs.withColumn("cut", run(F.col(text_col), h[0], h[1], h[2] % 100 < moved_pct, h[3] % 100 < suffix_first_pct))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    first, second = ((F.when(form == "psm", a).otherwise(b)) for a, b in ((PREFIX, SUFFIX), (SUFFIX, PREFIX)))
    # The markers are alike in length and stand in no text that was cut.
    width = len(PREFIX)
    after = F.substr(output, F.lit(width + 1))
    begin = F.instr(after, second)
    one = F.substr(after, F.lit(1), begin - 1)
    rest = F.substr(after, begin + width)
    end = F.instr(rest, F.lit(MIDDLE))
    two = F.substr(rest, F.lit(1), end - 1)
    middle = F.substr(rest, end + width)
    return F.when(form == "plain", output).when(form == "psm", F.concat(one, middle, two)).otherwise(F.concat(two, middle, one))
