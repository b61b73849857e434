"""Order MinHash fingerprints: signatures that notice moved text as well as changed words.

A text is cut at white space into words, and every run of ``k`` words is one k-mer.  Repeats
of a k-mer are numbered, so that a text with ten copies of a line differs from one with two.
Every numbered k-mer gets one hash on a circle; entry r of the signature starts at the r-th
of ``size`` evenly spaced points, takes the ``PICKED`` k-mers that follow it (the minimal ones
under that rotation of the hash), puts them back into text order and hashes the tuple.  Two
texts agree in an entry only if they share those k-mers in the same order, so the share of
equal entries falls with edit distance.

Everything is built from Spark's own functions; a text is handled within its row, in time
proportional to its length (times its logarithm, for the sorts).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# k-mers per signature entry.
PICKED = 2
# The low bits of a packed value hold a k-mer's position, the high bits its hash.
POSITION_BITS = 26
POSITION = (1 << POSITION_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _packed(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~POSITION)).bitwiseOR(position)


def _kmers(text: Column, k: int) -> Column:
    """Sorted (hash, position) of every k-mer; a text of fewer words is one k-mer, an empty text has none."""
    words = F.transform(F.split(F.trim(text), r"\s+"), lambda w: F.xxhash64(w))
    return _let(words, lambda w: F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - k, F.lit(0))),
        lambda i: _packed(F.xxhash64(*(F.get(w, i + j) for j in range(k))), i.cast("long")))))


def _copies(repeats: Column) -> Column:
    """Repeated k-mers, each hashed together with its number among its copies."""
    def run(first: Column, last: Column) -> Column:
        return F.transform(F.sequence(first, last), lambda j: _let(F.get(repeats, j), lambda x: _packed(
            F.xxhash64(F.shiftright(x, POSITION_BITS), j - first), x.bitwiseAND(F.lit(POSITION)))))

    starts = F.filter(F.sequence(F.lit(0), F.size(repeats) - 1),
                      lambda j: (j == 0) | ~_same(F.get(repeats, j), F.get(repeats, j - 1)))
    return _let(starts, lambda s: F.flatten(F.transform(
        s, lambda first, r: run(first, F.coalesce(F.get(s, r + 1), F.size(repeats)) - 1))))


def _same(a: Column, b: Column) -> Column:
    return F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS)


def _numbered(kmers: Column) -> Column:
    """The same k-mers, sorted, with the second and later copies of each told apart by their number."""
    def again(s: Column, x: Column, j: Column) -> Column:
        return (j > 0) & _same(x, F.get(s, j - 1))

    return _let(kmers, lambda s: _let(F.filter(s, lambda x, j: again(s, x, j)), lambda repeats: F.when(
        F.size(repeats) == 0, s).otherwise(F.sort_array(F.concat(
            F.filter(s, lambda x, j: ~again(s, x, j)), _copies(repeats))))))


def _entry(items: Column, first: Column) -> Column:
    """Hash of the ``PICKED`` items from index ``first`` on (around the end), in text order."""
    picked = F.array_sort(
        F.transform(F.sequence(F.lit(0), F.lit(PICKED - 1)),
                    lambda j: F.get(items, F.pmod(first + j, F.size(items)))),
        lambda a, b: (a.bitwiseAND(F.lit(POSITION)) - b.bitwiseAND(F.lit(POSITION))).cast("int"))
    return F.xxhash64(F.transform(picked, lambda x: F.shiftright(x, POSITION_BITS)))


def signature(text: Column, k: int = 3, size: int = 64) -> Column:
    """Order MinHash signature: ``size`` longs.  A null or blank text has an empty signature."""
    # Marks at evenly spaced points of the circle, sorted in among the k-mers, show where each entry starts.
    marks = F.array(*(F.lit(((r << 64) // size - (1 << 63)) | POSITION) for r in range(size)))
    items = _let(_numbered(_kmers(text, k)), lambda s: _let(
        F.sort_array(F.concat(s, marks)),
        lambda both: F.transform(
            F.filter(F.sequence(F.lit(0), F.size(both) - 1),
                     lambda j: F.get(both, j).bitwiseAND(F.lit(POSITION)) == POSITION),
            lambda at, r: _entry(s, at - r))))
    return F.when(F.trim(F.coalesce(text, F.lit(""))).rlike(r"\S"), items).otherwise(F.array().cast("array<bigint>"))


def as_text(sig: Column) -> Column:
    """A signature as a string of eight hexadecimal digits per entry."""
    return F.array_join(F.transform(sig, lambda x: F.lower(F.lpad(
        F.hex(x.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal entries, 0 to 1; two empty signatures are alike, an empty and another are not."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(
        equal / F.greatest(F.size(a), F.size(b))).cast("double")
