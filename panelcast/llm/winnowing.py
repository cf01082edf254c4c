"""Document fingerprints by winnowing.

Every run of a few consecutive words is hashed, and of each window of consecutive runs
the smallest hash is kept, the rightmost one on ties. What is kept depends on nothing
outside the window, so texts that share a passage keep the same hash in it: any shared
passage of ``words + window - 1`` words is certain to show, and its place is known.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
WINDOW = 6

# Letters of scripts that are written without spaces count as words of their own.
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _word_hashes(text: Column) -> Column:
    """Hash of each word of a text, in order; case does not count."""
    lower = F.lower(text)
    spaced = F.when(F.length(text) == F.octet_length(text), lower).otherwise(
        F.regexp_replace(lower, _UNSPACED, " $1 ")
    )
    words = F.split(spaced, r"\s+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def _run_hashes(text: Column, words: int) -> Column:
    """Hash of every run of ``words`` words; a shorter text is one run."""

    def runs(hashes: Column) -> Column:
        return (
            F.when(
                F.size(hashes) >= words,
                F.transform(
                    F.sequence(F.lit(0), F.size(hashes) - F.lit(words)),
                    lambda i: F.xxhash64(*(F.get(hashes, i + F.lit(k)) for k in range(words))),
                ),
            )
            .when(F.size(hashes) > 0, F.array(F.xxhash64(hashes)))
            .otherwise(F.array().cast("array<bigint>"))
        )

    return _let(_word_hashes(text), runs)


def fingerprint(text: Column, words: int = WORDS, window: int = WINDOW) -> Column:
    """Fingerprint of a text: an array of ``(hash, at)`` in the order of the text.

    ``at`` is the place of the run's first word, from 0. Texts with fewer than ``words``
    words have their whole word sequence as one run, and texts with fewer than ``window``
    runs keep the smallest of them. A null text and one without words have an empty
    fingerprint. Letters of scripts without spaces are words of their own.
    """

    def chosen(runs: Column) -> Column:
        def at(i: Column, k: int) -> Column:
            return F.get(runs, i + F.lit(k))

        def place(low: Column, i: Column) -> Column:
            found = F.when(at(i, window - 1) == low, i + F.lit(window - 1))
            for k in range(window - 2, -1, -1):
                found = found.when(at(i, k) == low, i + F.lit(k))
            return found

        lows = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(runs) - F.lit(window), F.lit(0))),
            lambda i: F.array_min(F.slice(runs, i + F.lit(1), F.lit(window))),
        )
        places = F.array_distinct(F.transform(lows, place))
        return F.transform(
            F.filter(places, lambda i: i.isNotNull()),
            lambda i: F.struct(F.get(runs, i).alias("hash"), i.alias("at")),
        )

    return _let(_run_hashes(F.coalesce(text, F.lit("")), words), chosen)


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have, from 0 to 1.

    Two empty fingerprints are alike.
    """
    one, other = (F.transform(x, lambda part: part["hash"]) for x in (a, b))
    both, all_ = F.size(F.array_intersect(one, other)), F.size(F.array_union(one, other))
    return F.when(all_ == 0, F.lit(1.0)).otherwise(both / F.greatest(all_, F.lit(1)))


def listed(prints: Column) -> Column:
    """A fingerprint as text: ``hash@place`` in hexadecimal and decimal, comma-joined."""
    return F.array_join(F.transform(prints, lambda x: F.concat(F.hex(x["hash"]), F.lit("@"), x["at"])), ",")
