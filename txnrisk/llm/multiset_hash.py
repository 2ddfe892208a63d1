"""Document fingerprints as a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a vector of 128 signed bytes, and a fingerprint is the sum of those
vectors, lane by lane, modulo 2**32. The order of paragraphs therefore does not matter, and one
is inserted or deleted by adding or subtracting its vector, without reading the rest again.

The vectors of different paragraphs are nearly orthogonal, so the cosine of two fingerprints also
estimates how many paragraphs the texts share. The hash guards against chance, not against forgery.
Everything here is a column expression of built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    call_function,
    coalesce,
    conv,
    flatten,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    split,
    sqrt,
    substring,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from txnrisk.llm.arrays import bind
from txnrisk.llm.corpus import text_or_empty

LANES = 128
PARAGRAPH_BREAK = r"\r?\n"

_LANES_PER_WORD = 8


def _wrap_to_int32(total: Column) -> Column:
    """A 64-bit number modulo 2**32, as a signed 32-bit one."""
    return shiftright(shiftleft(total, 32), 32).cast("int")


def fingerprint(text: Column, paragraph_break: str = PARAGRAPH_BREAK) -> Column:
    """The ``LANES`` integers of a text, whose paragraphs end at the pattern ``paragraph_break``.

    Empty paragraphs do not count, so a null or empty text gives all zeros. Repeated ones do.
    """
    paragraphs = array_remove(split(coalesce(text, lit("")), paragraph_break), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def lane_sum(words: Column, shift: Column) -> Column:
        def add_byte(total: Column, word: Column) -> Column:
            return total + shiftright(call_function("shiftleft", word, shift), 56)

        return _wrap_to_int32(aggregate(words, lit(0).cast("bigint"), add_byte))

    def lanes_of_word(all_digests: Column, word_no: Column) -> Column:
        shifts = sequence(lit(0), lit(56), lit(8))
        return bind(
            transform(all_digests, lambda digest: xxhash64(word_no, digest)),
            lambda words: transform(shifts, lambda shift: lane_sum(words, shift)),
        )

    word_nos = sequence(lit(1), lit(LANES // _LANES_PER_WORD))
    return bind(
        digests,
        lambda bound: flatten(transform(word_nos, lambda no: lanes_of_word(bound, no))),
    )


def add(whole: Column, part: Column) -> Column:
    """The fingerprint after inserting the paragraphs whose fingerprint is ``part``."""
    return zip_with(whole, part, lambda a, b: _wrap_to_int32(a.cast("bigint") + b))


def subtract_fingerprint(whole: Column, part: Column) -> Column:
    """The fingerprint after deleting the paragraphs whose fingerprint is ``part``."""
    return zip_with(whole, part, lambda a, b: _wrap_to_int32(a.cast("bigint") - b))


def update_fingerprint(whole: Column, deleted: Column, inserted: Column) -> Column:
    """The fingerprint after an edit, from the texts of only the lines deleted and inserted."""
    return add(subtract_fingerprint(whole, fingerprint(deleted)), fingerprint(inserted))


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def cosine_similarity(left: Column, right: Column) -> Column:
    """The cosine of two fingerprints, from 0 to 1, with a standard error of at most 0.09.

    It is exactly 1 for equal fingerprints, and 0 between an empty text and any other.
    """
    cosine = try_divide(_dot(left, right), sqrt(_dot(left, left) * _dot(right, right)))
    return when(left == right, 1.0).otherwise(
        least(greatest(cosine, lit(0.0)), lit(1.0))
    )


def to_hex(lanes: Column) -> Column:
    """A fingerprint as text: eight lower-case hex digits per lane."""
    digits = transform(lanes, lambda lane: substring(F.hex(lane + lit(3 << 32)), 2, 8))
    return lower(array_join(digits, ""))


def from_hex(digits: Column) -> Column:
    """The fingerprint that ``to_hex`` wrote."""
    return transform(
        regexp_extract_all(digits, lit(".{8}"), 0),
        lambda lane: _wrap_to_int32(conv(lane, 16, 10).cast("bigint")),
    )


def with_fingerprints(
    docs: DataFrame, paragraph_break: str = PARAGRAPH_BREAK
) -> DataFrame:
    """Add ``fingerprint``, that of each whole text, replacing a column of that name.

    A null text counts as empty, repeated rows get the same, and an empty table stays empty.
    """
    return docs.withColumn("fingerprint", fingerprint(text_or_empty(), paragraph_break))
