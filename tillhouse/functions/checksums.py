"""Compute a file's CRC-32 from the CRC-32s of its parts, so that no task reads a whole file.

A CRC is a polynomial remainder over GF(2). The CRC of a concatenation is the XOR of the
parts' CRCs, each multiplied by x to the power of the number of bits that follow the part.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The generator polynomial of gzip (RFC 1952) and the polynomial 1, both with reflected bits.
_CRC32_POLYNOMIAL = 0xEDB88320
_POLYNOMIAL_ONE = 0x80000000


def combined_crc32(part_crc: Column, bytes_after: Column) -> Column:
    """Aggregate per-part CRC-32s into one checksum, given the byte count after each part."""
    return F.bit_xor(_multiply(part_crc, _power_of_x(bytes_after * 8)))


def _multiply_by_x(value: Column) -> Column:
    return F.shiftright(value, 1).bitwiseXOR(value.bitwiseAND(1) * _CRC32_POLYNOMIAL)


def _multiply(left: Column, right: Column) -> Column:
    terms = F.transform(
        F.array_repeat(right, 32), lambda term, bit: term * F.getbit(left, bit)
    )
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        terms, zero, lambda acc, term: _multiply_by_x(acc).bitwiseXOR(term)
    )


def _power_of_x(exponent: Column) -> Column:
    def square_and_multiply(power: Column, bit: Column) -> Column:
        factor = F.when(F.getbit(exponent, bit) == 1, _multiply_by_x(power)).otherwise(
            power
        )
        return _multiply(power, factor)

    return F.aggregate(
        F.sequence(F.lit(62), F.lit(0)), F.lit(_POLYNOMIAL_ONE), square_and_multiply
    )
