"""Fuzzy matching keys based on the perfect binary Golay code, which has 4,096 codewords of 23 bits.

Every 23-bit word is within Hamming distance 3 of exactly one codeword. Decoding the word and each of its
one-bit neighbours gives the codewords within distance 4, of which there are either one or six. Two words
that differ in at most two bits share such a neighbour, and therefore share a codeword.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import add, xor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, broadcast, col, shiftleft, shiftright

WORD_BITS = 23
CHECK_BITS = 11

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def _polynomial_remainder(word: int) -> int:
    while word >> CHECK_BITS:
        word ^= GENERATOR << (word.bit_length() - CHECK_BITS - 1)
    return word


_BIT_SYNDROMES = [_polynomial_remainder(1 << bit) for bit in range(WORD_BITS)]


def _syndrome(word: Column) -> Column:
    """Compute `word` modulo the generator polynomial, using eleven parity checks."""
    masks = [
        sum(
            (syndrome >> check & 1) << bit
            for bit, syndrome in enumerate(_BIT_SYNDROMES)
        )
        for check in range(CHECK_BITS)
    ]
    parities = (bit_count(word.bitwiseAND(mask)).bitwiseAND(1) for mask in masks)
    return reduce(
        add, (shiftleft(parity, check) for check, parity in enumerate(parities))
    )


def _build_syndrome_table() -> pa.Table:
    """Build a lookup table of the 10,903 error patterns of up to four bits.

    Each row has the pattern's `syndrome` and `flips`, its XOR mask over the 12 index bits.
    """
    error_patterns = [
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    ]
    syndromes = [
        reduce(xor, (_BIT_SYNDROMES[bit] for bit in bits), 0) for bits in error_patterns
    ]
    flip_masks = [
        sum(1 << bit for bit in bits) >> CHECK_BITS for bits in error_patterns
    ]
    return pa.table({"syndrome": pa.array(syndromes, pa.int32()), "flips": flip_masks})


def with_nearby_codewords(df: DataFrame, word_col: str) -> DataFrame:
    """Repeat each row per codeword within Hamming distance 4 of its 23-bit `word_col`, adding the index as `codeword`."""
    syndrome_df = broadcast(df.sparkSession.createDataFrame(_build_syndrome_table()))
    decoded_df = df.withColumn("syndrome", _syndrome(col(word_col))).join(
        syndrome_df, "syndrome"
    )
    codeword_index = shiftright(word_col, CHECK_BITS).bitwiseXOR(col("flips"))
    return decoded_df.withColumn("codeword", codeword_index).drop("syndrome", "flips")
