"""Bloom filters built from DataFrame operations, used to exclude non-matching rows from a shuffle.

Each key sets three bits in one 64-bit word, so a lookup is a single probe of a broadcast table. The table is capped at
`max_words` rows. Exceeding its capacity causes more false positives to be shuffled, but never a false negative.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.columns import ColumnOrName
from duskwatt.llm.columns import unique_column_name
from duskwatt.operators.joins import splittable_join
from duskwatt.sources.scratch import materialize, materialize_counted

MAX_WORDS = 1 << 22

_KEYS_PER_WORD = 4
_PROBES = 3


def _filter_word_count(num_keys: int) -> int:
    return 1 << (num_keys // _KEYS_PER_WORD).bit_length()


def _word(key_hash: Column, num_words: int) -> Column:
    return F.shiftrightunsigned(key_hash, 6 * _PROBES).bitwiseAND(num_words - 1)


def _bits(key_hash: Column) -> list[Column]:
    return [
        F.shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_PROBES)
    ]


def _probe_mask(bits: list[Column]) -> Column:
    masks = [F.call_function("shiftleft", F.lit(1).cast("long"), bit) for bit in bits]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of `words` words (a power of two). `table` stores the `bits` of each non-zero `word`."""

    table: DataFrame
    words: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: ColumnOrName,
        row_count: int,
        max_words: int = MAX_WORDS,
    ) -> "BloomFilter":
        """Build a filter of the keys in `df`, sized for about `row_count` rows."""
        num_words = min(_filter_word_count(row_count), max_words)
        key_hash = F.xxhash64(key)
        table = df.groupBy(_word(key_hash, num_words).alias("word")).agg(
            F.bit_or(_probe_mask(_bits(key_hash))).alias("bits")
        )
        return cls(materialize(table), num_words)

    @classmethod
    def of_repeats(
        cls,
        df: DataFrame,
        key: ColumnOrName,
        row_count: int,
        max_words: int = MAX_WORDS,
    ) -> "BloomFilter":
        """Build a filter of the duplicate keys in `df`, sized for about `row_count` rows.

        Keeps the bits that a counting Bloom filter hits at least twice. Counters are partially aggregated per task and
        stay distributed, so they scale with the input; only the much sparser result is folded down to `max_words`.
        """
        num_counting_words = _filter_word_count(row_count)
        key_hash = F.col("hashed")
        num_words = min(num_counting_words, max_words)
        word = _word(key_hash, num_counting_words)
        bit = F.explode(F.array_distinct(F.array(_bits(key_hash))))
        probes_df = df.select(F.xxhash64(key).alias("hashed")).select(
            word.alias("word"), bit.alias("bit")
        )
        repeated_bits_df = probes_df.groupBy("word", "bit").count().filter("count > 1")
        by_word = repeated_bits_df.groupBy(
            F.col("word").bitwiseAND(num_words - 1).alias("word")
        )
        return cls(
            materialize(
                by_word.agg(F.bit_or(_probe_mask([F.col("bit")])).alias("bits"))
            ),
            num_words,
        )

    def split(self, df: DataFrame, key: ColumnOrName) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches, without a shuffle."""
        hash_col, word_col, bits_col = (
            unique_column_name(df, name) for name in ("_hashed", "_word", "_bits")
        )
        joined_df = df.withColumn(hash_col, F.xxhash64(key)).join(
            F.broadcast(self.table.toDF(word_col, bits_col)),
            _word(F.col(hash_col), self.words) == F.col(word_col),
            "left",
        )
        mask = _probe_mask(_bits(F.col(hash_col)))
        might_match = F.coalesce(bits_col, F.lit(0)).bitwiseAND(mask) == mask
        return joined_df.filter(might_match).drop(
            hash_col, word_col, bits_col
        ), joined_df.filter(~might_match).drop(hash_col, word_col, bits_col)


def bloom_anti_join(df: DataFrame, key: Column, excluded_df: DataFrame) -> DataFrame:
    """Anti-join `df` on a non-null `key` against the single-column `excluded_df`. Only possible matches are shuffled."""
    key_col = unique_column_name(df, "_key")
    excluded_df, key_count = materialize_counted(excluded_df.toDF(key_col).distinct())
    candidates_df, unmatched_df = BloomFilter.of(excluded_df, key_col, key_count).split(
        df, key
    )
    return unmatched_df.union(
        splittable_join(
            candidates_df.withColumn(key_col, key), excluded_df, [key_col], "anti"
        ).drop(key_col)
    )
