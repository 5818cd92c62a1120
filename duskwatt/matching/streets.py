"""Resolve street name variants to canonical streets.

Matching on name alone is not enough: names repeat across districts, and two distinct streets can differ by one
letter. Names are therefore compared only when they are spatially adjacent or share a circuit:

1. Normalize case, accents, punctuation and abbreviations.
2. Cluster lights with the same normalized name in adjacent grid cells into a segment (the `stretch` column).
3. Merge each segment into its largest neighbor that has the same name, or that is significantly larger and
   differs by one typo. Merges are transitive.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.geo import has_position
from duskwatt.functions.text import valid_circuit_key
from duskwatt.operators.graph import connected_components
from duskwatt.operators.joins import splittable_join
from duskwatt.sources.scratch import materialize

# Postal abbreviations for street suffixes (last word of a name) and directional prefixes (first word).
STREET_SUFFIXES = {
    "av": "avenue",
    "ave": "avenue",
    "blvd": "boulevard",
    "cir": "circle",
    "ct": "court",
    "dr": "drive",
    "hwy": "highway",
    "ln": "lane",
    "pkwy": "parkway",
    "pl": "place",
    "rd": "road",
    "sq": "square",
    "st": "street",
    "ter": "terrace",
}
DIRECTIONS = {"e": "east", "n": "north", "s": "south", "w": "west"}

# About 200 m: adjacent cells bridge a gap of a few unlit or unnamed poles, but not a whole district.
_CELL_DEGREES = 0.002

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_MIN_FUZZY_WORD_LENGTH = 4
_APOSTROPHES = "'’"
_ACCENTED = [
    char
    for char in map(chr, range(0xE0, 0x180))
    if len(unicodedata.normalize("NFD", char)) > 1
]


def normalize_street_names(df: DataFrame) -> DataFrame:
    """Add `name`: `street` lowercased, without accents or punctuation, and with abbreviations expanded.

    Rows with a blank `street` are dropped.
    """

    def lookup_abbreviation(word: Column, abbreviations: dict[str, str]) -> Column:
        lookup = F.str_to_map(
            F.lit(",".join(f"{short}:{full}" for short, full in abbreviations.items()))
        )
        return F.coalesce(F.try_element_at(lookup, word), word)

    def expand_word(word: Column, index: Column) -> Column:
        word_count = F.size("words")
        suffix_expr = F.when(
            (index > 0) & (index == word_count - 1),
            lookup_abbreviation(word, STREET_SUFFIXES),
        )
        return suffix_expr.when(
            (index == 0) & (word_count > 2), lookup_abbreviation(word, DIRECTIONS)
        ).otherwise(word)

    unaccented = "".join(unicodedata.normalize("NFD", char)[0] for char in _ACCENTED)
    normalized = F.translate(
        F.lower("street"), "".join(_ACCENTED) + _APOSTROPHES, unaccented
    )
    return (
        df.filter(F.col("street").rlike(_WORD_PATTERN))
        .withColumn("words", F.regexp_extract_all(normalized, F.lit(_WORD_PATTERN), 0))
        .withColumn("name", F.array_join(F.transform("words", expand_word), " "))
        .drop("words")
    )


def _generate_typo_keys(names: DataFrame) -> DataFrame:
    """Generate blocking keys (`slip`) for each distinct `name`, so that names one typo apart share a key.

    Keys are hashes of the name and its single-letter deletions. Deletions shared with no other name are dropped.
    Digits and short words must match exactly: 1st and 2nd, or Elm and Elk, are different streets.
    """
    letter = F.expr("substr(name, at, 1)")
    word = F.expr(
        "substring_index(left(name, at - 1), ' ', -1) || substring_index(substr(name, at), ' ', 1)"
    )
    variants = (
        names.withColumn("at", F.explode(F.sequence(F.lit(1), F.length("name") + 1)))
        .filter(
            (letter == "")
            | (letter.rlike(r"\p{L}") & (F.length(word) >= _MIN_FUZZY_WORD_LENGTH))
        )
        .select("name", F.xxhash64(F.overlay("name", F.lit(""), "at", 1)).alias("slip"))
        .distinct()
    )
    shared_keys = (
        variants.groupBy("slip").count().filter(F.col("count") > 1).select("slip")
    )
    exact_keys = names.select("name", F.xxhash64("name").alias("slip"))
    return (
        splittable_join(variants, shared_keys, ["slip"], "semi")
        .union(exact_keys)
        .distinct()
    )


def _location_columns() -> dict[str, Column]:
    row, column = (
        F.when(has_position(), F.floor(F.col(axis) / _CELL_DEGREES))
        for axis in ("latitude", "longitude")
    )
    return {"cell_row": row, "cell_column": column, "circuit_key": valid_circuit_key()}


def _cell_corners() -> list[Column]:
    """Return the corner hashes of a row's grid cell, or nulls if it has none. Only adjacent cells share a corner."""
    return [
        F.expr(
            f"nvl2(cell_row, xxhash64(cell_row + {row_offset}, cell_column + {column_offset}), NULL)"
        )
        for row_offset in (0, 1)
        for column_offset in (0, 1)
    ]


def _assign_segments(observations: DataFrame) -> DataFrame:
    """Assign a segment ID (`stretch`) to each observation using connected components.

    Each observation links its cell's four corners under its name, which connects adjacent cells without pairwise
    comparison. Observations without a position form one segment per name and circuit.
    """
    first_corner, *other_corners = (
        F.xxhash64("name", corner) for corner in _cell_corners()
    )
    edges = (
        observations.filter(F.col("cell_row").isNotNull())
        .hint("rebalance", "name")
        .select(first_corner.alias("a"), F.explode(F.array(*other_corners)).alias("b"))
    )
    node = F.when(F.col("cell_row").isNotNull(), first_corner).otherwise(
        F.xxhash64("name", "circuit_key")
    )
    joined_df = splittable_join(
        observations.withColumn("node", node),
        connected_components(edges),
        ["node"],
        "left",
    )
    return joined_df.withColumn("stretch", F.coalesce("component", "node")).drop(
        "node", "component"
    )


def _summarize_segments(observations: DataFrame) -> DataFrame:
    """Return each segment with its `name`, light `count` and canonical `spelling`.

    Unabbreviated spellings are preferred, then mixed-case ones, then the most frequent.
    """
    spellings = observations.groupBy(
        "stretch", "name", F.trim("street").alias("spelling")
    ).agg(F.sum("count").alias("n"))
    sort_key = F.expr(
        "(length(spelling) < length(name), spelling IN (upper(spelling), lower(spelling)), -n, spelling)"
    )
    return spellings.groupBy("stretch", "name").agg(
        F.min_by("spelling", sort_key).alias("spelling"), F.sum("n").alias("count")
    )


def _find_segment_merges(
    observations: DataFrame, segments: DataFrame, min_count_ratio: int
) -> DataFrame:
    """Return the segments that merge into another, each with its root segment as `street_id`."""
    circuit = F.when(F.col("circuit_key").isNotNull(), F.xxhash64("circuit_key"))
    locations = (
        observations.select(
            "stretch", F.explode(F.array(*_cell_corners(), circuit)).alias("place")
        )
        .dropna()
        .distinct()
    )
    keyed_segments = splittable_join(
        segments, _generate_typo_keys(segments.select("name").distinct()), ["name"]
    )
    blocks = splittable_join(locations, keyed_segments, ["stretch"]).select(
        F.xxhash64("place", "slip").alias("meeting"),
        F.struct("count", "stretch", F.xxhash64("name").alias("name")).alias("own"),
    )
    # Only the largest segment in a block can be a merge target, which avoids pairwise comparisons.
    merge_targets = blocks.groupBy("meeting").agg(
        F.max("own").alias("leader"), F.count("*").alias("present")
    )
    candidates = splittable_join(
        blocks, merge_targets.filter(F.col("present") > 1), ["meeting"]
    ).filter(
        f"leader != own AND (leader.name = own.name OR leader.count >= {min_count_ratio:d} * own.count)"
    )
    return _resolve_roots(
        materialize(
            candidates.groupBy("own.stretch").agg(
                F.max("leader")["stretch"].alias("street_id")
            )
        )
    )


def _resolve_roots(merges: DataFrame) -> DataFrame:
    """Resolve each merge to its root segment by pointer jumping.

    Merges always point to a larger segment, so there are no cycles. Each iteration halves the chain length.
    """
    while True:
        next_hops = splittable_join(
            merges, merges.toDF("street_id", "further"), ["street_id"], "left"
        )
        if next_hops.filter(F.col("further").isNotNull()).isEmpty():
            return merges
        merges = materialize(
            next_hops.select(
                "stretch", F.coalesce("further", "street_id").alias("street_id")
            )
        )


def resolve_streets(inventory: DataFrame, min_count_ratio: int = 2) -> DataFrame:
    """Add `street_id`, the canonical `street_name`, and a `respelt` flag for corrected names.

    `inventory` must have `street`, `latitude`, `longitude` and `circuit`. All rows are preserved, and the three new
    columns are null for lights with no street name. A name is treated as a typo only if the other spelling has at
    least `min_count_ratio` times as many lights.
    """
    observation_keys = ["street", *_location_columns()]
    lights = inventory.withColumns(_location_columns())
    names = normalize_street_names(inventory.select("street").distinct())
    observations = materialize(
        splittable_join(lights.groupBy(observation_keys).count(), names, ["street"])
    )
    observations = materialize(_assign_segments(observations))
    segments = materialize(_summarize_segments(observations))

    merged_df = splittable_join(
        observations,
        _find_segment_merges(observations, segments, min_count_ratio),
        ["stretch"],
        "left",
    )
    assigned_df = merged_df.withColumn("street_id", F.coalesce("street_id", "stretch"))
    streets = segments.selectExpr(
        "stretch AS street_id", "spelling AS street_name", "name AS right_name"
    )
    street_lookup = splittable_join(assigned_df, streets, ["street_id"]).selectExpr(
        *observation_keys, "street_id", "street_name", "name != right_name AS respelt"
    )
    return splittable_join(
        lights, street_lookup, observation_keys, "left", nulls_match=True
    ).drop(*_location_columns())
