"""Assign each physical light a surrogate key that is stable across inventory exports.

There is no reliable natural key: IDs are renumbered and sometimes collide, tags are repainted, positions are
resurveyed, lamps are replaced, and twin-head lights share a pole. These rarely all change at once, so records are
matched on a weighted score across fields.
"""

from dataclasses import dataclass
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskwatt.functions.geo import distance_m, has_position
from duskwatt.functions.text import nonblank_key, null_string
from duskwatt.operators.inventory import LIGHT_ID
from duskwatt.operators.joins import splittable_join, union_all
from duskwatt.operators.ordering import max_row_per_key, with_row_number
from duskwatt.sources.scratch import materialize, materialize_counted
from duskwatt.sources.tables import create_local_dataframe
from duskwatt.sources.warehouse import LIVE, Warehouse
from duskwatt.spatial.proximity import POSITION, TARGET_POSITION, find_pairs_within

IDENTITY_TABLE = "light_identities"

# (match, mismatch) weights per field. A field that is null in either record scores zero.
_MATCH_WEIGHTS = {
    LIGHT_ID: (3, -1),
    "legacy_id": (3, -3),
    "image_key": (3, -1),
    "tag_key": (2, -1),
    "pole_key": (2, -2),
    "date_installed": (2, 0),
}

# Location scores for identical coordinates, positions within resurvey tolerance, and positions farther apart.
_SAME_COORDINATES_POINTS = 3
_SAME_SPOT_POINTS = 2
_OTHER_SPOT_POINTS = -3
_SAME_LOCATION_RADIUS_M = 12
_MIN_MATCH_SCORE = 4

# Lamps get replaced, so these fields are not scored. They only break ties, such as between twin-head lights.
_LAMP_FIELDS = ["model_key", "wattage"]

MATCH_FIELDS = [*_MATCH_WEIGHTS, "north", "east", *_LAMP_FIELDS]


def _with_match_fields(export: DataFrame) -> DataFrame:
    """Add the `MATCH_FIELDS` that are derived by normalizing inventory columns."""
    return export.withColumns(
        {
            "legacy_id": F.nullifzero("object_id"),
            "image_key": nonblank_key("image_path"),
            "tag_key": nonblank_key("tag_number"),
            "pole_key": nonblank_key("pole"),
            "model_key": nonblank_key("model"),
            "north": F.when(has_position(), F.col("latitude")),
            "east": F.when(has_position(), F.col("longitude")),
        }
    )


def _match_score() -> Column:
    field_score_sql = " + ".join(
        f"CASE WHEN old.{name} = new.{name} THEN {weight} WHEN old.{name} != new.{name} THEN {penalty} ELSE 0 END"
        for name, (weight, penalty) in _MATCH_WEIGHTS.items()
    )
    location_score = (
        F.when(F.col("moved_m") == 0, _SAME_COORDINATES_POINTS)
        .when(F.col("moved_m") <= _SAME_LOCATION_RADIUS_M, _SAME_SPOT_POINTS)
        .when(F.col("moved_m").isNotNull(), _OTHER_SPOT_POINTS)
    )
    return F.expr(field_score_sql) + F.zeroifnull(location_score)


def _change_labels() -> Column:
    return F.concat_ws(
        ",",
        F.when(F.expr(f"NOT old.{LIGHT_ID} <=> new.{LIGHT_ID}"), "renumbered"),
        F.when(F.expr("NOT old.tag_key <=> new.tag_key"), "retagged"),
        F.when(F.col("moved_m") > 0, "moved"),
        F.when(F.expr("old.date_installed != new.date_installed"), "relamped"),
    )


def _rank_duplicates(unmatched_df: DataFrame) -> DataFrame:
    """Group each side's records that differ only by ID, adding a group key (`kind`), size (`alike`) and `rank`."""
    flagged_df = unmatched_df.withColumns(
        {"numbered": F.col(LIGHT_ID).isNotNull(), "placed": F.col("north").isNotNull()}
    )
    group_fields = F.struct(
        "is_known", "numbered", *(name for name in MATCH_FIELDS if name != LIGHT_ID)
    )
    keyed_df = flagged_df.withColumn("kind", F.md5(F.to_json(group_fields)))
    group_sizes = keyed_df.groupBy("kind").agg(F.count("*").alias("alike"))
    return materialize(
        splittable_join(
            with_row_number(keyed_df, ["kind"], [LIGHT_ID], "rank"),
            group_sizes,
            ["kind"],
        )
    )


def _blocking_signatures(location_score: int, both_numbered: bool) -> list[list[str]]:
    """Return the minimal field sets that can match given `location_score`. Every match agrees on at least one set."""

    def meets_threshold(names: tuple[str, ...]) -> bool:
        id_penalty = (
            _MATCH_WEIGHTS[LIGHT_ID][1]
            if both_numbered and LIGHT_ID not in names
            else 0
        )
        return (
            location_score + id_penalty + sum(_MATCH_WEIGHTS[name][0] for name in names)
            >= _MIN_MATCH_SCORE
        )

    return [
        list(names)
        for size in range(1, len(_MATCH_WEIGHTS) + 1)
        for names in combinations(_MATCH_WEIGHTS, size)
        if meets_threshold(names)
        and not any(map(meets_threshold, combinations(names, size - 1)))
    ]


def _assign_blocks(records: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Compute the blocking key (`block`) for each record whose `signature` fields are all non-null.

    Unless the signature includes the ID, only the first record of each duplicate group is used.
    """
    values = [
        F.when(F.array_contains("signature", name), F.col(name))
        for name in _MATCH_WEIGHTS
    ]
    has_all_fields = sum(value.isNotNull().cast("int") for value in values) == F.size(
        "signature"
    )
    eligible_df = records.filter(
        has_all_fields
        & (F.array_contains("signature", LIGHT_ID) | (F.col("rank") == 1))
    )
    return eligible_df.select(
        F.xxhash64("signature", *extra_keys, *values).alias("block"), "kind", "rank"
    )


def _build_spatial_blocks(old: DataFrame, new: DataFrame) -> list[DataFrame]:
    """Build each side's blocks for nearby matches. Old records are replicated to every new position in range."""
    old, new = (
        side.withColumnsRenamed({"north": "latitude", "east": "longitude"})
        for side in (old, new)
    )
    position_pairs = find_pairs_within(
        *(side.filter("placed").select(POSITION).distinct() for side in (old, new)),
        _SAME_LOCATION_RADIUS_M,
    )
    signature = F.explode(
        F.lit(_blocking_signatures(_SAME_COORDINATES_POINTS, both_numbered=False))
    )
    return [
        _assign_blocks(
            splittable_join(old, position_pairs, POSITION).withColumn(
                "signature", signature
            ),
            TARGET_POSITION,
        ),
        _assign_blocks(
            new.filter("placed").withColumn("signature", signature), POSITION
        ),
    ]


def _build_attribute_blocks(old: DataFrame, new: DataFrame) -> list[DataFrame]:
    """Build each side's blocks for matches that are far apart or lack a position, and so need more matching fields."""
    flag_columns = ["numbered", "placed"]
    null_patterns = sorted(
        old.union(new).select("is_known", *flag_columns).distinct().collect()
    )
    pattern_pairs = product(
        [row for row in null_patterns if row.is_known],
        [row for row in null_patterns if not row.is_known],
    )
    rows = [
        (*side, pair_id, signature)
        for pair_id, (a, b) in enumerate(pattern_pairs)
        for signature in _blocking_signatures(
            _OTHER_SPOT_POINTS if a.placed and b.placed else 0,
            a.numbered and b.numbered,
        )
        for side in (a, b)
    ]
    schema = "is_known boolean, numbered boolean, placed boolean, meeting int, signature array<string>"
    signatures = F.broadcast(create_local_dataframe(old.sparkSession, rows, schema))
    return [
        _assign_blocks(side.join(signatures, ["is_known", *flag_columns]), ["meeting"])
        for side in (old, new)
    ]


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Return each candidate pair's old and new `kind` and `rank`. Candidates share an ID or both have rank 1."""
    sides = records.filter("is_known"), records.filter("NOT is_known")
    old, new = (
        spatial_blocks.union(attribute_blocks).toDF(
            "block", f"{side}_kind", f"{side}_rank"
        )
        for side, spatial_blocks, attribute_blocks in zip(
            ("old", "new"),
            _build_spatial_blocks(*sides),
            _build_attribute_blocks(*sides),
            strict=True,
        )
    )
    return splittable_join(old, new, ["block"]).drop("block").distinct()


def _filter_matching_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Join pairs to their `old` and `new` records and keep those whose score (`points`) meets the match threshold."""
    for side in ("old", "new"):
        record_structs = records.select(
            "kind", "rank", F.struct("light_key", "alike", *MATCH_FIELDS)
        )
        join_keys = [f"{side}_kind", f"{side}_rank"]
        pairs = pairs.join(record_structs.toDF(*join_keys, side), join_keys)
    pairs_with_distance = pairs.withColumn(
        "moved_m", distance_m("old.north", "old.east", "new.north", "new.east")
    )
    return pairs_with_distance.withColumn("points", _match_score()).filter(
        F.col("points") >= _MIN_MATCH_SCORE
    )


def _find_scored_pairs(unmatched_df: DataFrame) -> DataFrame:
    """Return pairs that meet the match threshold, including each record's best match in every matching group.

    Unless their IDs match, all pairs between two duplicate groups score the same. Records are therefore paired by
    rank, and the larger group's extra records are paired with the last record of the smaller group.
    """
    records = _rank_duplicates(unmatched_df)
    rank_offsets = F.expr(
        "sequence(0, if(old_rank = 1 AND new_rank = 1, greatest(old.alike, new.alike) - 1, 0))"
    )
    aligned_pairs = (
        _filter_matching_pairs(_generate_candidate_pairs(records), records)
        .withColumn("step", F.explode(rank_offsets))
        .withColumns(
            {
                f"{side}_rank": F.expr(f"least({side}_rank + step, {side}.alike)")
                for side in ("old", "new")
            }
        )
        .select("old_kind", "old_rank", "new_kind", "new_rank")
    )
    return _filter_matching_pairs(aligned_pairs, records).select(
        F.col("old.light_key").alias("old_key"),
        F.col("new.light_key").alias("new_key"),
        "points",
        F.expr(
            " + ".join(f"int(old.{name} <=> new.{name})" for name in _LAMP_FIELDS)
        ).alias("lamp"),
        (-F.least(F.floor("moved_m"), F.lit(_SAME_LOCATION_RADIUS_M))).alias(
            "nearness"
        ),
        # Break ties by hash. By key, tied records would all pick the same match, resolving only one pair per iteration.
        F.xxhash64("old.light_key", "new.light_key").alias("lot"),
        _change_labels().alias("changes"),
        F.expr("least(old.alike, new.alike) > 1").alias("by_rank"),
    )


def _select_best_pairs(unmatched_df: DataFrame) -> DataFrame:
    """Match known lights to incoming records one-to-one, among those with no exact match.

    Each iteration accepts mutual best matches. Records that lose their candidate to a better match are retried
    against the remaining unmatched records until no candidate pairs are left.
    """

    def get_light_keys(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.explode(F.array("old_key", "new_key")).alias("light_key"))

    matches = []
    order_by = ["points", "lamp", "nearness", "lot"]
    candidates, candidate_count = materialize_counted(_find_scored_pairs(unmatched_df))
    while True:
        best_for_new = max_row_per_key(
            candidates, ["new_key"], [*order_by, "old_key"], ["changes"]
        )
        best_for_old = max_row_per_key(candidates, ["old_key"], [*order_by, "new_key"])
        mutual_best = best_for_new.join(best_for_old, ["old_key", "new_key"], "semi")
        pairs, match_count = materialize_counted(
            mutual_best.select("old_key", "points", "new_key", "changes")
        )
        matches.append(pairs)
        if match_count == candidate_count:
            return union_all(matches)
        matched_keys = get_light_keys(pairs)
        # Only records paired by rank have unlisted candidates, so regenerate pairs only if any remain unmatched.
        if (
            get_light_keys(candidates.filter("by_rank"))
            .join(matched_keys, "light_key", "anti")
            .isEmpty()
        ):
            candidates = candidates.join(pairs, "old_key", "anti").join(
                pairs, "new_key", "anti"
            )
        else:
            remaining_keys = (
                get_light_keys(candidates)
                .distinct()
                .join(matched_keys, "light_key", "anti")
            )
            candidates = _find_scored_pairs(
                materialize(unmatched_df.join(remaining_keys, "light_key", "semi"))
            )
        candidates, candidate_count = materialize_counted(candidates)
        if not candidate_count:
            return union_all(matches)


@dataclass(frozen=True)
class Identities:
    """All lights seen so far, each with its `light_key` and latest `MATCH_FIELDS` values.

    Start with no `rows` and persist them between exports. `copies` is a light's row count in the latest export,
    or null if it was absent. Absent lights are retained so they can be matched if they reappear.
    """

    rows: DataFrame | None = None

    def carry_to(self, export_name: str, export: DataFrame) -> "Identities":
        """Match the next export against the known lights and assign new keys to unmatched records."""
        incoming_df = _with_match_fields(export).select(
            *MATCH_FIELDS, null_string().alias("light_key"), F.lit(1).alias("copies")
        )
        known_dfs = (
            [] if self.rows is None else [self.rows.drop("copies", "match", "changes")]
        )
        new_key = F.md5(
            F.to_json(F.struct(F.lit(export_name).alias("first_seen"), *MATCH_FIELDS))
        )
        records = materialize(
            union_all([incoming_df, *known_dfs])
            .groupBy(*MATCH_FIELDS)
            .agg(F.sum("copies").alias("copies"), F.max("light_key").alias("light_key"))
            .withColumns(
                {
                    "is_known": F.col("light_key").isNotNull(),
                    "light_key": F.coalesce("light_key", new_key),
                }
            )
        )
        if not known_dfs:
            return Identities(
                records.drop("is_known").withColumns(
                    {"match": F.lit("new"), "changes": null_string()}
                )
            )

        is_known = F.col("is_known")
        is_present = F.col("copies").isNotNull()
        pairs = _select_best_pairs(records.filter(is_known != is_present))
        identical_df = records.filter(is_known & is_present).withColumn(
            "match", F.lit("identical")
        )
        absent_df = records.filter(~is_present).join(
            pairs, F.col("light_key") == F.col("old_key"), "anti"
        )
        new_or_changed_df = (
            records.filter(~is_known)
            .join(pairs, F.col("light_key") == F.col("new_key"), "left")
            .withColumn("light_key", F.coalesce("old_key", "light_key"))
            .withColumn(
                "match", F.when(F.col("old_key").isNull(), "new").otherwise("similar")
            )
        )
        return Identities(
            union_all([identical_df, absent_df, new_or_changed_df]).drop(
                "is_known", "old_key", "new_key"
            )
        )

    def present(self) -> DataFrame:
        """Return the latest export's distinct records with their `light_key`, `match` type and `changes`."""
        return self.rows.filter(F.col("copies").isNotNull())

    def attach(self, export: DataFrame) -> DataFrame:
        """Add `light_key` to every row of the latest export."""
        keys = self.present().select(*MATCH_FIELDS, "light_key")
        return splittable_join(
            _with_match_fields(export), keys, MATCH_FIELDS, "left", nulls_match=True
        ).select(*export.columns, "light_key")


def track_identities(
    warehouse: Warehouse, export_name: str, export: DataFrame
) -> DataFrame:
    """Update `live.light_identities` from an export and return the export's rows with their `light_key`.

    Key assignment is idempotent: rerunning with the same export produces the same keys.
    """
    table = warehouse.table(LIVE, IDENTITY_TABLE)
    identities = Identities(table.read() if table.exists else None)
    table.recreate(identities.carry_to(export_name, export).rows)
    return Identities(table.read()).attach(export)
