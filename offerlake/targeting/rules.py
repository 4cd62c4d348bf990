"""Rules for matching events to campaigns.

A store matches an event by the first of these rules that is satisfied:

* location: the event is within the store's radius, and the age is within its age band;
* domain: the store targets the visited domain, regardless of age;
* category: the event has the store's category, and the age is within its age band.

Stores are evaluated in slot order, which takes precedence over rule order: an earlier store's
category match beats a later store's location match.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    sort_array,
    struct,
    transform,
    when,
)

from offerlake.functions.geo import (
    chord_length,
    haversine_km,
    is_valid_coordinate,
    unit_vector,
)
from offerlake.functions.text import blank_to_null
from offerlake.operators.costly import with_expensive_columns
from offerlake.operators.joins import HotKeys, fits_broadcast, estimate_row_bytes
from offerlake.operators.spatial import Coverage
from offerlake.schemas import TABLES
from offerlake.targeting.campaigns import get_store_domain_pairs
from offerlake.workspace import materialize

# Rule codes, stored in the voucher log's `type_ad` column.
LOCATION, CATEGORY, DOMAIN = 1, 2, 3

# The deployed service compares radii with kilometres / 100, so a radius of 2 means 200 km.
SERVICE_DISTANCE_DIVISOR = 100.0
KILOMETRE_DIVISOR = 1.0

# Columns of an eligible event that the rules require.
RULE_INPUT_COLUMNS = ("event_id", "age", "lat", "lon", "domain", "new_category")

SlotFilter = Callable[[Column], Column]

_AGE_BAND_FIELDS = ("slot", "min_age", "max_age")
_CANDIDATE_FIELDS = (*_AGE_BAND_FIELDS, "store_lat", "store_lon", "target_radius")
_CANDIDATE_BYTES = 96

_AXES = ("_x", "_y", "_z")
# Upper bound on floating-point error when comparing cosines.
_COSINE_TOLERANCE = 1e-12

# Candidate store arrays by cell, domain and category. Each has a "_contenders" column that
# excludes the stores that can never be the first match.
_CANDIDATE_LIST_COLUMNS = ("nearby", "targeting", "interested")
_LOOKUP_COLUMNS = (
    "cell",
    "category_key",
    *_CANDIDATE_LIST_COLUMNS,
    *(f"{name}_contenders" for name in _CANDIDATE_LIST_COLUMNS),
)


def within_age_band(store: Column | None = None) -> Column:
    """Return whether ``age`` is in the inclusive age band of a store struct or of the row itself."""
    min_age, max_age = (
        col(name) if store is None else store[name] for name in ("min_age", "max_age")
    )
    return col("age").between(min_age, max_age)


def category_key(column_name: str) -> Column:
    """A join key under which null equals null, and differs from ''."""
    return coalesce(concat(lit("="), column_name), lit(""))


@dataclass(frozen=True)
class Rulebook:
    """Campaigns indexed by grid cell, domain and category.

    Each event is joined to three short candidate arrays, and the rules are evaluated within its
    row. This avoids a cross join with stores, and events are not shuffled as long as the indexes
    can be broadcast. Only an index too large to broadcast uses a shuffle join, with hot keys salted.
    """

    stores: DataFrame
    by_cell: DataFrame
    by_domain: DataFrame
    by_category: DataFrame
    event_cell: Column
    distance_divisor: float
    broadcast_keys: frozenset[str]
    is_frozen: bool = False

    @classmethod
    def of(
        cls,
        stores: DataFrame,
        store_domains: DataFrame,
        distance_divisor: float = SERVICE_DISTANCE_DIVISOR,
    ) -> "Rulebook":
        """Index ``stores``, as returned by ``project_campaigns``, and their target domains."""
        if not distance_divisor > 0:
            raise ValueError(
                f"The distance divisor must be positive, not {distance_divisor}."
            )
        valid_band_stores = stores.filter(col("min_age") <= col("max_age"))
        radius_km = col("target_radius") * distance_divisor
        coverage = Coverage.of(valid_band_stores.select(*_CANDIDATE_FIELDS), radius_km)
        targets = get_store_domain_pairs(store_domains).join(stores, "store_id")
        categories = valid_band_stores.withColumn(
            "category_key", category_key("target_category")
        )

        def estimate_row_sizes(df: DataFrame, name: str) -> DataFrame:
            return df.select((estimate_row_bytes(df) + _CANDIDATE_BYTES).alias(name))

        row_sizes = estimate_row_sizes(stores, "stores").unionByName(
            estimate_row_sizes(store_domains, "targets"), allowMissingColumns=True
        )
        store_bytes, target_bytes = (
            size or 0 for size in row_sizes.groupBy().sum().first()
        )
        sizes = {
            "slot": store_bytes,
            "category_key": store_bytes,
            "domain": target_bytes,
            "cell": coverage.size,
        }
        spark = stores.sparkSession
        return cls(
            stores=stores.select(
                "slot", "store_id", "store_name", "store_lat", "store_lon"
            ),
            by_cell=_index(coverage.cells, "cell", LOCATION, "nearby"),
            by_domain=_index(targets, "domain", DOMAIN, "targeting"),
            by_category=_index(categories, "category_key", CATEGORY, "interested"),
            event_cell=coverage.cell(),
            distance_divisor=distance_divisor,
            broadcast_keys=frozenset(
                key for key in sizes if fits_broadcast(spark, sizes[key])
            ),
        )

    def frozen(self) -> "Rulebook":
        """Return a materialized snapshot that is cheap to reuse and ignores later campaign changes."""
        if self.is_frozen:
            return self
        names = ("stores", "by_cell", "by_domain", "by_category")
        tables = {name: materialize(getattr(self, name)) for name in names}
        return replace(self, is_frozen=True, **tables)

    def first_matches(
        self, events: DataFrame, among: SlotFilter | None = None
    ) -> DataFrame:
        """Add ``first_location``, ``first_domain`` and ``first_category``: each rule's lowest slot.

        If ``among`` is given, only stores whose slot satisfies that predicate are considered.
        """

        def find_first_slot(
            list_column: str, predicate: Callable[[Column], Column]
        ) -> Column:
            def keep_first_match(acc: Column, store: Column) -> Column:
                is_match = (
                    among(store["slot"]) & predicate(store)
                    if among
                    else predicate(store)
                )
                return coalesce(acc, when(is_match, store["slot"]))

            search_column = list_column if among else f"{list_column}_contenders"
            return aggregate(search_column, lit(None).cast("bigint"), keep_first_match)

        first_slots = {
            "first_location": find_first_slot("nearby", self._location_holds),
            "first_domain": find_first_slot("targeting", lambda store: lit(True)),
            "first_category": find_first_slot("interested", within_age_band),
        }
        return with_expensive_columns(
            self._with_candidates(events), **first_slots
        ).drop(*_LOOKUP_COLUMNS)

    def decide(self, events: DataFrame, among: SlotFilter | None = None) -> DataFrame:
        """Add the winning ``slot`` and its ``type_ad``; both are null if no store matches."""
        slot = least("first_location", "first_domain", "first_category")
        rule = (
            when(slot == col("first_location"), LOCATION)
            .when(slot == col("first_domain"), DOMAIN)
            .when(slot == col("first_category"), CATEGORY)
        )
        return self.first_matches(events, among).withColumns(
            {"slot": slot, "type_ad": rule}
        )

    def award(self, events: DataFrame) -> DataFrame:
        """Return the eligible events that win a voucher, each with its store and ``type_ad``."""
        return self._look_up(self.decide(events), {"slot": self.stores}, "inner")

    def matching_slots(self, events: DataFrame) -> DataFrame:
        """Add ``slots``, an ascending array of the slots of all stores that match the event."""
        with_candidates = replace(
            self, by_cell=self._split_by_cover()
        )._with_candidates(events)
        with_vectors = with_expensive_columns(
            with_candidates, **_to_unit_vector("lat", "lon")
        )
        match_arrays = [
            F.filter("covering", lambda store: within_age_band(store)),
            F.filter("crossing", self._crossing_holds),
            col("targeting"),
            F.filter("interested", lambda store: within_age_band(store)),
        ]
        slots = concat(*(coalesce(stores["slot"], array()) for stores in match_arrays))
        # In a regular column, Spark interprets only the filters and uses codegen for the merge.
        matched = with_vectors.withColumn("slots", sort_array(array_distinct(slots)))
        return matched.drop("covering", "crossing", *_AXES, *_LOOKUP_COLUMNS)

    def all_matches(
        self, events: DataFrame, among: SlotFilter | None = None
    ) -> DataFrame:
        """Return one row per event and matching store, with that store's ``slot`` and ``type_ad``.

        If ``among`` is given, stores whose slot fails it are dropped before any rule is evaluated.
        """
        store = col("candidate")
        location_match = coalesce(self._location_holds(store), lit(False))
        domain_match = array_contains(col("targeting")["slot"], store["slot"])
        category_only_match = within_age_band(store) & ~coalesce(
            domain_match, lit(False)
        )
        # Use the distance expression only once: the JVM does not JIT-compile huge generated methods.
        is_first_rule = (location_match == (store["rule"] == LOCATION)) & (
            (store["rule"] != CATEGORY) | category_only_match
        )
        return (
            self._with_candidates(events)
            .withColumn("candidates", explode(array(*_CANDIDATE_LIST_COLUMNS)))
            .withColumn("candidate", explode("candidates"))
            .filter(among(store["slot"]) & is_first_rule if among else is_first_rule)
            .withColumns({"slot": store["slot"], "type_ad": store["rule"]})
            .drop("candidates", "candidate", *_LOOKUP_COLUMNS)
        )

    def _with_candidates(self, events: DataFrame) -> DataFrame:
        join_keys = {
            "cell": self.event_cell,
            "category_key": category_key("new_category"),
        }
        indexes = {
            "domain": self.by_domain,
            "category_key": self.by_category,
            "cell": self.by_cell,
        }
        return self._look_up(events.withColumns(join_keys), indexes, "left")

    def _look_up(
        self, events: DataFrame, indexes: dict[str, DataFrame], how: str
    ) -> DataFrame:
        if shuffle_keys := [key for key in indexes if key not in self.broadcast_keys]:
            events = materialize(events)
        for key, hot_keys in [(key, HotKeys.of(events, [key])) for key in shuffle_keys]:
            events = hot_keys.join(events, indexes[key], how, "event_id")
        for key, index in indexes.items():
            if key not in shuffle_keys:
                events = events.join(broadcast(index), key, how)
        return events

    def _location_holds(self, store: Column) -> Column:
        distance = haversine_km("lat", "lon", store["store_lat"], store["store_lon"])
        in_radius = distance / self.distance_divisor <= store["target_radius"]
        return within_age_band(store) & (store["covers_cell"] | in_radius)

    def _split_by_cover(self) -> DataFrame:
        """Split each cell's stores by full (``covering``) or partial (``crossing``) coverage."""

        def to_age_band(store: Column) -> Column:
            return struct(*(store[name].alias(name) for name in _AGE_BAND_FIELDS))

        def to_geofence(store: Column) -> Column:
            min_cosine = (
                1
                - F.pow(chord_length(store["target_radius"] * self.distance_divisor), 2)
                / 2
            )
            fields = {name: store[name] for name in (*_CANDIDATE_FIELDS, "covers_cell")}
            fields |= _to_unit_vector(store["store_lat"], store["store_lon"])
            fields |= {
                "outside": min_cosine - _COSINE_TOLERANCE,
                "inside": min_cosine + _COSINE_TOLERANCE,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        covering = transform(
            F.filter("nearby", lambda store: store["covers_cell"]), to_age_band
        )
        crossing = transform(
            F.filter("nearby", lambda store: ~store["covers_cell"]), to_geofence
        )
        return self.by_cell.select(
            "cell", covering.alias("covering"), crossing.alias("crossing")
        )

    def _crossing_holds(self, store: Column) -> Column:
        """Evaluate the location rule using a dot product.

        Falls back to haversine distance only near the boundary or for invalid coordinates.
        """
        x, y, z = (col(axis) * store[axis] for axis in _AXES)
        cosine = x + y + z
        return within_age_band(store) & (
            when(cosine > store["inside"], True)
            .when(cosine < store["outside"], False)
            .otherwise(self._location_holds(store))
        )


def to_voucher_records(winners: DataFrame) -> DataFrame:
    """Convert winning events to voucher log records, using each event's ID and arrival time.

    Blanks become null only after matching; otherwise '' would match a campaign with a null category.
    """
    renamed = winners.withColumnsRenamed(
        {"event_id": "id", "received_at": "created_at"}
    )
    return renamed.select(
        *(
            blank_to_null(name).alias(name) if data_type == "string" else name
            for name, data_type in TABLES["log_voucher"].items()
        )
    )


def _to_unit_vector(
    latitude: Column | str, longitude: Column | str
) -> dict[str, Column]:
    """Return a position's unit vector components, keyed by axis.

    They are null for out-of-range coordinates, because very large angles lose too much precision.
    """
    is_valid = is_valid_coordinate(latitude, longitude)
    return dict(
        zip(
            _AXES,
            (
                when(is_valid, component)
                for component in unit_vector(latitude, longitude)
            ),
        )
    )


def _index(stores: DataFrame, key: str, rule: int, list_column: str) -> DataFrame:
    """Collect each key's stores in slot order, along with the subset that can be the first match."""
    covers_cell = col("covers_cell") if rule == LOCATION else lit(False)
    candidates = stores.withColumns(
        {
            "rule": lit(rule),
            "covers_cell": covers_cell,
            # Spark orders NaN above all numbers, so a NaN radius would match every distance.
            "target_radius": nanvl("target_radius", lit(None)),
        }
    )
    candidate_struct = struct(*_CANDIDATE_FIELDS, "rule", "covers_cell")
    index = candidates.groupBy(key).agg(
        sort_array(collect_list(candidate_struct)).alias(list_column)
    )
    contenders = (
        F.slice(list_column, 1, 1)
        if rule == DOMAIN
        else _prune_dominated_stores(list_column)
    )
    return index.withColumn(f"{list_column}_contenders", contenders)


def _prune_dominated_stores(list_column: str) -> Column:
    """Drop stores whose age band is within an age range that earlier stores always match."""

    def build_state(retained: Column, low: Column, high: Column) -> Column:
        return struct(retained.alias("kept"), low.alias("low"), high.alias("high"))

    def update_state(acc: Column, store: Column) -> Column:
        low, high = store["min_age"], store["max_age"]
        retained = array_append(acc["kept"], store)
        depends_only_on_age = store["covers_cell"] | (store["rule"] == CATEGORY)
        overlaps = acc["low"].isNull() | ((low <= acc["high"]) & (acc["low"] <= high))
        merged = build_state(
            retained, least(low, acc["low"]), greatest(high, acc["high"])
        )
        return (
            when((acc["low"] <= low) & (high <= acc["high"]), acc)
            .when(depends_only_on_age & overlaps, merged)
            .otherwise(acc.withField("kept", retained))
        )

    null_age = lit(None).cast("int")
    return aggregate(
        list_column,
        build_state(F.slice(list_column, 1, 0), null_age, null_age),
        update_state,
    )["kept"]
