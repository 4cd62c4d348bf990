"""Joint optimization of targeting settings across all campaigns.

A voucher has a value of 1 if its recipient has visited the store, or 2 if they have also visited
after a voucher. Every voucher incurs a small cost. Stores compete for events: an event assigned to
one store is unavailable to lower-priority stores. The marginal gain from matching an event is
therefore its value to this store minus its value to the store that would otherwise receive it.

In each iteration, every store picks the radius, age band and domains that maximize its total gain
given the other stores' current settings. All stores update simultaneously, and the update is
accepted only if the total value, recomputed by rerunning targeting, increases. The search stops
once the improvement is within the tolerance.
"""

import itertools
import logging
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_first,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    nanvl,
    posexplode,
    sort_array,
    struct,
    try_add,
    try_element_at,
    try_subtract,
    when,
    zeroifnull,
)

from offerlake.functions.text import is_non_empty
from offerlake.models.evaluation import HOLD_OUT_FROM, write_metrics_report
from offerlake.operators.joins import HotKeys, broadcast_if_small
from offerlake.operators.ranking import first_row_per_key
from offerlake.operators.spatial import store_distance_km
from offerlake.plans.geography import detect_store_visits, with_minutes_to_visit
from offerlake.session import get_shuffle_partitions
from offerlake.sources.lake import read_table, replace_table, table_path
from offerlake.targeting.campaigns import project_campaigns, get_store_domain_pairs
from offerlake.targeting.inputs import read_eligible_events
from offerlake.targeting.rules import (
    RULE_INPUT_COLUMNS,
    SERVICE_DISTANCE_DIVISOR,
    Rulebook,
    within_age_band,
)
from offerlake.workspace import materialize_as_table, resolve_output_folder

logger = logging.getLogger(__name__)

# Candidate adjustments per store and iteration, ordered from most to least inclusive.
_RADIUS_FACTORS = (2.0, 1.0, 1 / 2, 1 / 4, 1 / 16, 1 / 64)
_AGE_BAND_OFFSETS = (20, 10, 5, 0, -5, -10, -20)
_MAX_RADIUS = 5.0
_ADULT_AGE = 18


@dataclass(frozen=True)
class CampaignSettings:
    """Settings for all campaigns: stores from ``project_campaigns`` and their target domains."""

    stores: DataFrame
    targets: DataFrame

    @cached_property
    def rules(self) -> Rulebook:
        """The targeting rules built from these settings."""
        return Rulebook.of(self.stores, self.targets).frozen()


@dataclass(frozen=True)
class SettingsSearch:
    """Local search on eligible training ``events``, scored by each likely visitor's ``worth`` per store."""

    events: DataFrame
    visitors: DataFrame
    voucher_cost: float

    def run(self, settings: CampaignSettings, tolerance: float) -> CampaignSettings:
        """Optimize the settings until the relative gain in total value is at most ``tolerance``."""
        assignments = self._outcome(settings)
        total_value = self._total(assignments)
        for iteration in itertools.count(1):
            proposal = self._best_responses(settings, assignments)
            assignments = self._outcome(proposal)
            gain = self._total(assignments) - total_value
            logger.info(
                "Sweep %d takes the worth from %.1f to %.1f.",
                iteration,
                total_value,
                total_value + gain,
            )
            if gain > 0:
                settings = proposal
                total_value = total_value + gain
            if gain <= tolerance * abs(total_value):
                return settings

    @cached_property
    def _valued_events(self) -> DataFrame:
        """Events enriched with a ``visitor`` ID and a per-store ``worths`` map for likely visitors."""
        value_by_store = map_from_entries(collect_list(struct("store_id", "worth")))
        visitors = self.visitors.groupBy("msisdn").agg(value_by_store.alias("worths"))
        visitors = visitors.withColumn("visitor", monotonically_increasing_id())
        hot_keys = HotKeys.of(self.events, ["msisdn"])
        enriched_events = hot_keys.join(
            self.events, materialize_as_table(visitors), "left", "event_id"
        )
        return materialize_as_table(
            enriched_events.select(*RULE_INPUT_COLUMNS, "visitor", "worths")
        )

    @cached_property
    def _domains_of_minors(self) -> DataFrame:
        underage_events = self.events.filter(col("age") < _ADULT_AGE)
        return materialize_as_table(underage_events.select("domain").distinct())

    def _worth_to(self, store_col: str) -> Column:
        net_value = (
            zeroifnull(try_element_at("worths", col(store_col))) - self.voucher_cost
        )
        return when(isnull(store_col), 0.0).otherwise(net_value)

    def _outcome(self, settings: CampaignSettings) -> DataFrame:
        """Run targeting and add each event's assigned store (``winner``) and ``winner_worth``."""
        decisions = settings.rules.decide(self._valued_events)
        winner_cols = col("slot").alias("winner"), self._worth_to("slot").alias(
            "winner_worth"
        )
        return materialize_as_table(
            decisions.select(*self._valued_events.columns, *winner_cols)
        )

    def _total(self, assignments: DataFrame) -> float:
        return assignments.agg(F.sum("winner_worth")).first()[0] or 0.0

    def _best_responses(
        self, settings: CampaignSettings, assignments: DataFrame
    ) -> CampaignSettings:
        marginal_gains = self._stakes(settings, assignments)
        retained_targets = settings.targets.join(
            _find_negative_gain_domains(marginal_gains),
            ["store_id", "domain"],
            "left_anti",
        )
        targets = retained_targets.unionByName(
            self._helpful_domains(assignments)
        ).distinct()
        stores = _optimize_radius_and_age_band(
            settings.stores, marginal_gains.filter(isnull("domain"))
        )
        return CampaignSettings(
            materialize_as_table(stores), materialize_as_table(targets)
        )

    def _stakes(self, settings: CampaignSettings, assignments: DataFrame) -> DataFrame:
        """Compute each store's marginal ``gain`` on events it wins or could win with one adjustment.

        Gains are pre-aggregated by inclusion margins and, if the store targets it, by ``domain``.
        """
        slot, winner = col("slot"), col("winner")
        runner_ups = settings.rules.decide(
            assignments, among=lambda candidate_slot: candidate_slot > winner
        )
        events = runner_ups.select(*assignments.columns, slot.alias("second"))
        widened_stores = _adjust_targeting(
            settings.stores,
            _RADIUS_FACTORS[0],
            _AGE_BAND_OFFSETS[0],
            _AGE_BAND_OFFSETS[0],
        )
        candidate_matches = Rulebook.of(widened_stores, settings.targets).all_matches(
            events,
            among=lambda candidate_slot: winner.isNull() | (candidate_slot <= winner),
        )
        runner_up_value = when(slot == winner, self._worth_to("second"))
        opportunity_cost = runner_up_value.otherwise(col("winner_worth"))
        target_domains = settings.targets.withColumn("listed", col("domain"))
        return materialize_as_table(
            candidate_matches.join(broadcast_if_small(settings.stores), "slot")
            .join(broadcast_if_small(target_domains), ["store_id", "domain"], "left")
            .withColumn("distance", store_distance_km() / SERVICE_DISTANCE_DIVISOR)
            .groupBy("store_id", col("listed").alias("domain"), *_inclusion_margins())
            .agg(F.sum(self._worth_to("slot") - opportunity_cost).alias("gain"))
        )

    def _helpful_domains(self, assignments: DataFrame) -> DataFrame:
        """Find positive-gain domains per store. Only domains browsed by its visitors can qualify.

        The domain rule ignores age, so domains browsed by minors are never proposed.
        """
        domain_events = assignments.filter(is_non_empty("domain"))
        # Require multiple visitors, since one visitor's browsing does not generalize to others.
        has_multiple_visitors = (F.min("visitor") < F.max("visitor")).alias(
            "several_visitors"
        )
        candidate_values = (
            domain_events.select("domain", "winner", "visitor", explode("worths"))
            .filter(isnull("winner") | (col("key") < col("winner")))
            .groupBy(col("key").alias("store_id"), "domain")
            .agg(F.sum("value").alias("won"), has_multiple_visitors)
            .filter("several_visitors")
        )
        costs = domain_events.groupBy("domain", col("winner").alias("store_id")).agg(
            F.sum(col("winner_worth") + self.voucher_cost).alias("price")
        )
        # Targeting a domain captures its unassigned events and those of all lower-priority stores.
        # Each window partition has at most two rows per store.
        priority_window = Window.partitionBy("domain").orderBy(
            desc_nulls_first("store_id"), "price"
        )
        gain = col("won") - F.sum("price").over(priority_window)
        gains = candidate_values.unionByName(
            costs, allowMissingColumns=True
        ).withColumn("gain", gain)
        positive_gain_domains = gains.filter("gain > 0").select("store_id", "domain")
        return positive_gain_domains.join(
            self._domains_of_minors, "domain", "left_anti"
        )


def tune_campaign_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tolerance: float = 0.02,
    voucher_cost: float = 1 / 64,
    hold_out_from: datetime = HOLD_OUT_FROM,
) -> DataFrame:
    """Propose a radius, age band and domains per store, so that vouchers reach likely visitors.

    The search uses only data received before ``hold_out_from``, and stops at the first iteration
    whose relative gain in total value is at most ``tolerance``. The returned counts cover the holdout
    period: total vouchers, and vouchers to subscribers who visited the store in that period.
    """
    campaigns = read_table(spark, data_dir, "ads_config")
    targets = get_store_domain_pairs(
        read_table(spark, data_dir, "store_target_domains")
    )
    current_settings = CampaignSettings(project_campaigns(campaigns), targets)
    events = read_eligible_events(spark, data_dir).select(
        *RULE_INPUT_COLUMNS, "msisdn", "received_at"
    )
    events = materialize_as_table(
        events.repartition(get_shuffle_partitions(spark), "event_id")
    )
    visits = detect_store_visits(read_table(spark, data_dir, "dpi_events"), campaigns)
    visits = materialize_as_table(visits)
    voucher_log = read_table(spark, data_dir, "log_voucher").filter(
        col("created_at") < hold_out_from
    )

    is_train = col("received_at") < hold_out_from
    visitors = materialize_as_table(
        _score_likely_visitors(visits.filter(is_train), voucher_log)
    )
    tuned_settings = SettingsSearch(
        events.filter(is_train), visitors, voucher_cost
    ).run(current_settings, tolerance)

    domains = sort_array(collect_list("domain")).alias("domains")
    proposal = (
        tuned_settings.stores.select("store_id", "target_radius", "min_age", "max_age")
        .join(
            tuned_settings.targets.groupBy("store_id").agg(domains), "store_id", "left"
        )
        .withColumn("domains", coalesce("domains", array()))
    )
    count_cols = []
    for suffix, settings in (("today", current_settings), ("tuned", tuned_settings)):
        delivery_counts = _deliveries(
            settings, events.filter(~is_train), visits.filter(~is_train), suffix
        )
        proposal = proposal.join(delivery_counts, "store_id", "left")
        count_cols += delivery_counts.drop("store_id").columns
    folder = resolve_output_folder(spark, output_dir)
    tuned_campaigns = replace_table(
        proposal.fillna(0, count_cols), table_path(folder, "tuned_campaigns")
    )
    write_metrics_report(
        tuned_campaigns.agg(*(F.sum(name).alias(name) for name in count_cols)),
        folder,
        "tuned_campaigns",
    )
    return tuned_campaigns


def _score_likely_visitors(visits: DataFrame, voucher_log: DataFrame) -> DataFrame:
    vouchers = voucher_log.select("id", "msisdn", "store_id", "created_at")
    conversions = with_minutes_to_visit(vouchers, visits).filter(
        col("minutes").isNotNull()
    )
    scores = visits.select("msisdn", "store_id", lit(1.0).alias("worth")).union(
        conversions.select("msisdn", "store_id", lit(2.0))
    )
    return scores.groupBy("msisdn", "store_id").agg(F.max("worth").alias("worth"))


def _deliveries(
    settings: CampaignSettings, events: DataFrame, visits: DataFrame, suffix: str
) -> DataFrame:
    voucher_counts = settings.rules.award(events).groupBy("msisdn", "store_id").count()
    visitors = visits.select("msisdn", "store_id", lit(1).alias("visitor")).distinct()
    return (
        voucher_counts.join(visitors, ["msisdn", "store_id"], "left")
        .groupBy("store_id")
        .agg(
            F.sum("count").alias(f"vouchers_{suffix}"),
            F.sum(col("count") * col("visitor")).alias(f"to_visitors_{suffix}"),
        )
    )


def _adjust_targeting(
    stores: DataFrame,
    radius_factor: Column | float,
    min_age_offset: Column | int,
    max_age_offset: Column | int,
) -> DataFrame:
    return stores.withColumns(
        {
            "target_radius": col("target_radius") * radius_factor,
            "min_age": coalesce(
                try_subtract("min_age", lit(min_age_offset)), "min_age"
            ),
            "max_age": coalesce(try_add("max_age", lit(max_age_offset)), "max_age"),
        }
    )


def _inclusion_margins() -> list[Column]:
    """Return how many adjustments of each kind would include an event, plus rule match flags."""

    def count_true(conditions: list[Column]) -> Column:
        return sum(
            (when(condition, 1).otherwise(0) for condition in conditions), lit(0)
        )

    distance = col("distance")
    age = col("age").cast("long")
    radius = nanvl("target_radius", lit(None))
    matches_category = col("new_category").eqNullSafe(col("target_category"))
    matches_other_rule = within_age_band() & (matches_category | (distance <= radius))
    return [
        count_true([distance <= radius * factor for factor in _RADIUS_FACTORS]).alias(
            "radii"
        ),
        count_true(
            [age + offset >= col("min_age") for offset in _AGE_BAND_OFFSETS]
        ).alias("floors"),
        count_true(
            [age - offset <= col("max_age") for offset in _AGE_BAND_OFFSETS]
        ).alias("ceilings"),
        matches_category.alias("same_category"),
        coalesce(matches_other_rule, lit(False)).alias("by_other_rule"),
    ]


def _find_negative_gain_domains(marginal_gains: DataFrame) -> DataFrame:
    domain_only_gains = marginal_gains.filter(
        isnotnull("domain") & ~col("by_other_rule")
    )
    gains = domain_only_gains.groupBy("store_id", "domain").agg(
        F.sum("gain").alias("gain")
    )
    return gains.filter(col("gain") < 0)


def _optimize_radius_and_age_band(
    stores: DataFrame, marginal_gains: DataFrame
) -> DataFrame:
    """Apply each store's best radius and age band adjustment, breaking ties by smallest change."""
    param_grid = {
        "factor": _RADIUS_FACTORS,
        "younger": _AGE_BAND_OFFSETS,
        "older": _AGE_BAND_OFFSETS,
    }
    candidates = marginal_gains.groupBy(
        "store_id", "radii", "floors", "ceilings", "same_category"
    ).agg(F.sum("gain").alias("gain"))
    for name, values in param_grid.items():
        candidates = candidates.select(
            "*", posexplode(lit(list(values))).alias(f"{name}_no", name)
        )
    is_match = (
        (col("younger_no") < col("floors"))
        & (col("older_no") < col("ceilings"))
        & (col("same_category") | (col("factor_no") < col("radii")))
    )
    gain = F.sum(when(is_match, col("gain")).otherwise(0.0)).alias("gain")
    step_size = F.abs(log2("factor")) + F.abs("younger") + F.abs("older")
    gains = (
        candidates.groupBy("store_id", *param_grid).agg(gain).join(stores, "store_id")
    )
    gains = gains.filter(_is_valid_adjustment()).select("store_id", "gain", *param_grid)
    best_params = first_row_per_key(
        gains, ["store_id"], [desc("gain"), step_size, *param_grid]
    )
    stores_with_params = stores.join(best_params, "store_id", "left").fillna(
        {"factor": 1.0, "younger": 0, "older": 0}
    )
    return _adjust_targeting(stores_with_params, *map(col, param_grid)).select(
        *stores.columns
    )


def _is_valid_adjustment() -> Column:
    """Reject adjustments that exceed the maximum radius, extend an age band to minors or empty it."""
    radius_factor = col("factor")
    min_age_offset = col("younger")
    max_age_offset = col("older")
    new_min_age = col("min_age").cast("long") - min_age_offset
    new_max_age = col("max_age").cast("long") + max_age_offset
    exceeds_max_radius = (radius_factor > 1) & (
        col("target_radius") * radius_factor > _MAX_RADIUS
    )
    extends_to_minors = (min_age_offset > 0) & (new_min_age < _ADULT_AGE)
    empties_age_band = (least(min_age_offset, max_age_offset) < 0) & (
        new_min_age > new_max_age
    )
    return ~coalesce(
        exceeds_max_radius | extends_to_minors | empties_age_band, lit(False)
    )
