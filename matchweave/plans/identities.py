"""Jobs that resolve, link, curate and audit ids. Results label a newly generated id as `new:` plus its origin."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchweave.functions.ids import generated_id_label
from matchweave.functions.names import normalize_name
from matchweave.identity import audits, curation, duplicates
from matchweave.identity.fixtures import explain_failed_links
from matchweave.identity.mappings import (
    filter_mappings,
    build_match_mapping_insert,
    resolve_match_ids,
    with_labels,
)
from matchweave.identity.resolver import Resolution, get_first_records, resolve
from matchweave.identity.scoring import (
    PLAYER_RULES,
    TEAM_RULES,
    MatchRules,
    score_candidates,
    rank_candidates,
)
from matchweave.identity.squads import resolve_by_squad
from matchweave.identity.thresholds import evaluate_thresholds
from matchweave.plans.inputs import (
    PLAYER_STATE,
    RUN_AT,
    TEAM_STATE,
    WHOLE_STATE,
    Inputs,
)
from matchweave.repairs.stand_ins import merge_duplicates
from matchweave.sources import odds, players, teams, weather, xg
from matchweave.sources.state import with_normalized_names
from matchweave.store.catalog import MAPPING_KEY, SOURCE_KEY
from matchweave.workspace import run_concurrently, materialize, union_all


def _read_source_records(inputs: Inputs, rules: MatchRules) -> DataFrame:
    return inputs.read(f"{rules.entity_type}_records").select(
        "record_id", *SOURCE_KEY, "name", *rules.context
    )


def _format_resolution(resolution: Resolution, run_at: datetime) -> DataFrame:
    resolution.store.commit(*resolution.changes(run_at))
    label_columns = {
        f"{resolution.rules.entity_type}_ref": "canonical_id",
        "candidate_ref": "candidate_id",
    }
    labelled = with_labels(
        resolution.decisions, resolution.store.read("id_mappings"), **label_columns
    )
    return labelled.select(
        *SOURCE_KEY, "status", "score", *label_columns, "canonical_id"
    )


def _score_candidates(inputs: Inputs, rules: MatchRules, min_score: float) -> DataFrame:
    mapped = filter_mappings(inputs.read("id_mappings"), rules.entity_type)
    unmapped = get_first_records(
        _read_source_records(inputs, rules), ["record_id"]
    ).join(mapped, list(SOURCE_KEY), "left_anti")
    entities = inputs.read("canonical_entities").where(
        F.col("entity_type") == rules.entity_type
    )
    return score_candidates(unmapped, entities, rules, min_score)


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every distinct team and player name for matching."""
    inputs = Inputs(spark, data_dir)
    name_columns = {
        "team_records": "name",
        "player_records": "name",
        "canonical_entities": "display_name",
    }
    names = union_all(
        inputs.read(table).selectExpr(f"{column} as name")
        for table, column in name_columns.items()
    )
    return (
        names.dropna().distinct().withColumn("normalized_name", normalize_name("name"))
    )


def score_team_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the candidate canonical teams for each unmapped team."""
    return rank_candidates(
        _score_candidates(Inputs(spark, data_dir), TEAM_RULES, TEAM_RULES.review)
    )


def score_player_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the candidate canonical players for each unmapped player."""
    return rank_candidates(
        _score_candidates(Inputs(spark, data_dir), PLAYER_RULES, PLAYER_RULES.review)
    )


def approx_name_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidates for unmapped teams and players that meet the auto-accept threshold.

    At these thresholds the similarity join compares so few pairs that there is no need to trade recall for speed.
    """

    def find_accepted_candidates(rules: MatchRules) -> DataFrame:
        candidates = _score_candidates(Inputs(spark, data_dir), rules, rules.accept)
        return candidates.select(
            F.lit(rules.entity_type).alias("entity_type"),
            *SOURCE_KEY,
            "canonical_id",
            "score",
        )

    return union_all(
        run_concurrently(spark, find_accepted_candidates, [TEAM_RULES, PLAYER_RULES])
    )


def evaluate_match_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of name matching at each threshold, using known ids as ground truth."""
    inputs = Inputs(spark, data_dir)
    ground_truth = (
        inputs.read("id_mappings"),
        curation.build_override_upsert(inputs.read("curator_actions")).rows,
    )

    def evaluate_rules(rules: MatchRules) -> DataFrame:
        entities = inputs.read("canonical_entities").where(
            F.col("entity_type") == rules.entity_type
        )
        return evaluate_thresholds(
            get_first_records(_read_source_records(inputs, rules), ["record_id"]),
            entities,
            *ground_truth,
            rules,
        )

    return union_all(
        run_concurrently(spark, evaluate_rules, [TEAM_RULES, PLAYER_RULES])
    )


def resolve_teams(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Resolve every source's team ids by existing mapping, override, name match, review or creating a new team."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path, TEAM_STATE)
    return _format_resolution(
        resolve(
            store, _read_source_records(inputs, TEAM_RULES), TEAM_RULES, ["record_id"]
        ),
        run_at,
    )


def resolve_players(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Resolve every source's player ids, using stricter thresholds and birth dates to disambiguate shared names."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path, PLAYER_STATE)
    return _format_resolution(
        resolve(
            store,
            _read_source_records(inputs, PLAYER_RULES),
            PLAYER_RULES,
            ["record_id"],
        ),
        run_at,
    )


def resolve_players_by_squad(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Resolve player ids as `resolve_players` does, but also consider whether the canonical teams match."""
    inputs = Inputs(spark, data_dir)
    return _format_resolution(
        resolve_by_squad(
            inputs.store(store_path, PLAYER_STATE), inputs.read("player_records")
        ),
        run_at,
    )


def resolve_matches(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Assign a stable canonical id to every match referenced by player ratings."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path, ["id_mappings"])
    reference_counts = materialize(
        players.count_match_references(inputs.read("player_records"))
    )
    resolved = resolve_match_ids(reference_counts, store.read("id_mappings"))
    store.commit(build_match_mapping_insert(resolved, run_at))
    status_sql = "if(mapped_id is null, 'new', 'exact') as status"
    return resolved.selectExpr(
        *SOURCE_KEY, "mentions", status_sql, "mapped_id", "canonical_id"
    )


def link_odds_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each bookmaker event to the stored fixture with the same teams within twelve hours."""
    inputs = Inputs(spark, data_dir)
    linked = odds.link_polled_events(
        *map(inputs.read, ("odds_polls", "stored_matches", "id_mappings"))
    )
    return linked.selectExpr(
        "source",
        "source_id as event_id",
        "outcome",
        "match_canonical_id",
        "hours_apart",
    )


def diagnose_failed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why bookmaker events failed to link: a rescheduled kickoff, swapped teams or a missing match."""
    polls, matches, mappings = map(
        Inputs(spark, data_dir).read, ("odds_polls", "stored_matches", "id_mappings")
    )
    failed_links = explain_failed_links(
        odds.link_polled_events(polls, matches, mappings), matches, mappings
    )
    return failed_links.selectExpr(
        "source", "source_id as event_id", "cause", "match_canonical_id", "hours_apart"
    )


def get_linked_xg(inputs: Inputs) -> DataFrame:
    return xg.link_results(
        inputs.read_spread("xg_pages"),
        inputs.read("stored_matches"),
        inputs.read("id_mappings"),
    )


def link_xg_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each scraped result to the stored fixture with the same teams within 36 hours."""
    link_columns = ["outcome", "match_canonical_id", "hours_apart"]
    linked = get_linked_xg(Inputs(spark, data_dir))
    return linked.selectExpr(
        "source",
        "source_id as match_source_id",
        *xg.PAGE_ORDER,
        *link_columns,
        "home_xg",
        "away_xg",
    )


def pending_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the uncertain entity matches awaiting curator review, oldest first."""
    return curation.get_pending_reviews(Inputs(spark, data_dir).read("review_queue"))


def apply_review_decisions(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Apply curators' approvals and rejections, and return each review with its resulting mapping."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path, ["id_mappings", "entity_review_queue"])
    decisions = curation.decide_reviews(store, inputs.read("curator_actions"), run_at)
    labels = decisions.where("minted").select(
        *MAPPING_KEY, "canonical_id", generated_id_label("review_id").alias("label")
    )
    mappings = store.read("id_mappings").join(
        labels, [*MAPPING_KEY, "canonical_id"], "left"
    )
    return (
        store.read("entity_review_queue")
        .join(mappings, list(MAPPING_KEY), "left")
        .join(decisions.select("review_id", "action_id"), "review_id", "left")
        .selectExpr(
            "review_id",
            "status",
            "action_id",
            "coalesce(label, canonical_id) as mapped_ref",
            "confidence",
        )
    )


def apply_manual_overrides(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Upsert the manual overrides, and report which are blocked by an existing mapping."""
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path, ["id_mappings"])
    store.commit(curation.build_override_upsert(inputs.read("curator_actions")))
    return curation.preview_override_effects(
        store.read("manual_overrides"), store.read("id_mappings")
    )


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the team and player ids per source that are mapped, pending review or unprocessed."""
    inputs = Inputs(spark, data_dir)
    return audits.compute_mapping_coverage(
        *map(
            inputs.read,
            ("team_records", "player_records", "id_mappings", "review_queue"),
        )
    )


def suspect_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find canonical teams and players that probably merge different entities."""
    inputs = Inputs(spark, data_dir)
    return audits.find_suspect_merges(
        inputs.read("id_mappings"), inputs.read("player_records")
    )


def merged_team_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each team's records from all sources into one profile."""
    inputs = Inputs(spark, data_dir)
    return teams.merge_team_profiles(
        inputs.read("team_records"), inputs.read("id_mappings")
    )


def dedupe_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored matches that are duplicates of the same fixture, and flag conflicting scores."""
    inputs = Inputs(spark, data_dir)
    return duplicates.group_duplicate_matches(
        inputs.read("stored_matches"), inputs.read("id_mappings")
    )


def cluster_canonical_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of duplicate canonical teams and players."""
    entities = Inputs(spark, data_dir).read("canonical_entities")
    return duplicates.cluster_entities(materialize(with_normalized_names(entities)))


def rewrite_merged_ids(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Merge duplicate teams, players and fixtures, relink placeholders, and report the outcome for each id's rows.

    Fact tables that are empty and have never been loaded are loaded first.
    """
    inputs = Inputs(spark, data_dir)
    store = inputs.store(store_path, WHOLE_STATE)
    player_records_path = inputs.path("player_records")
    sources = [
        weather.WeatherFeed(inputs.path("weather_payloads")),
        xg.XgFeed(inputs.path("xg_pages")),
    ]
    sources += [
        players.PlayerFactFeed(player_records_path, facts)
        for facts in players.FACT_LISTS
    ]
    inputs.fill_empty_tables(store, sources, run_at)
    report = merge_duplicates(
        store, inputs.read("odds_polls"), inputs.read_spread("xg_pages"), run_at
    )
    return report.where(
        "table_name not in ('id_mappings', 'entity_review_queue', 'id_redirects')"
    )
