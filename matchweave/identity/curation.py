"""Manual curation: the review queue, review decisions and manual overrides."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchweave.functions.ids import generate_id
from matchweave.functions.names import normalize_name
from matchweave.identity.resolver import CERTAIN_MATCH_SCORE
from matchweave.operators.picking import earliest_per_key, latest_per_key
from matchweave.operators.timeline import Timeline
from matchweave.store import Insert, Store, Upsert
from matchweave.store.catalog import CANONICAL_TABLES, MAPPING_KEY, REVIEW_QUEUE
from matchweave.workspace import materialize


def get_pending_reviews(queue: DataFrame) -> DataFrame:
    """Return pending reviews numbered by `queue_position`: oldest first, with null `created_at` last."""
    oldest_first = [F.asc_nulls_last("created_at"), "review_id"]
    pending = Timeline.of(queue.where("status = 'pending'"), ["status"], oldest_first)
    return pending.with_running_totals(queue_position=F.lit(1)).rows.select(
        "review_id",
        "queue_position",
        *MAPPING_KEY,
        "candidate_name",
        "candidate_display_name",
        "match_score",
    )


def decide_reviews(store: Store, actions: DataFrame, run_at: datetime) -> DataFrame:
    """Apply the `approve` and `reject` actions to the queue, the mappings and the canonical entities.

    Only the first action on a pending review takes effect, so the operation is idempotent.
    Approving maps the review's source id to its candidate. Rejecting maps it to a new entity, unless `create_new` is
    false. If several reviews share a source id, the mapping from the latest action is kept.

    Returns the decided reviews with `action_id`, the mapped `canonical_id`, and a `minted` flag for generated ids.
    """
    decisions = actions.where("action in ('approve', 'reject')").select(
        "review_id", "action_id", "action", "create_new"
    )
    pending = store.read(REVIEW_QUEUE.name).where("status = 'pending'")
    decided = materialize(
        pending.drop("status")
        .join(earliest_per_key(decisions, ["review_id"], ["action_id"]), "review_id")
        .withColumn("new_id", generate_id(F.col("entity_type"), "review_id"))
        .selectExpr(
            "*",
            "if(action = 'approve', 'approved', 'rejected') as status",
            "action = 'reject' and coalesce(create_new, true) as minted",
        )
        .selectExpr(
            "* except (action, create_new, new_id)",
            "case when minted then new_id when status = 'approved' then candidate_canonical_id end as canonical_id",
        )
    )
    timestamped = decided.withColumn("now", F.lit(run_at))
    new_mappings = timestamped.where("canonical_id is not null").selectExpr(
        *MAPPING_KEY,
        "canonical_id",
        f"if(minted, 1, match_score / {CERTAIN_MATCH_SCORE}) confidence",
        "now mapped_at",
        "action_id",
    )
    new_entities = (
        timestamped.where("minted")
        .withColumn("minted_turn", F.expr(f"array({store.pointer.number}L, action_id)"))
        .selectExpr(
            "entity_type",
            "canonical_id",
            "candidate_name as display_name",
            "now as created_at",
            "minted_turn",
        )
        .withColumn("normalized_name", normalize_name("display_name"))
    )
    store.commit(
        Upsert(REVIEW_QUEUE.name, decided.select(pending.columns), unique_keys=True),
        Upsert("id_mappings", new_mappings, order=["action_id"]),
        *(
            Insert(
                table.name,
                new_entities.where(f"entity_type = '{entity_type}'").drop(
                    "entity_type"
                ),
            )
            for entity_type, table in CANONICAL_TABLES.items()
        ),
    )
    return decided


def decide_review(
    store: Store,
    review_id: str,
    approve: bool,
    run_at: datetime,
    create_new: bool = True,
) -> str | None:
    """Approve or reject a single review and return the canonical id its source id was mapped to, if any."""
    action = store.spark.sql(
        "select :review_id review_id, 0L action_id, :action action, :create_new create_new",
        {
            "review_id": review_id,
            "action": "approve" if approve else "reject",
            "create_new": create_new,
        },
    )
    decided = decide_reviews(store, action, run_at).first()
    return decided.canonical_id if decided else None


def add_override(
    store: Store, entity_type: str, source: str, source_id: str, canonical_id: str
) -> None:
    """Write a single manual override."""
    override = store.spark.sql(
        "select ?, ?, ?, ?", [entity_type, source, source_id, canonical_id]
    )
    store.write("manual_overrides", override.toDF(*MAPPING_KEY, "canonical_id"))


def build_override_upsert(actions: DataFrame) -> Upsert:
    """Build an upsert of the latest `override` action per mapping key, ignoring actions with missing fields."""
    valid_overrides = (
        actions.where("action = 'override'")
        .select(*MAPPING_KEY, "canonical_id", "action_id")
        .dropna()
    )
    latest_overrides = latest_per_key(valid_overrides, MAPPING_KEY, ["action_id"]).drop(
        "action_id"
    )
    return Upsert("manual_overrides", latest_overrides, unique_keys=True)


def preview_override_effects(overrides: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add each override's `effect`. Existing mappings take precedence; only teams and players can be overridden."""
    existing_mappings = mappings.selectExpr(*MAPPING_KEY, "canonical_id as mapped_id")
    return overrides.join(existing_mappings, list(MAPPING_KEY), "left").selectExpr(
        "*",
        """case
            when entity_type not in ('team', 'player') then 'ignored'
            when mapped_id is null then 'applies'
            when mapped_id = canonical_id then 'agrees'
            else 'blocked' end as effect""",
    )
