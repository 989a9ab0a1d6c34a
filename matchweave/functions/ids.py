"""Canonical id generation for unmapped entities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_DIGITS = 32


def generate_id(entity_type: Column | str, *source_key: Column | str) -> Column:
    """Generate an id of the form `<entity_type>_<hash>` from the source key where the entity first appeared.

    Ids are deterministic, so task retries and reloads produce the same value. The 128-bit hash makes collisions
    negligible across billions of ids.
    """
    length_prefixed = F.concat_ws(
        ":", *(part for column in source_key for part in (F.length(column), column))
    )
    return F.concat_ws(
        "_", F.lit(entity_type), F.substring(F.sha2(length_prefixed, 256), 1, ID_DIGITS)
    )


def is_generated_id(
    canonical_id: str, entity_type: Column | str, *source_key: Column | str
) -> Column:
    """Check whether an id was generated from this source key. The length check skips hashing for shorter ids."""
    return (F.length(canonical_id) > ID_DIGITS) & (
        F.col(canonical_id) == generate_id(entity_type, *source_key)
    )


def generated_id_label(*source_key: Column | str) -> Column:
    """Return the report label for a generated id: `new:` followed by its source key, such as `new:odds_api:4711`."""
    return F.concat_ws(":", F.lit("new"), *source_key)
