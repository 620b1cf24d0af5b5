"""Declarative connector chains: named transformation steps, applied in their configured order.

A step has the form ``{"step": <name>, ...}``, where the remaining keys are arguments to the named operator.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from changefold.operators.changes import match_operation
from changefold.operators.records import (
    KEY_TYPES,
    add_fields,
    exclude_fields,
    extract_key_field,
    require_field,
    unwrap_full_document,
    value_to_key,
)
from changefold.plans.errors import (
    DefinitionError,
    validate_definition_keys,
    resolve_option,
)

Step = Mapping[str, Any]

# Maps each step name to (operator, required argument names, optional argument names).
_STEP_REGISTRY = {
    "match_operation": (match_operation, ["operations"], []),
    "require_field": (require_field, ["field"], ["key_type"]),
    "add_fields": (add_fields, ["fields"], []),
    "unwrap_full_document": (unwrap_full_document, [], []),
    "value_to_key": (value_to_key, ["fields"], []),
    "extract_key_field": (extract_key_field, ["field"], ["key_type"]),
    "exclude_fields": (exclude_fields, ["fields"], []),
}


def key_by(field: str, key_type: str = "scalar") -> tuple[Step, ...]:
    """Build the steps that key a record by a document field, if its value matches ``key_type`` (see ``KEY_TYPES``)."""
    extract_step = {"step": "extract_key_field", "field": field, "key_type": key_type}
    return {"step": "value_to_key", "fields": [field]}, extract_step


DROP_ID_STEP = {"step": "exclude_fields", "fields": ["_id"]}
# Default indexing steps. The key must be extracted before the field is dropped.
INDEX_BY_ID_STEPS = (*key_by("_id", "text"), DROP_ID_STEP)


def preserves_records_and_keys(steps: Sequence[Step]) -> bool:
    """Return whether the steps only modify document fields, without dropping records or changing their keys."""
    return all(step.get("step") in ("add_fields", "exclude_fields") for step in steps)


def transform_chain(rows: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply steps in order to rows that have a parsed ``document``."""
    for step_number, step in enumerate(steps, start=1):
        operator, required, optional = resolve_option(
            step.get("step"), _STEP_REGISTRY, "step"
        )
        validate_definition_keys(step, ["step", *required], optional)
        if "key_type" in step:
            resolve_option(step["key_type"], KEY_TYPES, "key type")
        try:
            rows = operator(
                rows,
                *(
                    step[argument]
                    for argument in (*required, *optional)
                    if argument in step
                ),
            )
        except AnalysisException as error:
            raise DefinitionError(
                f"step {step_number}, {step['step']}, cannot follow the steps before it"
            ) from error
    return rows
