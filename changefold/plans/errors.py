"""Validation helpers that reject invalid definitions before any data is read."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Any, TypeVar

T = TypeVar("T")


class DefinitionError(ValueError):
    """Raised when a filter, rule, view or chain definition is invalid."""


def validate_name(name: Any, allowed_names: Collection[str], label: str) -> str:
    """Return ``name`` if it is allowed, otherwise raise ``DefinitionError``."""
    if not isinstance(name, str) or name not in allowed_names:
        raise DefinitionError(
            f"unknown {label} {name!r}; choose from: {', '.join(allowed_names)}"
        )
    return name


def resolve_option(name: Any, options: Mapping[str, T], label: str) -> T:
    """Look up an option by name, raising ``DefinitionError`` if it is unknown."""
    return options[validate_name(name, options, label)]


def validate_definition_keys(
    definition: Any, required: Collection[str], optional: Collection[str] = ()
) -> None:
    """Raise ``DefinitionError`` unless the definition is a mapping with all required keys and no unknown keys."""
    if not isinstance(definition, Mapping):
        raise DefinitionError(f"expected an object, got {definition!r}")
    for key in definition:
        validate_name(key, [*required, *optional], "entry")
    for key in required:
        if key not in definition:
            raise DefinitionError(f"{dict(definition)!r} lacks the entry {key!r}")
