"""Rules for mapping source headers to standard column names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

# Aliases of the standard columns, in order of precedence.
ALIASES = {
    "fname": "first_name",
    "lname": "last_name",
    "full_name": "name",
    "email_address": "email",
    "e_mail": "email",
    "phone_number": "phone",
    "mobile": "phone",
    "date_of_birth": "dob",
    "birth_date": "dob",
}

_WORD = re.compile(r"[^\W_]+")


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Make names unique by suffixing duplicates with ``_2``, ``_3`` and so on."""
    counts: dict[str, int] = {}
    for name in names:
        candidate = name
        while candidate in counts:
            counts[name] += 1
            candidate = f"{name}_{counts[name]}"
        counts[candidate] = 1
    return list(counts)


def normalize(headers: Sequence[str]) -> list[str]:
    """Convert headers to unique snake_case names, using ``col_<index>`` if one has no words."""
    return deduplicate_names(
        "_".join(_WORD.findall(header.lower())) or f"col_{index}"
        for index, header in enumerate(headers)
    )


def get_alias_renames(
    names: Iterable[str], aliases: Mapping[str, str] = ALIASES
) -> dict[str, str]:
    """Map aliased columns to their standard names, skipping aliases whose target is taken."""
    original_names = {name: name for name in names}
    for alias, target in aliases.items():
        if alias in original_names and target not in original_names:
            original_names[target] = original_names.pop(alias)
    return {
        original: name for name, original in original_names.items() if name != original
    }


def resolve_column_names(
    header_lists: Sequence[Sequence[str]], aliases: Mapping[str, str] = ALIASES
) -> list[list[str]]:
    """Normalize each of a file's header lists, then apply aliases across the whole file."""
    normalized_lists = [normalize(headers) for headers in header_lists]
    renames = get_alias_renames(
        (name for names in normalized_lists for name in names), aliases
    )
    return [[renames.get(name, name) for name in names] for names in normalized_lists]
